"""Data quality checks on the raw text of incoming files, given as a ``schemas.LINES`` DataFrame."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    conv,
    count,
    count_if,
    get,
    isnull,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tallylake.functions.csv_fields import HEADER, is_record, split_line, typed_fields
from tallylake.functions.money import sum_money
from tallylake.functions.object_keys import parse_key_date, is_csv
from tallylake.functions.text import ascii_lower, full_name, is_too_long
from tallylake.operators.silver import USD_TO_AUD, Conversion
from tallylake.operators.skew import join_lookup_table, with_group_value
from tallylake.schemas import LINES, PURCHASE
from tallylake.sources.workspace import keep

# Split the SHA-256 hex digest into 15-digit chunks, the longest that fit in a signed long.
_DIGEST_CHUNK_OFFSETS = {f"digest_{start}": start for start in (1, 16, 31)}


def validate_records(lines: DataFrame) -> DataFrame:
    """Parse CSV records into typed columns, with the first rejection ``reason`` or null."""
    fields, key = col("fields"), col("object_key")
    parse_failures = [
        (get(fields, index) != "") & isnull(name)
        for index, name in enumerate(PURCHASE.names)
    ]
    reason = (
        when(col("ingestion_date").isNull(), "bad_path")
        .when(size(fields) != len(PURCHASE), "field_count")
        .when(reduce(operator.or_, parse_failures), "bad_value")
        .when(col("customer_id").isNull(), "no_customer")
        .when(is_too_long(col("email")) | is_too_long(full_name()), "too_long")
    )
    return (
        lines.filter(is_record() & is_csv(key))
        .select(*LINES.names, split_line(col("line")).alias("fields"))
        .selectExpr("*", *typed_fields())
        .withColumn("ingestion_date", parse_key_date(key))
        .withColumn("reason", reason)
        .drop("fields")
    )


def count_rows(lines: DataFrame, currency: str = USD_TO_AUD.currency) -> DataFrame:
    """Count the total records and the records in ``currency`` for each data file."""
    row_currency = get(split_line(col("line")), PURCHASE.names.index("currency"))
    matches_currency = is_record() & (row_currency == currency)
    counts = lines.groupBy("object_key").agg(
        count_if(is_record()).alias("rows_read"),
        count_if(matches_currency).alias("rows_kept"),
    )
    return counts.select(
        "object_key",
        parse_key_date(col("object_key")).alias("ingestion_date"),
        "rows_read",
        "rows_kept",
        (col("rows_read") - col("rows_kept")).alias("rows_dropped"),
    ).filter(col("ingestion_date").isNotNull())


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each object's first line with its column ``names`` and header ``status``."""
    names = col("names")
    expected = lit(PURCHASE.names)
    status = (
        when(col("line") == HEADER, "ok")
        .when(names == expected, "restyled")
        .when(sort_array(names) == sort_array(expected), "reordered")
        .when(F.slice(names, 1, len(PURCHASE)) == expected, "extended")
        .when(~arrays_overlap(names, expected), "absent")
        .otherwise("different")
    )
    return (
        lines.filter(col("line_no") == 1)
        .withColumn("names", split(ascii_lower(translate("line", ' "', "")), ","))
        .withColumn("status", status)
    )


def classify_headers(lines: DataFrame) -> DataFrame:
    """Classify how the first line of each CSV object differs from the expected header."""
    headers = _parse_headers(lines.filter(is_csv(col("object_key"))))
    return headers.select("object_key", size("names").alias("field_count"), "status")


def _align_fields_by_header(lines: DataFrame, how: str) -> DataFrame:
    """Realign the fields of objects whose header has the eight columns in a different ``order``.

    An inner join returns only those objects' lines; a left join returns all lines. ``by_position``
    holds the fields in file order, as the load reads them, and ``fields`` in schema order.
    """
    order = array(
        *[array_position("names", name).cast("int") - 1 for name in PURCHASE.names]
    )
    reordered = _parse_headers(lines).filter("status = 'reordered'")
    column_orders = keep(
        reordered.select("object_key", order.alias("order")), "column-orders"
    )
    aligned_fields = transform("order", lambda index: get("by_position", index))
    return (
        join_lookup_table(lines, column_orders, ["object_key"], col("line_no"), how)
        .withColumn("by_position", split_line(col("line")))
        .withColumn("fields", coalesce(aligned_fields, "by_position"))
    )


def read_reordered_files(lines: DataFrame) -> DataFrame:
    """Parse records by column name from data files whose header reorders the eight columns."""
    is_data = is_record() & parse_key_date(col("object_key")).isNotNull()
    records = _align_fields_by_header(lines, "inner").filter(is_data)
    return records.selectExpr("object_key", "line_no", *typed_fields())


def find_unloaded_spend(
    lines: DataFrame, notified_keys: DataFrame, conversion: Conversion = USD_TO_AUD
) -> DataFrame:
    """Report, per object, the purchases missed by a load of ``notified_keys`` and the cause.

    The whole object is skipped for 'not_csv', 'bad_path' and 'no_notice'. A loaded file with
    'no_header' loses one record, because the first line is always skipped. A file with 'reordered'
    columns loses the records whose customer, amount or currency is misread by the load.
    """
    key = col("object_key")
    matches_currency = col("currency") == conversion.currency

    def aggregate_purchases(condition: Column) -> Column:
        spend = sum_money(when(condition, col("amount") * conversion.rate))
        return struct(count_if(condition).alias("records"), spend.alias("spend_aud"))

    def get_required_fields(fields_col: str) -> Column:
        indices = map(PURCHASE.names.index, ("customer_id", "amount", "currency"))
        return array(*[get(fields_col, index) for index in indices])

    is_missed = (col("line_no") == 1) | (
        get_required_fields("fields") != get_required_fields("by_position")
    )
    skip_reason = (
        when(~is_csv(key), "not_csv")
        .when(parse_key_date(key).isNull(), "bad_path")
        .when(col("announced").isNull(), "no_notice")
    )
    cause = skip_reason.when(col("is_reordered"), "reordered").otherwise("no_header")
    unloaded_totals = when(skip_reason.isNull(), col("missed_lines")).otherwise(
        col("all_lines")
    )
    return (
        _align_fields_by_header(lines, "left")
        .selectExpr("*", *typed_fields())
        .groupBy(key)
        .agg(
            aggregate_purchases(matches_currency).alias("all_lines"),
            aggregate_purchases(matches_currency & is_missed).alias("missed_lines"),
            (count("order") > 0).alias("is_reordered"),
        )
        .join(
            notified_keys.select(key, lit(True).alias("announced")),
            "object_key",
            "left",
        )
        .withColumns({"cause": cause, "lost": unloaded_totals})
        .select(key, "cause", "lost.*")
        .filter("records > 0")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find data files that contain the same records as an earlier file, in any order.

    A file's fingerprint is its record count and the sum of its records' SHA-256 digests. Sums are
    order-independent, reflect repeated records and combine map-side, so no text is shuffled.
    """
    key = col("object_key")
    digest_sums = [
        F.sum(conv(substring("digest", start, 15), 16, 10).cast("decimal(19,0)")).alias(
            name
        )
        for name, start in _DIGEST_CHUNK_OFFSETS.items()
    ]
    files = (
        lines.filter(is_record())
        .withColumn("digest", sha2("line", 256))
        .groupBy(key)
        .agg(count("*").alias("record_count"), *digest_sums)
        .withColumn("date", parse_key_date(key))
    )
    files = keep(files, "file-digests").filter(col("date").isNotNull())
    fingerprint_cols = ["record_count", *_DIGEST_CHUNK_OFFSETS]
    matched = with_group_value(
        files, fingerprint_cols, "original", F.min, struct("date", key), spread=key
    )
    pairs = matched.select(
        key, col("original.object_key").alias("original_key"), "record_count"
    )
    return pairs.filter("object_key != original_key")
