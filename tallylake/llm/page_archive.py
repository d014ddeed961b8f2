"""Archive web pages as WARC files with deduplicated payloads, and build an archive inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    sha2,
    when,
)

from tallylake.llm.warc import read_warc, write_warc
from tallylake.operators.skew import join_lookup_table
from tallylake.sources.workspace import keep

# Break-even payload size: a revisit record's extra headers take about this many bytes.
MIN_DEDUP_BYTES = 100
PAGE_ID_HEADER = "Page-ID"
# The standard WARC profile for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
    **options: object,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` (encoded as UTF-8).

    Payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the lowest id becomes a
    response record, and the others become revisit records that refer to it and have no payload.
    Duplicates are detected by digest, so payloads are only shuffled when there are too many
    duplicated digests to broadcast.

    Null html is written as an empty payload, and a null url or id omits that header. A page with a
    null id is never chosen as the original. Duplicate rows produce duplicate records. Other columns
    are ignored.
    """
    page_id = col("page_id")
    payload = coalesce("html", lit("")).cast("binary")
    digest = sha2(payload, 256).alias("digest")
    pages = pages.select(page_id, "url", payload.alias("payload"), digest)
    originals = (
        pages.filter(length("payload") >= min_dedup_bytes)
        .groupBy("digest")
        .agg(F.min(page_id).alias("original"), count("*").alias("copies"))
        .filter("copies > 1 AND original IS NOT NULL")
        .drop("copies")
    )
    is_revisit = col("original").isNotNull() & ~page_id.eqNullSafe(col("original"))
    extra_headers = {
        PAGE_ID_HEADER: page_id.cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
    }
    records = join_lookup_table(
        pages, keep(originals, "original-pages"), ["digest"], page_id, "left"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id).alias("record_id"),
        col("url").alias("target_uri"),
        when(is_revisit, _record_id(col("original"))).alias("refers_to"),
        concat(lit(_DIGEST_LABEL), "digest").alias("payload_digest"),
        lit(_HTTP_HEAD).alias("http_head"),
        map_from_arrays(lit(list(extra_headers)), array(*extra_headers.values())).alias(
            "headers"
        ),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path, **options)


def build_inventory(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and SHA-256 are recomputed from the stored payloads. A revisit takes them from its original
    response, whose page id is in ``refers_to``. An additional ``intact`` column indicates whether
    the recomputed digest matches the one in the record's header.
    """

    def read_records(record_type: str, *extra_columns: str) -> DataFrame:
        columns = ["record_type", "page_id", "payload_digest", *extra_columns]
        df = read_warc(
            spark, path, columns, col("record_type") == record_type, **options
        )
        df = df.withColumnRenamed("payload_digest", "stated")
        return df.withColumn("page_id", col("page_id").cast("long"))

    payload_metadata = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    responses = (
        read_records("response", "record_id", "payload")
        .withColumns(payload_metadata)
        .drop("payload")
    )
    responses = keep(responses, "responses")
    revisits = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    revisits = keep(revisits, "revisits")
    originals = (
        responses.join(
            revisits.select("record_id").distinct(), "record_id", "left_semi"
        )
        .select("record_id", col("page_id").alias("refers_to"), *payload_metadata)
        .distinct()
    )
    originals = keep(originals, "revisited")
    resolved_revisits = join_lookup_table(
        revisits, originals, ["record_id"], col("page_id"), "left"
    )
    digest_matches = col("stated").eqNullSafe(
        concat(lit(_DIGEST_LABEL), "payload_digest")
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        *payload_metadata,
        "record_type",
        "refers_to",
        digest_matches.alias("intact"),
    )


def _record_id(page_id: Column) -> Column:
    """Derive a UUIDv8 from the page id and payload digest.

    The id is deterministic, so a revisit can reference its response without looking it up.
    """
    digest = sha2(concat_ws(" ", page_id, "digest"), 256)
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
