"""Remove boilerplate lines shared by many sites, such as cookie notices and share buttons.

Lines are classified by their distinct site count, so a line that one large site repeats on every
page is retained. Each line hash gets a HyperLogLog sketch of its sites. Sketches are merged
map-side before the shuffle, so a line on every page costs one small row per task. Exact counts are
computed only for lines whose estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tallylake.llm.frames import join_on_row_key, let, row_key, unique_column_name
from tallylake.operators.skew import join_lookup_table
from tallylake.sources.workspace import keep

MIN_SITES = 5
PRECISION = 12
# An estimate is trusted if it lies more than this many standard errors from the threshold.
STANDARD_ERRORS = 6
_PADDING = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = MIN_SITES,
    spare_originals: bool = False,
    precision: int = PRECISION,
    count_as: str = "n_removed_lines",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites, and count the removals in ``count_as``.

    Text is split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace.
    Blank lines are always retained. ``spare_originals`` preserves one copy of a syndicated article:
    a document keeps the boilerplate lines that appear under no smaller id, provided their total
    length exceeds that of its remaining text.

    All rows are returned, including duplicates, with their other columns; an existing ``count_as``
    column is replaced. Null text stays null, and text with every line removed becomes empty. All
    null sites count as one site. A null id is never considered the smallest.
    """
    occurrences = keep(_explode_line_hashes(docs, site), "line-uses")
    boilerplate = keep(
        _find_boilerplate_lines(occurrences, min_sites, precision), "widespread-lines"
    )
    matches = join_lookup_table(
        occurrences.drop("site"), boilerplate, ["line"], col("row")
    )
    positions = [col("place")]
    if spare_originals:
        positions.append(expr("if(row.doc_id = first_doc_id, NULL, place)"))
    tmp_col = unique_column_name(docs, "cuts")
    removals_df = matches.groupBy("row").agg(
        array(*map(collect_set, positions)).alias(tmp_col)
    )
    drop_positions = col(tmp_col)[0]
    if spare_originals:
        is_original = length(_remove_lines_at(col(tmp_col)[1])) > 2 * length(
            _remove_lines_at(drop_positions)
        )
        drop_positions = when(is_original, col(tmp_col)[1]).otherwise(drop_positions)
    removed_count = coalesce(array_size(tmp_col), lit(0)).cast("long")
    return (
        join_on_row_key(docs, keep(removals_df, "line-cuts"))
        .withColumn(tmp_col, drop_positions)
        .withColumns({"text": _remove_lines_at(col(tmp_col)), count_as: removed_count})
        .drop(tmp_col)
    )


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_PADDING)))


def _explode_line_hashes(docs: DataFrame, site: str | Column) -> DataFrame:
    hashes = transform(split("text", "\n"), _hash_line)
    return (
        docs.select(row_key().alias("row"), xxhash64(site).alias("site"), "text")
        .select("row", "site", posexplode(hashes).alias("place", "line"))
        .filter(col("line") != _hash_line(lit("")))
    )


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    margin = math.ceil(min_sites * STANDARD_ERRORS * 1.04 / math.sqrt(2**precision))
    estimates = occurrences.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("sites"),
        F.min("row.doc_id").alias("first_doc_id"),
    )
    candidates = keep(
        estimates.filter(col("sites") >= min_sites - margin), "line-spreads"
    )
    is_confident = col("sites") > min_sites + margin
    verified = (
        join_lookup_table(
            occurrences, candidates.filter(~is_confident), ["line"], col("row")
        )
        .groupBy("line", "first_doc_id")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return candidates.filter(is_confident).unionByName(verified).drop("sites")


def _remove_lines_at(drop_positions: Column) -> Column:
    """Remove the lines at the given positions, in time linear in the text length."""

    def join_remaining(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    return when(drop_positions.isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining)
    )
