"""Compute the exact number of similar rows for each set without materializing the pairs.

Matches only occur within a near-duplicate component, so each set is delta-encoded as its
``changes`` (symmetric difference) from the component's most representative set, the reference set
(``model``). Two sets have the same symmetric difference as their deltas, which are much smaller
than the full token sets.

By the triangle inequality, all sets within half the maximum distance of the reference set match
one another. These core sets are counted without pairwise comparison, however many there are.
Non-core sets are compared with their component in bounded blocks, each returning one sum per set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    nth_value,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from tallylake.llm import arrays
from tallylake.operators.skew import join_lookup_table
from tallylake.sources.workspace import keep

# Target number of sets per block. Blocks hold fewer sets when the deltas are large.
SETS_PER_BLOCK = 1024
CHANGES_PER_BLOCK = 250_000
SETS_PER_MODEL_COPY = 128


def count_similar_rows(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``set``, ``size`` and ``reach``, the number of rows a set matches, including its own.

    ``sets`` has one row per ``set``, with its ``tokens``, token count (``size``), upper bound on
    shared tokens (``shared``), component ``root`` and row count (``copies``).
    """
    set_id, is_core = col("set"), col("is_core")
    variants = keep(_delta_encode_sets(sets, percent), "variants")
    component_stats = variants.groupBy("root").agg(
        F.sum(when(is_core, col("copies"))).alias("core_rows"),
        _count_blocks(lit(True)).alias("parts"),
        _count_blocks(~is_core).alias("lanes"),
    )
    variants = join_lookup_table(
        variants, keep(component_stats, "class-cores"), ["root"], set_id
    )

    def assign_blocks(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return df.select(
            *[
                col(name).alias(name)
                for name in ("root", "set", "size", "copies", "is_core")
            ],
            col("changes").alias("changes"),
            pmod(set_id, col(f"{hash_col}s")).alias(hash_col),
            explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(replica_col),
        )

    block_keys = ["root", "part", "lane"]
    non_core_blocks = assign_blocks(variants.filter(~is_core), "lane", "part").groupBy(
        *block_keys
    )
    member_blocks = assign_blocks(variants.filter("lanes > 0"), "part", "lane").groupBy(
        *block_keys
    )
    pairwise_counts = non_core_blocks.cogroup(member_blocks).applyInArrow(
        lambda left, right: _count_block_matches(left, right, percent),
        "set long, size long, reach long",
    )
    core_counts = variants.filter(is_core).select("set", "size", "core_rows")
    return (
        pairwise_counts.union(core_counts)
        .groupBy("set", "size")
        .agg(F.sum("reach").alias("reach"))
    )


def _meets_threshold(
    distance: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
):
    """Check whether two sets match, given their symmetric difference size and combined size."""
    return (100 + percent) * distance <= (100 - percent) * size_sum


def _delta_encode_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Encode each set as its symmetric difference from its component's reference set.

    Components are salted into bounded window partitions, each starting with a copy of that set.
    """
    set_id = col("set")
    reference_sort_key = struct(-col("shared") / col("size"), -col("copies"), set_id)
    reference_ids = sets.groupBy("root").agg(
        F.min(reference_sort_key)["set"].alias("model_set"),
        ceil(count("*") / SETS_PER_MODEL_COPY).alias("parts"),
    )
    is_reference = set_id == col("model_set")
    salt = pmod(set_id, col("parts"))
    target_salts = when(is_reference, sequence(lit(0), col("parts") - 1)).otherwise(
        array(salt)
    )
    reference_first_window = (
        Window.partitionBy("root", "part")
        .orderBy(is_reference.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    delta = concat(array_except("tokens", "model"), array_except("model", "tokens"))
    is_core = _meets_threshold(size("changes").cast("long"), col("size"), percent)
    return (
        join_lookup_table(sets, keep(reference_ids, "model-ids"), ["root"], set_id)
        .withColumn("part", explode(target_salts))
        .withColumn("model", nth_value("tokens", 1).over(reference_first_window))
        .filter(col("part") == salt)
        .select("root", "set", "size", "copies", delta.alias("changes"))
        .withColumn("is_core", is_core)
    )


def _count_blocks(condition: Column) -> Column:
    """Build an aggregate for the number of blocks needed by the sets that satisfy ``condition``."""
    total_delta_size = F.sum(when(condition, size("changes")))
    return ceil(
        greatest(
            count_if(condition) / SETS_PER_BLOCK, total_delta_size / CHANGES_PER_BLOCK
        )
    )


def _count_block_matches(
    non_core: pa.Table, members: pa.Table, percent: int
) -> pa.Table:
    """Count matching member rows per non-core set, and matching non-core rows per core member."""

    def get_column_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
        return non_core[name].to_numpy(), members[name].to_numpy()

    deltas = non_core["changes"], members["changes"]
    distance = np.add.outer(
        *[np.diff(arrays.from_list_array(list_array)[1]) for list_array in deltas]
    )
    distance -= 2 * arrays.count_pairwise_overlaps(*deltas)
    match_matrix = _meets_threshold(
        distance, np.add.outer(*get_column_pair("size")), percent
    )
    non_core_copies, member_copies = get_column_pair("copies")
    match_counts = np.concatenate(
        [
            match_matrix @ member_copies,
            non_core_copies @ match_matrix * members["is_core"].to_numpy(),
        ]
    )
    keys = {name: np.concatenate(get_column_pair(name)) for name in ("set", "size")}
    return pa.table(keys | {"reach": match_counts}).filter(match_counts > 0)
