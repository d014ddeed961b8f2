"""Skew-resistant joins and window functions, for groups that are too large for one task.

A window function sends each window partition to a single task. These alternatives return the same
exact results while distributing large groups across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallylake.sources.files import estimate_size_bytes
from tallylake.sources.workspace import keep

SALTS = 1024
HOT_GROUP_ROWS = 10_000
MOST_HOT_GROUPS = 100_000
MOST_BROADCAST_ROWS = 500_000
MOST_BROADCAST_BYTES = 16 << 20


def _with_salt(df: DataFrame, spread: Column) -> DataFrame:
    return df.withColumn("salt", pmod(xxhash64(spread), lit(SALTS)))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join that tolerates arbitrary key skew in ``df``.

    The salt is derived from ``spread``, which should vary within a key. Each row of ``table`` is
    replicated only to the salts that its key uses, so rare keys add no needless copies.
    """
    salted_df = _with_salt(df, spread)
    replicated_df = (
        salted_df.select(*join_keys, "salt").distinct().join(table, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's file size and row count are within broadcast limits."""
    size_bytes = estimate_size_bytes(table)
    within_size_limit = size_bytes is not None and size_bytes <= MOST_BROADCAST_BYTES
    return within_size_limit and table.count() <= MOST_BROADCAST_ROWS


def join_lookup_table(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized table on possibly skewed keys: broadcast if small, otherwise salted."""
    if is_broadcastable(table):
        return df.join(broadcast(table), list(join_keys), how)
    return salted_join(df, table, join_keys, spread, how)


def is_hot_key_candidate(df: DataFrame, key: str) -> Column:
    """Return a predicate that matches every hot ``key``, plus a few false-positive keys.

    Scans the key column and counts rows per hash bucket, so no key is shuffled or collected. A
    non-matching key has at most ``HOT_GROUP_ROWS`` rows or two shuffle partitions' worth of rows.
    """
    num_buckets = max(
        SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket = pmod(xxhash64(key), lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(HOT_GROUP_ROWS, 2 * sum(bucket_sizes.values()) / num_buckets)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def with_group_value(
    df: DataFrame,
    group_keys: Sequence[str],
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    spread: Column,
) -> DataFrame:
    """Add column ``name`` with the ``F.min``, ``F.max`` or ``F.sum`` of ``value`` per group.

    Groups are salted by ``spread``, which should vary within a group. Only the per-salt partial
    aggregates are combined in a single task. The group keys must not be null.
    """
    salted_df = _with_salt(df, spread)
    partial_aggs = salted_df.groupBy(*group_keys, "salt").agg(
        agg_func(value).alias(name)
    )
    final_aggs = partial_aggs.withColumn(
        name, agg_func(col(name)).over(Window.partitionBy(*group_keys))
    )
    return salted_df.join(final_aggs, [*group_keys, "salt"]).drop("salt")


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_exprs: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum and a ``<name>_overall`` group total for each of ``sum_exprs``.

    The ordering must have no ties, and neither the summed values nor the group keys may be null.
    Rows are range-partitioned, summed within each partition, and offset by the totals of preceding
    partitions. Spark picks range boundaries by sampling, so the partitioned rows are materialized
    to keep both reads consistent.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned_df = keep(partitioned_df, "ranges")
    group_window = Window.partitionBy(*within)
    offsets = partitioned_df.groupBy(*within, "range").agg(
        *[F.sum(x).alias(n) for n, x in sum_exprs.items()]
    )
    for name in sum_exprs:
        offsets = offsets.withColumns(
            {
                f"{name}_overall": F.sum(name).over(group_window),
                name: F.sum(name).over(group_window.orderBy("range")) - col(name),
            }
        )
    running_window = (
        Window.partitionBy(*within, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: col(name) + F.sum(expr).over(running_window)
        for name, expr in sum_exprs.items()
    }
    return (
        partitioned_df.join(offsets, [*within, "range"])
        .withColumns(running_sums)
        .drop("range")
    )


def compute_exact_quantiles(
    df: DataFrame, key: str, value: str, parts: int
) -> DataFrame:
    """Return exact quantiles splitting each group into ``parts``, as rows of key, ``cut`` and value.

    Quantile k of n values is the value at position ceil(k*n/parts) in ascending order.
    """
    value_counts = df.groupBy(key, value).agg(count("*").alias("ties"))
    cumulative_counts = with_running_sums(
        value_counts, [col(value)], {"upto": col("ties")}, within=[key]
    )
    position = F.expr(f"(cut * upto_overall + {parts - 1:d}) div {parts:d}")
    return (
        cumulative_counts.withColumn("cut", explode(sequence(lit(1), lit(parts - 1))))
        .filter((col("upto") - col("ties") < position) & (position <= col("upto")))
        .select(key, "cut", value)
    )


def with_group_median(
    df: DataFrame, key: str, value: str, hot_key_threshold: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Add ``group_rows`` and ``median``, the exact lower median of each row's group.

    Unskewed groups use one shuffle and a window. Groups with more than ``hot_key_threshold`` rows
    use ``compute_exact_quantiles`` instead. That path is limited to the ``MOST_HOT_GROUPS`` largest
    to bound the broadcast; any group beyond the limit has under ``1 / MOST_HOT_GROUPS`` of all rows.
    """
    group_sizes = df.groupBy(key).agg(count("*").alias("group_rows"))
    largest_groups = group_sizes.filter(col("group_rows") > hot_key_threshold).orderBy(
        desc("group_rows"), key
    )
    hot_keys = keep(largest_groups.limit(MOST_HOT_GROUPS), "hot-groups")

    ordered_window = Window.partitionBy(key).orderBy(value)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "position": row_number().over(ordered_window),
        "group_rows": count("*").over(full_window),
    }
    median_value = when(col("position") == F.expr("(group_rows + 1) div 2"), col(value))
    unskewed_df = (
        df.join(broadcast(hot_keys), key, "left_anti")
        .withColumns(window_cols)
        .withColumn("median", F.max(median_value).over(full_window))
        .drop("position")
    )
    if hot_keys.isEmpty():
        return unskewed_df
    skewed_df = keep(df.join(broadcast(hot_keys), key), "hot-rows")
    medians = compute_exact_quantiles(skewed_df, key, value, parts=2).select(
        key, col(value).alias("median")
    )
    return unskewed_df.unionByName(skewed_df.join(broadcast(medians), key))
