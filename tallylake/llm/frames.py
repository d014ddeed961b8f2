"""Join and expression helpers shared by several operators. None of them use Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, struct, transform, xxhash64

from tallylake.operators.skew import is_broadcastable


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Identical rows share a key."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def count_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def repartition_groups(df: DataFrame, num_groups: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to spread small but compute-heavy groups across separate tasks."""
    spark = df.sparkSession
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    # Over-partition so that two groups rarely hash to the same partition.
    return df.repartition(min(4 * num_groups, max_partitions), *keys)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it is small enough. Assumes the join key is not skewed."""
    return broadcast(df) if is_broadcastable(df) else df


def join_on_row_key(docs: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join documents with a materialized table whose ``row`` column holds their ``row_key``."""
    key_col = unique_column_name(docs, "row")
    lookup = broadcast_if_small(lookup.withColumnRenamed("row", key_col))
    return docs.join(lookup, row_key() == col(key_col), how).drop(key_col)
