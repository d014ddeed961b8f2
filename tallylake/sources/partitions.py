"""Read and overwrite the partitions of a Parquet dataset."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tallylake.schemas import sql_name
from tallylake.session import batched_listing, temporary_conf_defaults
from tallylake.sources.files import Folder, estimate_size_bytes, escape_glob

# Data counts as clustered if it needs at most this many files per task beyond one per partition.
EXTRA_FILES_PER_TASK = 12
# Above this many output files per task, it is faster to shuffle and spread them across tasks.
MAX_FILES_PER_TASK = 48
# The target size of a write task is the input size per core, clamped to these bounds.
MIN_TASK_BYTES = 2 << 20
MAX_TASK_BYTES = 128 << 20


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return conform_to_schema(spark.range(1), schema, absent=schema.names).limit(0)


def conform_to_schema(
    rows: DataFrame, schema: StructType, absent: Collection[str] = ()
) -> DataFrame:
    """Select and cast columns to match ``schema``, filling those in ``absent`` with nulls."""

    def build_cast_expr(field: StructField) -> str:
        name = sql_name(field.name)
        value = "NULL" if field.name in absent else name
        return f"CAST({value} AS {field.dataType.simpleString()}) AS {name}"

    return rows.selectExpr(*map(build_cast_expr, schema))


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Collection[str] = ("",),
) -> DataFrame:
    """Read a whole dataset or the given partitions. A missing dataset reads as empty."""
    if not partitions or not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    with batched_listing(spark):
        df = reader.parquet(
            *[escape_glob(f"{path}/{partition}") for partition in partitions]
        )
    return df.selectExpr(*map(sql_name, schema.names))


def is_clustered(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether each task covers only a few output partitions, as in a date-sorted export.

    This evaluates the partition columns of ``rows``, so call it on a scan, not on an aggregate.
    A scan too small to keep all cores busy is cheaper to shuffle than to check.
    """
    task_partitions = rows.select(
        spark_partition_id(), xxhash64(*partition_by).alias("partition")
    )
    num_tasks = task_partitions.rdd.getNumPartitions()
    if num_tasks < rows.sparkSession.sparkContext.defaultParallelism:
        return False
    num_files, num_partitions = (
        task_partitions.distinct()
        .agg(count("*"), approx_count_distinct("partition"))
        .first()
    )
    return num_files <= min(
        num_partitions + EXTRA_FILES_PER_TASK * num_tasks,
        MAX_FILES_PER_TASK * num_tasks,
    )


@contextmanager
def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], grouped: bool
) -> Iterator[DataFrame]:
    """Yield ``rows`` to write within the block, rebalanced by partition unless already ``grouped``.

    Without the shuffle, every task would write a small file to every partition. Large partitions
    and input files are split across tasks by size. Small partitions are spread over all cores,
    since the cost of opening their files dominates.
    """
    settings = _task_size_settings(rows)
    if not grouped:
        rows = rows.hint("rebalance", *partition_by)
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
    with temporary_conf_defaults(rows.sparkSession, settings):
        yield rows


def _task_size_settings(rows: DataFrame) -> dict[str, str]:
    size_bytes = estimate_size_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    bytes_per_core = MAX_TASK_BYTES if size_bytes is None else size_bytes // num_cores
    task_bytes = min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        # As with Spark's defaults, a task reads at most 32 small files.
        "spark.sql.files.openCostInBytes": str(task_bytes // 32),
    }


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)
