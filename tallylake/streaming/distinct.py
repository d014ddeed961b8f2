"""Deduplicate a stream of purchase records, however far apart the duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tallylake.lake import Lake
from tallylake.schemas import PURCHASE
from tallylake.session import temporary_conf_defaults
from tallylake.sources.partitions import read_partitions, overwrite_partitions
from tallylake.streaming.runner import start

DISTINCT_STREAM = "distinct_purchases"

# Unbounded state would outgrow the heap, and tracking its row count costs a lookup per write.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Return the distinct records not seen in any earlier batch. Requires update output mode.

    Rows without a purchase ID are indistinguishable from new purchases, so all are kept. The rest
    are aggregated, because a streaming ``dropDuplicates`` would shuffle every duplicate of a record
    to one task. A record is new if all its occurrences have the same batch timestamp.
    """
    has_id = col("purchase_id").isNotNull()
    flagged_df = (
        purchases.filter(has_id)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*PURCHASE.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    new_df = flagged_df.filter("is_new").select(*PURCHASE.names)
    return new_df.union(purchases.filter(~has_id).select(*PURCHASE.names))


def start_deduplication_stream(
    lake: Lake, purchases: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each record to the table that ``read_distinct`` reads.

    Each batch overwrites its own partition, so replays are idempotent. The state store fixes
    ``spark.sql.shuffle.partitions`` on the first start, so size it for the full history.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumn("batch", lit(batch_id))
        overwrite_partitions(output_df, lake.path(DISTINCT_STREAM), ["batch"])

    with temporary_conf_defaults(purchases.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start(
            lake,
            DISTINCT_STREAM,
            deduplicate_purchases(purchases),
            write_batch,
            interval,
            "update",
        )


def read_distinct(lake: Lake) -> DataFrame:
    """Read all deduplicated purchases written so far."""
    return read_partitions(lake.spark, lake.path(DISTINCT_STREAM), PURCHASE)
