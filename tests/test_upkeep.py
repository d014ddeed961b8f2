"""Tests for lake maintenance: undated files, schema evolution, compaction and PII erasure."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType, StringType

from tallylake import Lake
from tallylake.jobs import compaction, erasure
from tallylake.operators.silver import to_silver
from tallylake.schemas import BRONZE, PURCHASE, SUMMARY, columns
from tallylake.sources.files import generate_unique_name
from tests.support import (
    to_multiset,
    date,
    list_data_files,
    create_df,
    march_dates,
    purchase_row,
    fail_during_partition_swap,
)


def collect_silver_ids(lake):
    return sorted(
        (row.ingestion_date.day, row.customer_id)
        for row in lake.silver.read().collect()
    )


def test_compaction_recovers_from_failure_without_data_loss_and_is_idempotent(
    spark, lake, monkeypatch
):
    rows = [purchase_row(n, n / 7, day=1) for n in range(20_000)] + [
        purchase_row(day=2)
    ] * 9
    for batch, num_files in ((rows, 30), ([purchase_row(day=3)], 1)):
        lake.silver.replace(
            to_silver(create_df(spark, BRONZE, batch)).repartition(num_files),
            grouped=True,
        )
    rows_before = to_multiset(lake.silver.read())
    already_compact_files = list_data_files(
        lake.path("silver/ingestion_date=2024-03-03")
    )

    fail_during_partition_swap(monkeypatch)
    with pytest.raises(OSError):
        compaction.compact(lake.silver, 100_000)
    compaction.compact(Lake(spark, lake.root).silver, 100_000)
    assert to_multiset(lake.silver.read()) == rows_before
    file_counts = {
        day: num_files
        for day, num_files, _ in compaction.get_daily_file_stats(lake.silver).collect()
    }
    assert 1 < file_counts.pop(date(1)) < 6 and set(file_counts.values()) == {1}
    assert lake.silver.list_files().filter("length > 100000").isEmpty()
    assert (
        list_data_files(lake.path("silver/ingestion_date=2024-03-03"))
        == already_compact_files
    )
    assert compaction.compact(lake.silver, 100_000) == []


def count_rows_read(spark, action):
    """Run ``action`` and return the total number of input records read by its Spark stages."""
    sc = spark.sparkContext
    job_group_id = generate_unique_name()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(x).inputRecords()
        for x in stage_ids
        if tracker.getStageInfo(x)
    )


def test_erasure_reads_recent_purchases_once(spark, lake):
    purchases = [purchase_row(n % 10, day=9) for n in range(10_000)] + [
        purchase_row(99, day=1)
    ]
    lake.bronze.replace(create_df(spark, BRONZE, purchases))
    assert (
        10_000
        < count_rows_read(spark, lambda: erasure.erase_inactive(lake, 2))
        < 15_000
    )
    assert to_multiset(
        lake.bronze.read().filter("email IS NULL").select("customer_id")
    ) == to_multiset([(99,)])


@pytest.mark.parametrize("active, lapsed", [(2000, 1), (1, 2000)])
def test_erasure_skips_empty_partitions_and_preserves_nulls_and_duplicates(
    spark, lake, active, lapsed
):
    unchanged_rows = [purchase_row(n, day=5) for n in range(active)] + [
        purchase_row(None),
        purchase_row(0),
    ] * 2
    unchanged_rows.append(purchase_row(0, ingestion_date=None))
    inactive_rows = [purchase_row(-n - 1, day=3) for n in range(lapsed)] * 2
    lake.bronze.replace(create_df(spark, BRONZE, []), march_dates(20))
    lake.bronze.replace(create_df(spark, BRONZE, unchanged_rows + inactive_rows))

    assert erasure.erase_inactive(lake, retention_days=2) == 1
    erased_rows = [row | erasure.ERASED_VALUES for row in inactive_rows]
    assert to_multiset(lake.bronze.read()) == to_multiset(
        create_df(spark, BRONZE, unchanged_rows + erased_rows)
    )
