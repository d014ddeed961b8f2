"""Streaming jobs that incrementally update daily totals, top-N lists and the summary.

Rows may arrive arbitrarily late, so totals are never final and can't be evicted by a watermark.
Rather than hold the full history in a state store, the jobs persist unrounded daily subtotals. A
batch reads and replaces only the days it affects, so its cost doesn't grow with history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType

from tallylake.days import Day, collect_days, day_predicate
from tallylake.jobs.layers import store_gold
from tallylake.jobs.summary import merge_batch
from tallylake.lake import Lake
from tallylake.operators.gold import (
    aggregate_subtotals,
    subtotals_to_gold,
    to_subtotals,
    with_total,
)
from tallylake.operators.rankings import TOP_N, get_top_customers_per_period
from tallylake.operators.silver import USD_TO_AUD, Conversion, to_silver
from tallylake.schemas import CUSTOMER, MONEY, columns
from tallylake.sources.files import CommitLog
from tallylake.sources.loads import (
    Load,
    LoadFolder,
    filter_loads_by_days,
    exclude_days_from_loads,
)
from tallylake.streaming.runner import start, stream_path

GOLD_STREAM = "gold_totals"
TOP_STREAM = "top_customers"
SUMMARY_STREAM = "summary"
_TOP_LIST_SCHEMA = columns(
    ingestion_date=DateType(),
    place=IntegerType(),
    customer_id=LongType(),
    total_spent_aud=MONEY,
)


class RunningTotals:
    """Aggregates silver batches and calls ``publish`` with the full totals of the affected days.

    ``publish`` must overwrite those days. A batch is committed only after publishing, so a failed
    batch is retried from the start and a successful one is never counted twice.
    """

    def __init__(
        self,
        lake: Lake,
        stream_name: str,
        group_by: Sequence[str],
        publish: Callable[[DataFrame, frozenset[Day]], object],
    ) -> None:
        self._spark = lake.spark
        self._path = stream_path(lake, stream_name, "subtotals")
        self._log = CommitLog(lake.spark, stream_path(lake, stream_name, "commits"))
        self._per = group_by
        self._publish = publish

    def __call__(self, silver_df: DataFrame, batch_id: int) -> None:
        version, last_commit = self._log.latest()
        if batch_id <= last_commit.get("batch", -1):
            return
        active_loads = [
            Load.from_json(record) for record in last_commit.get("loads", ())
        ]
        if days := frozenset(collect_days(silver_df)):
            new_subtotals = to_subtotals(silver_df, self._per)
            store = LoadFolder(self._spark, self._path, new_subtotals.schema)
            totals = aggregate_subtotals(
                new_subtotals.union(
                    store.read(filter_loads_by_days(active_loads, days))
                ),
                self._per,
            )
            load = store.write(totals.sortWithinPartitions("ingestion_date"))
            self._publish(store.read([load]), days)
            active_loads = [*exclude_days_from_loads(active_loads, days), load]
        record = {"batch": batch_id, "loads": [load.to_json() for load in active_loads]}
        self._log.append(record, after=version)


def start_gold_stream(
    lake: Lake,
    purchases: DataFrame,
    conversion: Conversion = USD_TO_AUD,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite the gold totals for the days affected by each batch of purchases.

    Open the lake with ``schemas.COUNTED_GOLD`` to also store each row's purchase count.
    """

    def publish(totals: DataFrame, days: frozenset[Day]) -> None:
        store_gold(lake, subtotals_to_gold(totals), days)

    running_totals = RunningTotals(lake, GOLD_STREAM, CUSTOMER.names, publish)
    return start(
        lake, GOLD_STREAM, to_silver(purchases, conversion), running_totals, interval
    )


class TopListStore:
    """Stores the daily top-N customer lists. They are small, so each snapshot holds every day."""

    def __init__(self, lake: Lake, places: int = TOP_N) -> None:
        self._editions = LoadFolder(
            lake.spark, lake.path("top_lists", "editions"), _TOP_LIST_SCHEMA
        )
        self._log = CommitLog(lake.spark, lake.path("top_lists", "commits"))
        self._places = places

    def read(self) -> DataFrame:
        """Read the latest snapshot of the top-N lists."""
        _, record = self._log.latest()
        return self._editions.read([Load.from_json(record)] if record else [])

    def publish(self, totals: DataFrame, days: frozenset[Day]) -> None:
        """Re-rank ``days`` from their full totals, as a refund can move anyone into the top N."""
        ranked_df = get_top_customers_per_period(
            with_total(totals), ["ingestion_date"], self._places
        )
        current_df = self.read()
        snapshot_df = (
            current_df.filter(~day_predicate(current_df, days))
            .union(ranked_df)
            .hint("rebalance")
        )
        self._log.append(self._editions.write(snapshot_df).to_json())


def start_top_lists_stream(
    lake: Lake,
    purchases: DataFrame,
    conversion: Conversion = USD_TO_AUD,
    interval: str | None = None,
    places: int = TOP_N,
) -> StreamingQuery:
    """Publish each day's top spenders after every batch. Read them with ``TopListStore``."""
    running_totals = RunningTotals(
        lake, TOP_STREAM, ["customer_id"], TopListStore(lake, places).publish
    )
    return start(
        lake, TOP_STREAM, to_silver(purchases, conversion), running_totals, interval
    )


def start_summary_stream(
    lake: Lake, gold_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch of gold rows into the summary, recording its batch ID in the same commit."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(lake, batch_df, SUMMARY_STREAM, batch_id)

    return start(lake, SUMMARY_STREAM, gold_df, process_batch, interval)
