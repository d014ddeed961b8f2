"""Summary storage: Parquet snapshots and a commit log that tracks the current one.

A commit is one small file that references a completed snapshot and the loads it contains. Merges
are therefore atomic, and the list of merged days is always consistent with the data.

A small merge writes only its own balances as a delta, which is merged on read. Once the deltas
reach a set fraction of the snapshot's size, a new snapshot is written. Snapshots are bucketed by
customer, so both paths shuffle only the changes, never the summary.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallylake.days import Day
from tallylake.schemas import SUMMARY_DELTA, STORED_SUMMARY
from tallylake.sources.files import (
    CommitLog,
    Folder,
    escape_glob,
    generate_unique_name,
    to_sql_literal,
)
from tallylake.sources.loads import Load
from tallylake.sources.partitions import conform_to_schema, create_empty_df

BUCKET_BYTES = 128 << 20
# Total delta size is capped at these fractions of the snapshot or a bucket, whichever is larger.
ADDITIONS_PER_SNAPSHOT = 1 / 4
ADDITIONS_PER_BUCKET = 1 / 32
# Unless this option is disabled, Spark treats a table's location as a glob pattern.
_GLOB_PATHS_OPTION = "__globPaths__"


class Snapshot(NamedTuple):
    """A directory with one row per customer."""

    name: str
    buckets: int


class SummaryDelta(NamedTuple):
    """A directory with the balances of one merge, or of several if compacted (``level`` > 0)."""

    name: str
    size: int
    level: int


@dataclass(frozen=True)
class Version:
    """A version of the summary: ``opening`` plus ``loads`` equals ``rows`` plus ``additions``.

    ``batches`` maps each stream to its last merged batch ID. Version 0 is the empty summary.
    """

    number: int = 0
    rows: Snapshot | None = None
    opening: Snapshot | None = None
    loads: tuple[Load, ...] = ()
    batches: Mapping[str, int] = field(default_factory=dict)
    additions: tuple[SummaryDelta, ...] = ()

    @property
    def days(self) -> frozenset[Day]:
        """The ingestion days that were merged."""
        return frozenset().union(*(load.days for load in self.loads))

    def to_json(self) -> dict:
        loads = [load.to_json() for load in self.loads]
        serializable_fields = ("rows", "opening", "batches", "additions")
        return {name: getattr(self, name) for name in serializable_fields} | {
            "loads": loads
        }

    @classmethod
    def from_json(cls, number: int, record: dict) -> Version:
        snapshot, opening = (
            record[key] and Snapshot(*record[key]) for key in ("rows", "opening")
        )
        loads = tuple(map(Load.from_json, record["loads"]))
        deltas = tuple(SummaryDelta(*parts) for parts in record.get("additions", ()))
        return cls(number, snapshot, opening, loads, record["batches"], deltas)


class SummaryStore:
    """Reads and commits versions of the summary."""

    def __init__(
        self, spark: SparkSession, path: str, bucket_bytes: int = BUCKET_BYTES
    ) -> None:
        self._spark = spark
        self._bucket_bytes = bucket_bytes
        self._snapshots = Folder(spark, f"{path}/snapshots")
        self._additions = Folder(spark, f"{path}/additions")
        self.snapshots_path, self.additions_path = (
            self._snapshots.path,
            self._additions.path,
        )
        self._log = CommitLog(spark, f"{path}/commits")

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the current version by default."""
        if number is None:
            number, record = self._log.latest()
        else:
            record = self._log.read(number) if number else {}
        return Version.from_json(number, record) if record else Version()

    def commit(self, updated: Version) -> Version:
        """Commit an updated copy of the current version. Fails on a concurrent commit."""
        return replace(
            updated, number=self._log.append(updated.to_json(), after=updated.number)
        )

    def read(self, snapshot: Snapshot | None) -> DataFrame:
        """Read a snapshot as a table that the planner knows is bucketed by customer."""
        if snapshot is None:
            return create_empty_df(self._spark, STORED_SUMMARY)
        if not self._snapshots.exists(snapshot.name):
            raise FileNotFoundError(f"The snapshot {self.path_of(snapshot)} is gone")
        with self._passing_table() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({STORED_SUMMARY.toDDL()}) USING parquet "
                f"OPTIONS ({_GLOB_PATHS_OPTION} = false) "
                "CLUSTERED BY (customer_id) SORTED BY (customer_id) "
                f"INTO {snapshot.buckets} BUCKETS "
                f"LOCATION {to_sql_literal(self.path_of(snapshot))}"
            )
            return self._spark.table(table)

    def write(self, df: DataFrame, buckets: int) -> Snapshot:
        """Write a snapshot of rows already partitioned by customer. Not visible until committed."""
        return self._write(df, Snapshot(generate_unique_name(), buckets), "error")

    def _write(self, df: DataFrame, snapshot: Snapshot, mode: str) -> Snapshot:
        writer = df.selectExpr(*STORED_SUMMARY.names).write.format("parquet").mode(mode)
        writer = writer.bucketBy(snapshot.buckets, "customer_id").sortBy("customer_id")
        with self._passing_table() as table:
            writer.option(_GLOB_PATHS_OPTION, False).saveAsTable(
                table, path=self.path_of(snapshot)
            )
        return snapshot

    def has_room(self, version: Version, incoming_bytes: int) -> bool:
        """Return whether ``incoming_bytes`` can be written as a delta instead of a new snapshot."""
        if version.rows is None:
            return False
        max_delta_bytes = max(
            ADDITIONS_PER_SNAPSHOT * self._snapshots.size(version.rows.name),
            ADDITIONS_PER_BUCKET * self._bucket_bytes,
        )
        return (
            sum(delta.size for delta in version.additions) + incoming_bytes
            <= max_delta_bytes
        )

    def read_additions(self, deltas: Sequence[SummaryDelta]) -> DataFrame:
        """Read ``deltas`` using ``schemas.SUMMARY_DELTA``."""
        paths = [escape_glob(self.path_of(delta)) for delta in deltas]
        return self._spark.read.schema(SUMMARY_DELTA).parquet(*paths)

    def write_addition(self, df: DataFrame, level: int = 0) -> SummaryDelta:
        """Write a delta using ``schemas.SUMMARY_DELTA``. Not visible until committed."""
        name = generate_unique_name()
        conform_to_schema(df, SUMMARY_DELTA).write.parquet(
            f"{self.additions_path}/{name}"
        )
        return SummaryDelta(name, self._additions.size(name), level)

    def combine(self, deltas: Sequence[SummaryDelta]) -> SummaryDelta:
        """Compact several deltas into one."""
        df = self.read_additions(deltas).hint("rebalance")
        return self.write_addition(df, deltas[0].level + 1)

    def overwrite_snapshot(self, name: str, df: DataFrame) -> None:
        """Overwrite an otherwise immutable snapshot. Only for use by data erasure."""
        versions = map(self.version, range(self.version().number, 0, -1))
        matches = (
            x
            for version in versions
            for x in (version.rows, version.opening)
            if x and x.name == name
        )
        snapshot = next(matches, None) or Snapshot(name, self.buckets_after(None, None))
        self._write(
            df.repartition(snapshot.buckets, "customer_id"), snapshot, "overwrite"
        )

    def overwrite_addition(self, name: str, df: DataFrame) -> None:
        """Overwrite an otherwise immutable delta. Only for use by data erasure."""
        df.write.parquet(f"{self.additions_path}/{name}", "overwrite")

    def buckets_after(
        self, previous: Snapshot | None, incoming_bytes: int | None = 0
    ) -> int:
        """Return the bucket count for the next snapshot.

        The count only grows by doubling, so each old bucket splits without a shuffle. Input of
        unknown size is assumed to fill one bucket per shuffle partition.
        """
        if incoming_bytes is None:
            shuffle_partitions = int(
                self._spark.conf.get("spark.sql.shuffle.partitions")
            )
            incoming_bytes = shuffle_partitions * self._bucket_bytes
        buckets, stored_bytes = 1, 0
        if previous:
            buckets = previous.buckets
            stored_bytes = self._snapshots.size(previous.name)
        buckets_for_size = max(stored_bytes, incoming_bytes) / self._bucket_bytes
        target_buckets = max(
            buckets_for_size, self._spark.sparkContext.defaultParallelism
        )
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        while buckets < target_buckets and 2 * buckets <= max_buckets:
            buckets *= 2
        return buckets

    def path_of(self, dataset: Snapshot | SummaryDelta) -> str:
        """Return the directory path of a snapshot or delta."""
        base_path = (
            self.snapshots_path
            if isinstance(dataset, Snapshot)
            else self.additions_path
        )
        return f"{base_path}/{dataset.name}"

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through its catalog. The table is external, so dropping it
        leaves the files in place.
        """
        table = f"tallylake_snapshot_{generate_unique_name()}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
