"""Loads: immutable sets of rows, looked up by the days they cover.

A load is visible only once a commit references it, so a partial write has no effect on readers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tallylake.days import Day, DayObserver, filter_by_days
from tallylake.schemas import GOLD, STAGED
from tallylake.sources.files import CommitLog, Folder, escape_glob, generate_unique_name
from tallylake.sources.partitions import create_empty_df


@dataclass(frozen=True)
class Load:
    """The rows for ``days`` in directory ``name``. ``whole`` is true if it has no other days.

    ``level`` is the number of times its rows have been compacted from smaller loads.
    """

    name: str
    days: frozenset[Day]
    whole: bool = True
    level: int = 0

    def to_json(self) -> dict:
        return vars(self) | {"days": sorted(self.days)}

    @classmethod
    def from_json(cls, record: dict) -> Load:
        days = frozenset(Day(*parts) for parts in record["days"])
        return cls(**record | {"days": days})


def filter_loads_by_days(
    loads: Iterable[Load], days: Iterable[Day]
) -> tuple[Load, ...]:
    """Restrict ``loads`` to ``days``, dropping loads that cover none of them."""
    requested_days = frozenset(days)
    return tuple(
        Load(
            load.name,
            load.days & requested_days,
            load.whole and load.days <= requested_days,
            load.level,
        )
        for load in loads
        if load.days & requested_days
    )


def exclude_days_from_loads(
    loads: Collection[Load], days: Iterable[Day]
) -> tuple[Load, ...]:
    """Exclude ``days`` from ``loads``, dropping loads that cover no other days."""
    return filter_loads_by_days(
        loads, {day for load in loads for day in load.days}.difference(days)
    )


class LoadFolder:
    """A directory of loads that share a schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)

    def write(
        self, df: DataFrame, days: Iterable[Day] = (), partition_by: Sequence[str] = ()
    ) -> Load:
        """Write a load covering the days in ``df``, plus ``days`` even if they have no rows."""
        name = generate_unique_name()
        observer = DayObserver(df)
        observer.rows.write.parquet(
            f"{self._folder.path}/{name}", partitionBy=list(partition_by)
        )
        return Load(name, frozenset(days).union(observer.days()))

    def read(self, loads: Iterable[Load], partition: str = "") -> DataFrame:
        """Read ``loads``. Loads with the same day filter, or no filter, share one scan."""
        paths_by_filter = defaultdict(list)
        for load in loads:
            if self._folder.exists(f"{load.name}/{partition}"):
                path = escape_glob(f"{self.path_of(load)}/{partition}")
                paths_by_filter[None if load.whole else load.days].append(path)
            elif not self._folder.exists(load.name):
                raise FileNotFoundError(f"The load {self.path_of(load)} is gone")
        scans = []
        for days, paths in paths_by_filter.items():
            df = self._spark.read.schema(self._schema).parquet(*paths)
            scans.append(df if days is None else filter_by_days(df, days))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self._spark, self._schema)
        )

    def size(self, load: Load) -> int:
        """Return the size of a load's directory in bytes."""
        return self._folder.size(load.name)

    def path_of(self, load: Load) -> str:
        """Return the path of a load's directory."""
        return f"{self._folder.path}/{load.name}"


class Staging:
    """Staging area for gold rows awaiting a summary merge, with rejected rows quarantined.

    Only one load is current at a time. Replaced loads are retained as the history of what was
    merged, which is needed to correct or retract a day.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.loads_path = f"{path}/loads"
        self._loads = LoadFolder(spark, self.loads_path, STAGED)
        self._log = CommitLog(spark, f"{path}/commits")

    def replace(self, df: DataFrame, days: Iterable[Day] = ()) -> Load:
        """Replace the staged load with ``df``. Rows with a non-null ``reason`` are rejected."""
        load = self._loads.write(
            _with_validation_status(df), days, partition_by=["verdict"]
        )
        self._log.append(load.to_json())
        return load

    def combine(self, loads: Sequence[Load]) -> Load:
        """Compact several loads into one, without changing the currently staged load."""
        df = self.rejected(loads).unionByName(
            self.accepted(loads), allowMissingColumns=True
        )
        days = {day for load in loads for day in load.days}
        load = self._loads.write(
            _with_validation_status(df.hint("rebalance")),
            days,
            partition_by=["verdict"],
        )
        return replace(load, level=loads[0].level + 1)

    def overwrite_load(self, name: str, df: DataFrame) -> None:
        """Overwrite an otherwise immutable load. Only for use by data erasure."""
        _with_validation_status(df).write.parquet(
            f"{self.loads_path}/{name}", "overwrite", "verdict"
        )

    def current(self) -> Load | None:
        """Return the currently staged load, or None if nothing was ever staged."""
        _, record = self._log.latest()
        return Load.from_json(record) if record else None

    def accepted(self, loads: Iterable[Load]) -> DataFrame:
        """Return the accepted rows of ``loads`` in the gold schema, with amounts in cents."""
        return self._loads.read(loads, "verdict=accepted").select(*GOLD.names)

    def rejected(self, loads: Iterable[Load]) -> DataFrame:
        """Return the rejected rows of ``loads`` with their rejection reason."""
        return self._loads.read(loads, "verdict=rejected")

    def size(self, load: Load) -> int:
        """Return the size of a load in bytes."""
        return self._loads.size(load)

    def path_of(self, load: Load) -> str:
        """Return the path of a load's directory."""
        return self._loads.path_of(load)


def _with_validation_status(df: DataFrame) -> DataFrame:
    status = when(col("reason").isNull(), "accepted").otherwise("rejected")
    return df.select(*STAGED.names, status.alias("verdict"))
