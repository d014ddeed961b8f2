"""Parquet tables partitioned by ingestion day, such as silver and gold."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from tallylake.days import DAY_PARTITION_COLUMNS, Day, DayObserver, lookup_by_day
from tallylake.schemas import OVERSIZED, columns
from tallylake.session import batched_listing
from tallylake.sources.files import (
    CommitLog,
    Folder,
    escape_glob,
    generate_unique_name,
    to_sql_literal,
)
from tallylake.sources.journal import Journal
from tallylake.sources.partitions import (
    repartition_for_write,
    conform_to_schema,
    is_clustered,
    create_empty_df,
    read_partitions,
    overwrite_partitions,
)

# Above this many days, listing the table once is cheaper than checking each partition path.
MAX_DAYS_CHECKED_INDIVIDUALLY = 31
_FILE_NUMBER = "_file_number"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class DayTable:
    """A table that is read and overwritten by daily partition.

    It is partitioned by ``ingestion_date`` if its schema has that column, otherwise by year, month
    and day, which other tools may have written zero-padded. If ``sql_name`` is set, the table is
    also registered in the session catalog, and each partition is added as soon as it is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sql_name: str | None = None,
    ) -> None:
        self.spark = spark
        self._given = schema
        self.sql_name = sql_name
        self.partition_by = (
            ("ingestion_date",)
            if "ingestion_date" in schema.names
            else DAY_PARTITION_COLUMNS
        )
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._added = CommitLog(spark, f"{self.path}/_columns")
        self._journal = Journal(spark, f"{self.path}/_rewrites")

    @property
    def schema(self) -> StructType:
        """The base schema plus any columns added by ``widen``."""
        _, added_json = self._added.latest()
        return (
            columns(self._given, StructType.fromJson(added_json))
            if added_json
            else self._given
        )

    def widen(self, fields: Iterable[StructField]) -> None:
        """Add missing columns to the schema. Existing files are unchanged and read them as null."""
        fields_by_name = {field.name.lower(): field for field in self.schema}
        original_count = len(fields_by_name)
        for field in fields:
            table_field = fields_by_name.setdefault(
                field.name.lower(), StructField(field.name, field.dataType)
            )
            if table_field.dataType != field.dataType:
                raise ValueError(
                    f"{self.path} has {field.name} as {table_field.dataType.simpleString()}"
                )
        if len(fields_by_name) > original_count:
            self._added.append(
                StructType([*fields_by_name.values()][len(self._given) :]).jsonValue()
            )

    def _conformed(self, df: DataFrame) -> DataFrame:
        schema = self.schema
        input_columns = {name.lower() for name in df.columns}
        optional_columns = [*schema.names[len(self._given) :], *OVERSIZED.names]
        return conform_to_schema(
            df,
            schema,
            [name for name in optional_columns if name.lower() not in input_columns],
        )

    def _values(self, day: Day) -> dict[str, object]:
        return (
            day._asdict()
            if self.partition_by == DAY_PARTITION_COLUMNS
            else {"ingestion_date": str(day)}
        )

    def _partition(self, day: Day) -> str:
        return "/".join(f"{name}={value}" for name, value in self._values(day).items())

    def _any_partition(self) -> str:
        return "/".join(f"{name}=*" for name in self.partition_by)

    def _day(self, partition: str) -> Day:
        values = [segment.partition("=")[2] for segment in partition.split("/")]
        if self.partition_by == DAY_PARTITION_COLUMNS:
            return Day(*map(int, values))
        return Day.of(dt.date.fromisoformat(values[0]))

    def _spellings(self, day: Day) -> list[str]:
        if self.partition_by != DAY_PARTITION_COLUMNS:
            return [self._partition(day)]
        return ["year={}/month={}/day={}".format(*parts) for parts in day.spellings()]

    def _stored(self, days: Iterable[Day] | None) -> dict[str, Day]:
        """Map existing partition paths to their days, optionally restricted to ``days``."""
        days = None if days is None else set(days)
        if days is not None and len(days) <= MAX_DAYS_CHECKED_INDIVIDUALLY:
            candidates = {name: day for day in days for name in self._spellings(day)}
            return {
                name: day
                for name, day in candidates.items()
                if self._folder.exists(name)
            }
        partitions = {
            name: self._day(name) for name in self._folder.find(self._any_partition())
        }
        return {
            name: day for name, day in partitions.items() if days is None or day in days
        }

    def days(self, among: Iterable[Day] | None = None) -> list[Day]:
        """Return the sorted days that have a partition, including empty partitions."""
        return sorted(set(self._stored(among).values()))

    def last_filled_day(self) -> Day | None:
        """Return the latest non-empty day, or None, without reading earlier partitions."""
        partitions = self._folder.find(
            "/".join(f"{name}=[0-9]*" for name in self.partition_by)
        )
        days_desc = sorted(map(self._day, partitions), reverse=True)
        return next((day for day in days_desc if not self.read([day]).isEmpty()), None)

    def require(self, day: Day) -> Day:
        """Return ``day``, or raise ``FileNotFoundError`` if its partition does not exist."""
        if not self.days(among=[day]):
            raise FileNotFoundError(f"{self.path} has no day {day}")
        return day

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all) without listing files in the others."""
        partitions = [""] if days is None else sorted(self._stored(days))
        return read_partitions(self.spark, self.path, self.schema, partitions)

    def list_files(self) -> DataFrame:
        """List each data file's partition values and ``length`` in bytes, without reading it."""
        partition_schema = StructType([self._given[name] for name in self.partition_by])
        if not self.days():
            return create_empty_df(
                self.spark, columns(partition_schema, length=LongType())
            )
        reader = self.spark.read.format("binaryFile").schema(
            f"{_BINARY_FILE_SCHEMA}, {partition_schema.toDDL()}"
        )
        with batched_listing(self.spark):
            return reader.load(escape_glob(self.path)).select(
                *partition_schema.names, "length"
            )

    def replace(
        self, df: DataFrame, days: Collection[Day] = (), grouped: bool = False
    ) -> list[Day]:
        """Overwrite the partitions present in ``df`` and return their days.

        Any of ``days`` with no rows is truncated. If only one day is given, its partition is
        created even when empty, so downstream jobs can distinguish it from a day that never ran.
        Pass ``grouped`` if each task holds only a few days, to skip the shuffle that otherwise
        prevents small files.
        """
        self.finish_rewrite()
        return self._replace(df, days, grouped)

    def _replace(
        self, df: DataFrame, days: Collection[Day], grouped: bool
    ) -> list[Day]:
        df = self._conformed(df)
        existing_partitions = self._stored(days or None)
        with repartition_for_write(
            df, self.partition_by, grouped or len(days) == 1
        ) as output_df:
            observer = DayObserver(output_df)
            overwrite_partitions(observer.rows, self.path, self.partition_by)
        written_days = observer.days()
        replaced_days = {*days, *written_days}
        target_partitions = {
            name for name, day in existing_partitions.items() if day in replaced_days
        }
        if len(days) == 1:
            target_partitions.update(map(self._partition, days))
        for name in target_partitions.difference(map(self._partition, written_days)):
            self._write_empty(name)
        self._announce(written_days)
        return written_days

    def replace_from_scan(self, df: DataFrame, days: Collection[Day] = ()) -> list[Day]:
        """Like ``replace``, for a DataFrame read directly from files. Shuffles only if needed."""
        return self.replace(
            df, days, len(days) == 1 or is_clustered(df, self.partition_by)
        )

    def rewrite(
        self, df: DataFrame, days: Sequence[Day], file_counts: Sequence[int] = ()
    ) -> None:
        """Like ``replace``, but safe when ``df`` reads from the partitions being overwritten.

        The rows are copied to the journal first. If the rewrite is interrupted, the table's next
        write completes it from that copy. ``file_counts`` sets the number of files for each day.
        """
        self.finish_rewrite()
        df = self._conformed(df)
        if file_counts:
            offset, num_files = (
                lookup_by_day(df, days, x)
                for x in (accumulate([0, *file_counts]), file_counts)
            )
            file_index = pmod(xxhash64(monotonically_increasing_id()), num_files)
            df = df.withColumn(_FILE_NUMBER, (offset + file_index).cast("int"))
        self._journal.begin(df, days=days, files=sum(file_counts))
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending ``rewrite``. Call this before reading the input for another one."""
        if pending := self._journal.pending():
            df, metadata = pending
            if num_files := metadata["files"]:
                df = df.repartitionById(num_files, _FILE_NUMBER)
            self._replace(
                df, [Day(*parts) for parts in metadata["days"]], grouped=num_files > 0
            )
            self._journal.end()

    def _write_empty(self, partition: str) -> None:
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def append_once(self, df: DataFrame, staging_path: str) -> list[Day]:
        """Append ``df`` idempotently and return the affected days.

        ``staging_path`` serves as the idempotency key.
        """
        self.hold(df, staging_path)
        return self.release(staging_path)

    def hold(self, df: DataFrame, staging_path: str) -> None:
        """Stage ``df`` under ``staging_path``, unless ``receipt.json`` marks it already staged."""
        staging_folder = Folder(self.spark, staging_path)
        if not staging_folder.exists("receipt.json"):
            attempt_id = generate_unique_name()
            with repartition_for_write(
                self._conformed(df), self.partition_by, grouped=True
            ) as output_df:
                observer = DayObserver(output_df)
                observer.rows.write.parquet(
                    f"{staging_path}/{attempt_id}", partitionBy=self.partition_by
                )
            staging_folder.write_json(
                "receipt.json", {"attempt": attempt_id, "days": observer.days()}
            )

    def release(self, staging_path: str) -> list[Day]:
        """Move any remaining staged files into the table and return all days in the append."""
        self.finish_rewrite()
        staging_folder = Folder(self.spark, staging_path)
        manifest = staging_folder.read_json("receipt.json")
        attempt_folder = Folder(self.spark, f"{staging_path}/{manifest['attempt']}")
        for name in attempt_folder.find(f"{self._any_partition()}/*.parquet"):
            attempt_folder.move(name, self._folder, name)
        days = [Day(*parts) for parts in manifest["days"]]
        self._announce(days)
        return days

    def register(self) -> None:
        """Create the external catalog table if it does not exist, and recover its partitions."""
        if not self.sql_name:
            raise ValueError(f"{self.path} was opened without a table name")
        self._folder.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION {to_sql_literal(self.path)}"
        )
        self.spark.catalog.recoverPartitions(self.sql_name)

    def _announce(self, days: Collection[Day]) -> None:
        if not self.sql_name:
            return
        if not self.spark.catalog.tableExists(self.sql_name):
            self.register()
        elif days:
            specs = [
                ", ".join(
                    f"{name} = '{value}'" for name, value in self._values(day).items()
                )
                for day in days
            ]
            partition_clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {partition_clauses}"
            )
        self.spark.catalog.refreshTable(self.sql_name)
