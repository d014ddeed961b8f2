"""A write-ahead journal for rewrites that overwrite their own input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.sources.files import CommitLog, escape_glob
from tallylake.sources.workspace import new_scratch_path


class Journal:
    """Holds the new rows in scratch storage from ``begin`` to ``end``, so a retry can recover."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._log = CommitLog(spark, path)

    def begin(self, df: DataFrame, **details: object) -> None:
        scratch_path = new_scratch_path(self._spark, "rewrite")
        df.write.parquet(scratch_path)
        self._log.append(
            {"copy": scratch_path, "schema": df.schema.jsonValue(), "details": details}
        )

    def pending(self) -> tuple[DataFrame, dict] | None:
        """Return the rows and details of an unfinished rewrite, or None if there is none."""
        _, record = self._log.latest()
        if not record:
            return None
        reader = self._spark.read.schema(StructType.fromJson(record["schema"]))
        return reader.parquet(escape_glob(record["copy"])), record["details"]

    def end(self) -> None:
        self._log.append({})
