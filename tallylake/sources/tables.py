"""The exported tables of a lake, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.schemas import TABLES


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a table using its fixed schema from ``schemas.TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(f"{base_path}/{name}.parquet")
