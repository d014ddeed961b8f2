"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

What is written here survives the loss of any executor. Results are read from it lazily, so the
library leaves it in place; give the folder an expiry rule.
"""

from __future__ import annotations

import re
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.files import escape_glob, generate_unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_root()


@cache
def _get_local_temp_root() -> str:
    return Path(tempfile.mkdtemp(prefix="tallylake-")).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return f"{_get_shared_root(spark)}/tallylake/{label}-{generate_unique_name()}"


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame that reads it back.

    This truncates the lineage and gives the planner an accurate size for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
