"""Distribute the library's code and tokenizer files to executors."""

from __future__ import annotations

import os
import posixpath
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tallylake.sources.files import Folder

BATCH_BYTES = 7 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "tallylake-tasks.zip"


def prepare_tasks(spark: SparkSession) -> None:
    """Configure a session to run this library's Python tasks.

    Unless already configured, the Arrow batch size is lowered from Spark's 64 MB default. Tasks
    only process a few MB at a time, and each batch has several copies outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python tasks, once per application.

    Spark keeps the archive with the application's files and also distributes it to new executors.
    """
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # Imported from an archive, which spark-submit already distributes.
        return
    path = Path(SparkFiles.getRootDirectory(), "tallylake-code", _ARCHIVE)
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(
        path, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    sc.addPyFile(str(path))


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` under the directory in the ``TOKENIZER_DIR`` environment variable."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return posixpath.join(folder, name)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file from local disk or any file system that Spark is configured for."""
    if os.path.isfile(path):
        return Path(path).read_bytes()
    folder, name = posixpath.split(path)
    return Folder(spark, folder or ".").read_bytes(name)
