"""Directory listings and small JSON records, on any file system that Spark is configured for."""

from __future__ import annotations

import json
import re
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# For sources without size statistics, such as JDBC, the planner's estimate is in the exabytes.
_UNKNOWN_SIZE_THRESHOLD = 1 << 56


def generate_unique_name() -> str:
    """Return a file, directory or table name that is unique across runs and attempts."""
    return uuid.uuid4().hex


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_sql_literal(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal, for clauses that can't be parameterized."""
    return "'" + re.sub(r"[\\']", r"\\\g<0>", value) + "'"


def _normalize_uri(uri: str) -> str:
    return re.sub(r"^(\w+):///", r"\1:/", uri)


def to_arrow_uri(uri: str) -> str:
    """Convert a ``Folder.uri`` to the form Arrow file systems accept, for use within tasks."""
    return quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the input file paths of ``rows``, in the same format as ``Folder.path``."""
    return [unquote(_normalize_uri(uri)) for uri in rows.inputFiles()]


def estimate_size_bytes(rows: DataFrame) -> int | None:
    """Return the planner's file-based size estimate for ``rows``, or None if it is unknown."""
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < _UNKNOWN_SIZE_THRESHOLD else None


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative to it.

    ``path`` is made absolute, since the catalog resolves relative paths against its warehouse.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(f"{path}/")
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def _child(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's percent-encoded URI, with a trailing slash."""
        return _normalize_uri(self._child("").toUri().toString()).rstrip("/") + "/"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of everything under ``name``."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob, in sorted order."""
        statuses = (
            self._fs.globStatus(self._path_class(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def files(self, name: str, pattern: str) -> list[str]:
        """List the files directly under ``name`` that match a glob. Supports any file name."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = self._fs.listStatus(self._child(name), glob_filter)
        return [
            f"{name}/{status.getPath().getName()}"
            for status in statuses
            if status.isFile()
        ]

    def walk(self, name: str = "") -> Iterator[str]:
        """Yield all files at or under ``name``, including hidden files that Spark skips."""
        if self._fs.isFile(self._child(name)):
            yield name
        elif self.exists(name):
            for status in self._fs.listStatus(self._child(name)):
                child = f"{name}/{status.getPath().getName()}".removeprefix("/")
                yield from self.walk(child) if status.isDirectory() else [child]

    def create(self, name: str = "") -> None:
        """Create the directory ``name`` if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def move(self, name: str, target: Folder, target_name: str) -> None:
        """Move a file to ``target``. Never overwrites an existing file."""
        destination = target._child(target_name)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination):
            raise FileExistsError(
                f"{target.path}/{target_name} was written by another run"
            )
        if not self._fs.rename(self._child(name), destination):
            raise OSError(
                f"Could not move {self.path}/{name} to {target.path}/{target_name}"
            )

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new small file atomically."""
        temp_name = f"_draft-{generate_unique_name()}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def read_json(self, name: str) -> dict:
        return json.loads(self.read_bytes(name))

    def write_json(self, name: str, record: dict) -> None:
        self.write_bytes(name, json.dumps(record).encode())


class CommitLog:
    """A directory of versioned JSON records. The highest version describes the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._seen = 0

    def read(self, version: int) -> dict:
        return self._folder.read_json(f"{version:012d}.json")

    def latest(self) -> tuple[int, dict]:
        """Return the latest ``(version, record)``, or ``(0, {})`` if the log is empty.

        Versions are contiguous, so an exponential search from the last one seen avoids a listing.
        """
        step = 1
        while step:
            if self._folder.exists(f"{self._seen + step:012d}.json"):
                self._seen, step = self._seen + step, 2 * step
            else:
                step //= 2
        return self._seen, self.read(self._seen) if self._seen else {}

    def append(self, record: dict, after: int | None = None) -> int:
        """Append a record. With ``after``, fail if another writer has committed a later version."""
        version = (self.latest()[0] if after is None else after) + 1
        self._folder.write_json(f"{version:012d}.json", record)
        return version
