"""Spark data source for WARC files: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

The reader plans one partition per file, or several if a ``.splits`` sidecar file lists record
offsets. Filters on header columns can be pushed down. Headers are parsed first, and the payload is
decoded only if the record matches and the schema includes ``payload`` or ``http_head``.

Each task attempt writes its own files. A ``_manifest`` file lists the output of successful attempts
and readers ignore uncommitted files in the directory, so retries never produce duplicate records.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import operator
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import count
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallylake.llm.shipping import prepare_tasks
from tallylake.llm.warc_records import (
    HTTP_MESSAGE,
    Record,
    build_gzip_member,
    read_records,
    serialize_record,
)
from tallylake.sources.files import Folder, to_arrow_uri, generate_unique_name

# Maps column names to WARC header names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = StructType(
    [
        *[StructField(column, StringType()) for column in HEADER_COLUMNS],
        StructField("content_length", LongType()),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("http_head", StringType()),
        StructField("payload", BinaryType()),
        StructField("file", StringType()),
        StructField("offset", LongType()),
    ]
)
PARTITION_BYTES = 64 << 20
FILE_BYTES = 1 << 30
SPLIT_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096
_MANIFEST = "_manifest"
_SPLITS = ".splits"
_NON_HEADER_COLUMNS = ("headers", "http_head", "payload", "file", "offset")

# For each pushed filter type, the function comparing a non-null header with the filter value.
_COMPARISONS: dict[type, Callable] = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, values: value in values
    or (None if None in values else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    prepare_tasks(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    condition: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read records from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    ``columns`` selects fields from ``SCHEMA``. Any other name reads the matching header, with ``_``
    in place of ``-``. Missing headers are null. ``headers`` holds all headers, keyed by lowercase
    name. For HTTP messages, ``payload`` is the raw body and ``http_head`` is the start line and
    HTTP headers.

    Header predicates in ``condition`` are pushed down. Filters applied later are not, because Spark
    4.1 caches the last filters pushed to a Python source and would apply them to its other queries.
    """
    register(spark)
    fields = {field.name: field for field in SCHEMA}
    selected_fields = [
        fields.get(name, StructField(name, StringType())) for name in columns or fields
    ]
    reader = (
        spark.read.format("warc").schema(StructType(selected_fields)).options(**options)
    )
    records = reader.load(Folder(spark, path).uri().rstrip("/"), pushdown=True).where(
        condition
    )
    # observe() acts as a pushdown barrier for downstream filters.
    return records.observe(
        f"warc_{generate_unique_name()}", count("*").alias("records")
    )


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append one record per row to the directory ``path``, gzipped unless ``compression="none"``.

    Rows may include any of ``HEADER_COLUMNS``, a map of additional ``headers``, an ``http_head``
    and a ``payload``. Null headers are omitted, except that type, ID and date get defaults. A null
    payload is written as empty.
    """
    register(records.sparkSession)
    writer = records.write.format("warc").options(**options).mode("append")
    writer.save(Folder(records.sparkSession, path).uri().rstrip("/"))


class WarcDataSource(source.DataSource):
    """Data source for the ``warc`` format.

    Read options: ``partition_bytes`` and ``pushdown``. Pushdown is safe only if every query on the
    DataFrame uses the same filters. Write options: ``compression``, ``file_bytes`` and
    ``split_bytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcDataSourceReader:
        partition_bytes = int(self.options.get("partition_bytes", PARTITION_BYTES))
        pushdown = self.options.get("pushdown", "").lower() == "true"
        return WarcDataSourceReader(
            self.options["path"], schema, partition_bytes, pushdown
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcDataSourceWriter:
        compression = self.options.get("compression", "gzip")
        if overwrite or compression not in ("gzip", "none"):
            raise ValueError(
                "WARC files can only be appended, with compression gzip or none"
            )
        return WarcDataSourceWriter(
            self.options["path"],
            compression == "gzip",
            int(self.options.get("file_bytes", FILE_BYTES)),
            int(self.options.get("split_bytes", SPLIT_BYTES)),
        )


@dataclass
class FileRange(source.InputPartition):
    path: str
    start: int
    stop: int


class WarcDataSourceReader(source.DataSourceReader):
    def __init__(
        self, uri: str, schema: StructType, partition_bytes: int, pushdown: bool
    ) -> None:
        self._uri, self._schema = uri, schema
        self._partition_bytes = partition_bytes
        self._pushdown = pushdown
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        """Push down header filters, if enabled, and return the rest for Spark to evaluate."""
        self._filters = [f for f in filters if self._pushdown and _is_header_filter(f)]
        return [f for f in filters if f not in self._filters]

    def partitions(self) -> list[FileRange]:
        fs, root = _resolve_filesystem(self._uri)
        ranges = []
        for file in _list_warc_files(fs, root):
            starts = [0]
            for offset in self._split_points(fs, file):
                if offset - starts[-1] >= self._partition_bytes and offset < file.size:
                    starts.append(offset)
            ranges += [
                FileRange(file.path, *bounds)
                for bounds in zip(starts, [*starts[1:], file.size])
            ]
        return ranges

    def _split_points(self, fs: FileSystem, file: FileInfo) -> list[int]:
        splits_path = file.path + _SPLITS
        if file.size > self._partition_bytes and fs.get_file_info(splits_path).is_file:
            return _read_json(fs, splits_path)
        return []

    def read(self, partition: FileRange | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for record in self._wanted_records(partition):
            rows.append(_record_to_row(record, partition.path, schema.names))
            batch_bytes += len(rows[-1].get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _wanted_records(self, partition: FileRange) -> Iterator[Record]:
        fs, _ = _resolve_filesystem(self._uri)
        with io.BufferedReader(fs.open_input_file(partition.path), 1 << 18) as file:
            try:
                for record in read_records(file, partition.start, partition.stop):
                    if all(_evaluate_filter(f, record) for f in self._filters):
                        yield record
            except ValueError as error:
                raise ValueError(f"{partition.path}: {error}") from error


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcDataSourceWriter(source.DataSourceArrowWriter):
    def __init__(
        self, uri: str, compressed: bool, file_bytes: int, split_bytes: int
    ) -> None:
        self._uri, self._compressed = uri, compressed
        self._file_bytes = file_bytes
        self._split_bytes = split_bytes
        self._date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        fs, root = _resolve_filesystem(self._uri)
        fs.create_dir(root)
        records = (
            self._encoded(row) for batch in iterator for row in _iter_rows(batch)
        )
        file_names = []
        for first_record in records:
            file_names.append(
                f"attempt-{uuid.uuid4().hex}.warc{'.gz' if self._compressed else ''}"
            )
            self._write_file(
                fs, f"{root}/{file_names[-1]}", chain([first_record], records)
            )
        return WarcCommitMessage(file_names)

    def _write_file(self, fs: FileSystem, path: str, records: Iterable[bytes]) -> None:
        """Write records until the file reaches its target size, then write its split offsets."""
        split_offsets, bytes_written = [0], 0
        with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as file:
            for record in records:
                if bytes_written - split_offsets[-1] >= self._split_bytes:
                    split_offsets.append(bytes_written)
                bytes_written += file.write(record)
                if bytes_written >= self._file_bytes:
                    break
        _write_json(fs, path + _SPLITS, split_offsets)

    def _encoded(self, row: dict) -> bytes:
        defaults = {"record_type": "resource", "date": self._date}
        if row.get("record_id") is None:
            defaults["record_id"] = f"<{uuid.uuid4().urn}>"
        if (http_head := row.get("http_head")) is not None:
            message_type = "response" if http_head.startswith("HTTP/") else "request"
            defaults["content_type"] = f"{HTTP_MESSAGE};msgtype={message_type}"
        header_items = [
            *[(HEADER_COLUMNS[column], value) for column, value in defaults.items()],
            *(row.get("headers") or []),
            *[(name, row.get(column)) for column, name in HEADER_COLUMNS.items()],
        ]
        # Deduplicate headers by case-insensitive name, keeping the last non-null value.
        headers = {
            name.lower(): (name, value)
            for name, value in header_items
            if value is not None
        }
        headers.pop("content-length", None)
        record = serialize_record(
            dict(headers.values()), row.get("payload") or b"", http_head
        )
        return build_gzip_member(record) if self._compressed else record

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        fs, root = _resolve_filesystem(self._uri)
        fs.create_dir(root)
        file_names = [name for message in messages if message for name in message.names]
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        _write_json(fs, temp_path, file_names)
        fs.move(temp_path, f"{root}/{_MANIFEST}-{uuid.uuid4().hex}.json")


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    fs, root = FileSystem.from_uri(
        to_arrow_uri(uri) if re.match(r"\w+:/", uri) else uri
    )
    return fs, root.rstrip("/")


def _read_json(fs: FileSystem, path: str) -> list:
    with fs.open_input_stream(path) as file:
        return json.loads(file.read())


def _write_json(fs: FileSystem, path: str, content: list) -> None:
    with fs.open_output_stream(path) as file:
        file.write(json.dumps(content).encode())


def _list_warc_files(fs: FileSystem, root: str) -> list[FileInfo]:
    """List the WARC files at ``root``, excluding task attempt output not listed in any manifest."""
    root_info = fs.get_file_info(root)
    if root_info.type == FileType.NotFound:
        raise FileNotFoundError(root)
    if root_info.is_file:
        return [root_info]
    entries = fs.get_file_info(FileSelector(root, recursive=True))
    files = [file for file in entries if file.is_file]
    committed = {
        posixpath.join(posixpath.dirname(file.path), name)
        for file in files
        if file.base_name.startswith(_MANIFEST)
        for name in _read_json(fs, file.path)
    }
    return [
        file
        for file in sorted(files, key=operator.attrgetter("path"))
        if re.fullmatch(r"[^.].*\.warc(\.gz)?", file.base_name)
        and (
            file.path in committed
            or not re.match(r"attempt-[0-9a-f]{32}\.", file.base_name)
        )
    ]


def _get_header_value(column: str, record: Record) -> str | int | None:
    value = record.headers.get(
        HEADER_COLUMNS.get(column, column).replace("_", "-").lower()
    )
    return int(value) if column == "content_length" else value


def _record_to_row(record: Record, path: str, columns: Sequence[str]) -> dict:
    row = {
        name: _get_header_value(name, record)
        for name in columns
        if name not in _NON_HEADER_COLUMNS
    }
    if "payload" in columns or "http_head" in columns:
        row["http_head"], row["payload"] = record.content()
    return row | {
        "headers": list(record.headers.items()),
        "file": path,
        "offset": record.offset,
    }


def _is_header_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_header_filter(condition.child)
    if type(condition) not in (*_COMPARISONS, source.IsNull, source.IsNotNull):
        return False
    return condition.attribute[0] not in _NON_HEADER_COLUMNS


def _evaluate_filter(condition: source.Filter, record: Record) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = _get_header_value(condition.attribute[0], record)
    if isinstance(condition, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(condition, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
