"""Bronze layer readers for CSV files dropped into ``.../YYYY/MM/DD/`` folders.

A drop is a file ``name.csv``. Its header is skipped, and fields are mapped by position. When
``spark.tallylake.drops.partFolders`` is true, a folder ``name.csv/`` of ``part-*.csv`` files, as
written by parallel exporters, also counts as a drop. A file whose name Spark cannot read is
copied to the workspace under an escaped name and read from there.

Spark evaluates file path expressions for every row, and a regex match on the path costs more than
parsing the row. Batch reads therefore filter the file listing once up front, and then only split
the path per row.
"""

from __future__ import annotations

import calendar
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from tallylake.days import Day
from tallylake.functions.csv_fields import has_text, split_line, typed_fields
from tallylake.functions.object_keys import (
    DATED_CSV_PATTERN,
    parse_key_date,
    percent_decode,
)
from tallylake.schemas import PURCHASE
from tallylake.session import batched_listing
from tallylake.sources.files import Folder, list_input_files, escape_glob
from tallylake.sources.text_files import (
    CSV_LISTING,
    LineReader,
    after_first_line,
    copy_files,
    is_hidden,
)
from tallylake.sources.workspace import keep, new_scratch_path

PART_FOLDERS_SETTING = "spark.tallylake.drops.partFolders"
# In an escaped store, each part file of a large object is prefixed with this marker and a number.
# It cannot collide with a real key, because percent signs in keys are escaped.
PART_MARKER = "%part"
# In an escaped store, this encodes the empty path segment before a leading or doubled slash.
_EMPTY_NAME = "%00"
_ESCAPES = {
    "%": "%25",
    ":": "%3A",
    r"(?<![^/])(?![^/])": _EMPTY_NAME,
    r"(?<![^/])\.": "%2E",
    r"(?<![^/])_": "%5F",
}
_IS_IN_PART_FOLDER = "contains(substring_index(file, '/', -2), '.csv/part-')"


class Scan(NamedTuple):
    """The rows read from data files and the days those files cover."""

    rows: DataFrame
    days: list[Day]


def _path_suffix_pattern(spark: SparkSession) -> str:
    """Return the regex for an optional part-file suffix; empty if part folders are disabled."""
    part_folders_enabled = (
        spark.conf.get(PART_FOLDERS_SETTING, "false").lower() == "true"
    )
    return r"(?:/part-[^/]*\.csv)?" if part_folders_enabled else ""


def _parse_dated_folder(
    path: str, root: str = "", suffix_pattern: str = ""
) -> tuple[str, Day] | None:
    """Return a data file's dated folder path and day, or None for any other file."""
    match = re.compile(rf"{DATED_CSV_PATTERN}{suffix_pattern}\Z").search(
        path, len(root)
    )
    if not match:
        return None
    day = Day(*map(int, match[1].split("/")))
    is_valid_date = day.day <= calendar.monthrange(day.year, day.month)[1]
    return (path[: match.end(1)], day) if is_valid_date else None


def parse_day_from_path(path: str) -> Day | None:
    """Return the day of a CSV file in a dated folder, or None for any other path."""
    parsed = _parse_dated_folder(path)
    return parsed and parsed[1]


def _get_ancestor_folders(paths: Iterable[str]) -> set[str]:
    return {path[: slash.start()] for path in paths for slash in re.finditer("/", path)}


def _scan_lines(spark: SparkSession, paths: Sequence[str], root: str = "") -> Scan:
    """Read the lines of the data files at or under ``paths``, skipping headers.

    Paths are matched relative to ``root``. If the listing includes non-data files, the scan is
    narrowed to dated folders, or to individual files where only part of a folder should be read.
    """
    reader = LineReader(spark)
    suffix_pattern = _path_suffix_pattern(spark)
    source_df = reader.open(paths)
    files = list_input_files(source_df)
    data_files = {
        file: parsed
        for file in files
        if (parsed := _parse_dated_folder(file, root, suffix_pattern))
        and not is_hidden(file.removeprefix(root or parsed[0]))
    }
    if excluded_files := set(files) - set(data_files):
        partial_folders = _get_ancestor_folders([*excluded_files, *paths])
        scan_paths = {
            file if folder in partial_folders else folder
            for file, (folder, _) in data_files.items()
        }
        source_df = reader.open(sorted(scan_paths))
    return Scan(
        reader.lines(source_df, len(data_files)),
        sorted({day for _, day in data_files.values()}),
    )


def _parse_records(
    lines_df: DataFrame, schema: StructType, *extra_exprs: str
) -> DataFrame:
    """Parse non-blank lines into typed records, appending the SQL ``extra_exprs`` as columns."""
    fields_df = lines_df.filter(has_text()).withColumn(
        "fields", split_line(col("line"))
    )
    return fields_df.selectExpr(*typed_fields(schema), *extra_exprs)


def _ingestion_date_sql() -> str:
    depth_sql = f"if({_IS_IN_PART_FOLDER}, -5, -4)"
    date_path_sql = f"substring_index(substring_index(file, '/', {depth_sql}), '/', 3)"
    return f"try_cast(replace({date_path_sql}, '/', '-') AS date) AS ingestion_date"


def _escape_name(name: str) -> str:
    return reduce(lambda text, escape: re.sub(*escape, text), _ESCAPES.items(), name)


def _create_readable_copies(
    spark: SparkSession, folder: Folder, names: Iterable[str]
) -> DropStore:
    scratch_store = DropStore(
        spark, new_scratch_path(spark, "hidden-drops"), escaped=True
    )
    copy_files(
        spark,
        folder,
        scratch_store.folder,
        {name: _escape_name(name) for name in names},
    )
    return scratch_store


def as_paths(input_path: str | Sequence[str]) -> list[str]:
    """Convert a single path or a sequence of paths to a list."""
    return [input_path] if isinstance(input_path, str) else list(input_path)


def read_days(
    spark: SparkSession,
    input_path: str | Sequence[str],
    days: Collection[Day],
    schema: StructType = PURCHASE,
) -> Scan:
    """Read all records for ``days`` from both zero-padded and unpadded folders.

    ``input_path`` is one or more roots containing the year folders. A dated folder or a file in
    one resolves to its root, so a path from an event notification can be passed unchanged.
    """
    date_suffix_pattern = r"/\d{4}/\d\d?/\d\d?(/[^/]+\.csv)?$"
    roots = [
        Folder(spark, re.sub(date_suffix_pattern, "", path.rstrip("/")))
        for path in as_paths(input_path)
    ]
    date_paths = {"/".join(parts) for day in days for parts in day.spellings()}
    paths = []
    for bronze_root in {root.path: root for root in roots}.values():
        folders = sorted(filter(bronze_root.exists, date_paths))
        paths += [f"{bronze_root.path}/{name}" for name in folders]
        if hidden_files := [
            file
            for name in folders
            for file in bronze_root.files(name, "{.*,_*,*:*}.csv")
        ]:
            paths.append(
                _create_readable_copies(spark, bronze_root, hidden_files).folder.path
            )
    lines_df, found_days = _scan_lines(spark, paths)
    return Scan(_parse_records(lines_df, schema, _ingestion_date_sql()), found_days)


def find_files(spark: SparkSession, input_path: str | Sequence[str]) -> list[str]:
    """List CSV files at or under each path. Raises ``FileNotFoundError`` if a path has none."""
    files = set()
    for path in as_paths(input_path):
        folder = Folder(spark, path)
        found_files = [f"{folder.path}/{name}".rstrip("/") for name in folder.walk()]
        if not (found_files := [file for file in found_files if file.endswith(".csv")]):
            raise FileNotFoundError(f"No CSV file at {path}")
        files.update(found_files)
    return sorted(files)


def read_files(
    spark: SparkSession, files: Sequence[str], schema: StructType = PURCHASE
) -> DataFrame:
    """Read records from the given CSV files, regardless of folder layout."""
    paths, hidden_by_folder = [], defaultdict(list)
    for file in files:
        folder, _, name = file.rpartition("/")
        if is_hidden(name):
            hidden_by_folder[folder].append(name)
        else:
            paths.append(file)
    paths += [
        _create_readable_copies(spark, Folder(spark, parent), names).root
        for parent, names in hidden_by_folder.items()
    ]
    reader = LineReader(spark)
    return _parse_records(reader.lines(reader.open(paths), len(files)), schema)


@dataclass(frozen=True)
class DropStore:
    """A bucket or folder whose objects are addressed by key, their path relative to ``root``.

    If ``escaped`` is set, keys are stored in the encoded form returned by ``stored_name``.
    """

    spark: SparkSession
    root: str
    escaped: bool = False

    @cached_property
    def folder(self) -> Folder:
        """The store's root folder."""
        return Folder(self.spark, self.root)

    def stored_name(self, key: Column) -> Column:
        """Map a key to its relative path. Escaping keeps it under the root and readable by Spark."""
        escapes = _ESCAPES.items() if self.escaped else ()
        return reduce(lambda text, escape: regexp_replace(text, *escape), escapes, key)

    def _below_root(self, uri_sql: str) -> str:
        """Build SQL to strip the root from a file URI. Slicing bytes avoids counting characters."""
        return f"string(substring(binary({uri_sql}), {len(self.folder.uri().encode()) + 1}))"

    def _with_keys(self, df: DataFrame) -> DataFrame:
        """Add an ``object_key`` column derived from ``file``."""
        drop_uri_sql = (
            f"if({_IS_IN_PART_FOLDER}, regexp_replace(file, '/[^/]*$', ''), file)"
        )
        raw_key = expr(
            self._below_root(
                drop_uri_sql if _path_suffix_pattern(self.spark) else "file"
            )
        )
        decoded_key = percent_decode(raw_key)
        if self.escaped:
            decoded_key = percent_decode(
                regexp_replace(decoded_key, rf"{_EMPTY_NAME}|{PART_MARKER}\d+-", "")
            )
        return df.withColumn(
            "object_key", when(raw_key.contains("%"), decoded_key).otherwise(raw_key)
        )

    def _keyed_records(self, lines_df: DataFrame) -> DataFrame:
        records_df = _parse_records(
            self._with_keys(lines_df), PURCHASE, "object_key", _ingestion_date_sql()
        )
        return records_df.select("object_key", *PURCHASE.names, "ingestion_date")

    def hidden_names(self, relative_paths: Iterable[str] = ("",)) -> list[str]:
        """List the CSV files at or under ``relative_paths`` that Spark cannot read in place."""
        if self.escaped:
            return []
        listings = (
            [name] if name.endswith(".csv") else self.folder.walk(name)
            for name in relative_paths
        )
        return sorted(
            {
                x
                for names in listings
                for x in names
                if x.endswith(".csv") and is_hidden(x)
            }
        )

    def _including_hidden(
        self,
        relative_paths: Iterable[str],
        read_fn: Callable[[DropStore, list[str]], DataFrame],
    ) -> DataFrame:
        names = list(relative_paths)
        df = read_fn(
            self,
            [f"{self.folder.path}/{name}" for name in names if not is_hidden(name)],
        )
        if hidden_files := self.hidden_names(names):
            scratch_store = _create_readable_copies(
                self.spark, self.folder, hidden_files
            )
            df = df.union(read_fn(scratch_store, [scratch_store.folder.path]))
        return df

    def _can_open(self) -> Column:
        return ~expr(self._below_root("_metadata.file_path")).contains(":")

    def read(self, relative_paths: Iterable[str] = ("",)) -> DataFrame:
        """Read records from the given paths (default: all), with object key and ingestion date."""
        return self._including_hidden(relative_paths, DropStore._read_records)

    def _read_records(self, paths: list[str]) -> DataFrame:
        return self._keyed_records(
            _scan_lines(self.spark, paths, f"{self.folder.path}/").rows
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream the text of new data files, excluding ``hidden_names``. See ``records_of``."""
        reader = LineReader(self.spark)
        relative_path = expr(self._below_root("_metadata.file_path"))
        stream_df = reader.watch(f"{self.folder.path}/", files_per_batch)
        is_data_file = (
            parse_key_date(relative_path, _path_suffix_pattern(self.spark)).isNotNull()
            & self._can_open()
        )
        return reader.blocks(stream_df.filter(is_data_file))

    def records_of(self, batch_df: DataFrame) -> DataFrame:
        """Parse a micro-batch from ``stream`` into the same records that ``read`` returns."""
        return self._keyed_records(after_first_line(batch_df))

    def list_keys(self, relative_folders: Iterable[str]) -> DataFrame:
        """List CSV object keys in the given folders, skipping missing ones. No content is read."""
        folders = list(filter(self.folder.exists, relative_folders))
        paths = [escape_glob(f"{self.folder.path}/{name}") for name in folders]
        with batched_listing(self.spark):
            files_df = (
                self.spark.read.format("binaryFile").options(**CSV_LISTING).load(paths)
            )
        keys_df = self._with_keys(
            files_df.selectExpr("_metadata.file_path AS file")
        ).drop("file")
        if hidden_files := self.hidden_names(folders):
            keys_df = keys_df.union(self.spark.createDataFrame(hidden_files, "string"))
        return keys_df.distinct()

    def read_lines(self, relative_paths: Iterable[str] = ("",)) -> DataFrame:
        """Read the raw lines of CSV objects as ``schemas.LINES``, for validation and audits.

        Large objects are read in parallel blocks. Each task numbers its own lines, which are then
        offset by the line counts of the preceding blocks. Only the first part keeps its header.
        """
        return self._including_hidden(relative_paths, DropStore._read_numbered)

    def _read_numbered(self, paths: list[str]) -> DataFrame:
        text_df = self.spark.read.options(**CSV_LISTING).text(
            [*map(escape_glob, paths)]
        )
        block_keys = ["object_key", "file", "start"]
        lines_df = text_df.filter(self._can_open()).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
        lines_df = keep(self._with_keys(lines_df), "lines")
        block_window = Window.partitionBy("object_key").orderBy("file", "start")
        header_offset = (
            (col("start") == 0) & (row_number().over(block_window) > 1)
        ).cast("int")
        blocks_df = (
            lines_df.groupBy(*block_keys)
            .agg(F.min("position").alias("first"), count("*").alias("lines"))
            .withColumns(
                {
                    "first": col("first") + header_offset,
                    "lines": col("lines") - header_offset,
                }
            )
            .withColumn("before", F.sum("lines").over(block_window) - col("lines"))
        )
        line_no = col("before") + col("position") - col("first") + 1
        return (
            lines_df.join(blocks_df, block_keys)
            .filter(col("position") >= col("first"))
            .select("object_key", line_no.alias("line_no"), "line")
        )
