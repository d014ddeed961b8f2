"""Compact the small files that per-file loads leave in daily partitions, without changing data."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallylake.days import Day
from tallylake.sources.day_table import DayTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def get_daily_file_stats(table: DayTable) -> DataFrame:
    """Return each partition's data file count and total bytes, using only the file listing."""
    agg_exprs = count("*").alias("files"), F.sum("length").alias("bytes")
    return table.list_files().groupBy(*table.partition_by).agg(*agg_exprs)


def compact(table: DayTable, target_bytes: int = TARGET_FILE_BYTES) -> list[Day]:
    """Compact fragmented partitions into files of about ``target_bytes`` and return their days.

    A partition within the target size becomes one file. A larger one is skipped unless it has more
    than twice the files it needs. Data takes less space in large files, so sizes are rechecked
    after each pass, which makes a second run a no-op.
    """
    if target_bytes < 1:
        raise ValueError("The target file size must be positive")
    table.finish_rewrite()
    compacted_days = set()
    while target_counts := _find_fragmented_days(table, target_bytes):
        table.rewrite(
            table.read(target_counts), list(target_counts), list(target_counts.values())
        )
        compacted_days.update(target_counts)
    log.info("Compacted %d days of %s", len(compacted_days), table.path)
    return sorted(compacted_days)


def _find_fragmented_days(table: DayTable, target_bytes: int) -> dict[Day, int]:
    """Return the target file count for each day that has too many files."""
    target_counts = {}
    for *partition, num_files, total_bytes in get_daily_file_stats(table).collect():
        target_count = max(1, math.ceil(total_bytes / target_bytes))
        if num_files > (2 * target_count if target_count > 1 else 1):
            target_counts[
                Day.of(*partition) if len(partition) == 1 else Day(*partition)
            ] = target_count
    return target_counts
