"""Helpers for ingestion days, the granularity at which layers are written, replaced and merged.

Bronze and silver store the day as ``ingestion_date``, gold as ``year``, ``month`` and ``day``. The
helpers here accept either. Lists of days are bounded by the calendar, regardless of data volume.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, lit, struct

DAY_PARTITION_COLUMNS = ("year", "month", "day")


class Day(NamedTuple):
    """A daily partition key. Uses integers because a gold partition may not be a valid date."""

    year: int
    month: int
    day: int

    @classmethod
    def of(cls, value: dt.date | Row | Day) -> Day:
        return cls(value.year, value.month, value.day)

    def to_date(self) -> dt.date:
        return dt.date(*self)

    def spellings(self) -> list[tuple[str, ...]]:
        """Return all zero-padded and unpadded variants of the year, month and day folder names."""
        variants = [
            {str(part), f"{part:0{width}d}"} for part, width in zip(self, (4, 2, 2))
        ]
        return sorted(itertools.product(*variants))

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}-{self.day:02d}"


def day_range(first: Day, last: Day) -> list[Day]:
    """Return every calendar day from ``first`` to ``last``, inclusive."""
    start = first.to_date().toordinal()
    end = last.to_date().toordinal()
    if end < start:
        raise ValueError(
            f"The range of days ends on {last}, before its start on {first}"
        )
    return [Day.of(dt.date.fromordinal(ordinal)) for ordinal in range(start, end + 1)]


def to_partition_columns(date_col: str = "ingestion_date") -> list[Column]:
    """Split a date column into gold's year, month and day partition columns."""
    return [
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.day(date_col).alias("day"),
    ]


def _day_column(df: DataFrame) -> Column:
    """Return each row's day as a date or a (year, month, day) struct, as accepted by ``Day.of``."""
    return (
        col("ingestion_date")
        if "ingestion_date" in df.columns
        else struct(*DAY_PARTITION_COLUMNS)
    )


def day_predicate(df: DataFrame, days: Iterable[Day]) -> Column:
    """Build a predicate matching ``days`` that supports partition and row group pruning."""
    days = sorted(set(days))
    if not days:
        return lit(False)
    if "ingestion_date" in df.columns:
        first = days[0].to_date()
        last = days[-1].to_date()
        if (last - first).days + 1 == len(days):
            return col("ingestion_date").between(first, last)
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        return expr(f"ingestion_date IN ({date_literals})")
    days_by_month = defaultdict(list)
    for year, month, day in days:
        days_by_month[year, month].append(f"{day:d}")
    predicates = [
        f"(year = {year:d} AND month = {month:d} AND day IN ({', '.join(day_literals)}))"
        for (year, month), day_literals in days_by_month.items()
    ]
    return expr(" OR ".join(predicates))


def filter_by_days(df: DataFrame, days: Iterable[Day]) -> DataFrame:
    """Return the rows that belong to one of ``days``."""
    return df.filter(day_predicate(df, days))


def lookup_by_day(df: DataFrame, days: Iterable[Day], values: Iterable[int]) -> Column:
    """Look up each row's day in a map built by zipping ``days`` with ``values``."""
    day_cols = (
        to_partition_columns()
        if "ingestion_date" in df.columns
        else DAY_PARTITION_COLUMNS
    )
    entries = ", ".join(
        f"array{tuple(day)}, {value:d}" for day, value in zip(days, values)
    )
    return expr(f"map({entries})")[array(*day_cols)]


def collect_days(df: DataFrame) -> list[Day]:
    """Collect the distinct days in ``df`` as a sorted list."""
    day_cols = (
        ["ingestion_date"] if "ingestion_date" in df.columns else DAY_PARTITION_COLUMNS
    )
    rows = df.select(*day_cols).distinct().select(_day_column(df)).collect()
    return sorted(Day.of(row[0]) for row in rows)


def get_date_bounds(df: DataFrame) -> tuple[dt.date, dt.date]:
    """Return the min and max ``ingestion_date`` in ``df``, or today for both if there are none."""
    min_date, max_date = df.agg(
        F.min("ingestion_date"), F.max("ingestion_date")
    ).first()
    return (min_date, max_date) if min_date else (dt.date.today(),) * 2


class DayObserver:
    """Collects the days in a write through an ``Observation``, avoiding a second scan.

    Write ``self.rows`` without further transformations: Spark loses metrics observed upstream of a
    shuffle that turns out to be empty.
    """

    def __init__(self, df: DataFrame) -> None:
        self._observation = Observation()
        self.rows = df.observe(
            self._observation, collect_set(_day_column(df)).alias("days")
        )

    def days(self) -> list[Day]:
        """Return the observed days, sorted. Call only after ``self.rows`` has been written."""
        return sorted(map(Day.of, self._observation.get["days"]))
