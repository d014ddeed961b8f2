"""Erase the names and emails of customers with no purchases within a retention period.

Their rows and spend are retained. Every stored copy is rewritten in place: the daily partitions of
bronze, silver, gold and the rejects, and all loads and summary versions, including superseded ones.
Data with nothing to erase is skipped. Each rewrite is journaled, so a retry completes it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tallylake.days import collect_days
from tallylake.jobs.serving import forget_publications
from tallylake.lake import Lake
from tallylake.operators.skew import join_lookup_table
from tallylake.schemas import SUMMARY_DELTA, STAGED, STORED_SUMMARY, sql_name
from tallylake.sources.day_table import DayTable
from tallylake.sources.files import Folder, estimate_size_bytes, escape_glob
from tallylake.sources.workspace import keep

log = logging.getLogger(__name__)

# Replacement value for each erased contact column.
ERASED_VALUES = {"first_name": None, "last_name": None, "full_name": "", "email": None}


class _HistoryStore(NamedTuple):
    """A directory of otherwise immutable tables, with a callback to overwrite one of them."""

    path: str
    schema: StructType
    overwrite: Callable[[str, DataFrame], None]


def erase_inactive(lake: Lake, retention_days: int) -> int:
    """Erase contact details of customers with no purchase in bronze's last ``retention_days`` days.

    Returns the number of daily partitions, loads and snapshots rewritten. If bronze is empty, all
    customers are treated as inactive.
    """
    if retention_days < 0:
        raise ValueError("The retention period cannot be negative")
    lake.bronze.finish_rewrite()
    purchases = lake.bronze.read()
    last_day = lake.bronze.last_filled_day()
    latest_date = last_day.to_date() if last_day else dt.date.today()
    is_recent = col("ingestion_date") > date_sub(lit(latest_date), retention_days)
    older_purchases = purchases.filter(~is_recent | isnull("ingestion_date"))
    return erase_all_except(
        lake, purchases.filter(is_recent), other_purchases=older_purchases
    )


def erase_all_except(
    lake: Lake, customers: DataFrame, other_purchases: DataFrame | None = None
) -> int:
    """Erase the contact details of every customer whose ``customer_id`` is not in ``customers``.

    If ``customers`` is a subset of bronze, pass the remaining rows as ``other_purchases``. Only
    those bronze rows can contain data to erase, so the bronze scan is limited to them.
    """
    active_ids = customers.select("customer_id", lit(True).alias("_active")).distinct()
    active_ids = keep(active_ids, "active-customers")
    reject_tables = map(
        lake.rejects, Folder(lake.spark, lake.path("rejects")).find("*")
    )
    tables = [lake.bronze, lake.silver, lake.gold, *reject_tables]
    contact_dfs = []
    for store_id, table in enumerate(tables):
        table.finish_rewrite()
        use_subset = table is lake.bronze and other_purchases is not None
        df = other_purchases if use_subset else table.read()
        contact_dfs.append(_locate_contacts(df, store_id, table.partition_by))
    _resume_pending_erasure(lake)
    contact_dfs += _locate_history_contacts(lake, first_store=len(tables))
    targets = keep(_find_erasure_targets(contact_dfs, active_ids), "contacts-to-erase")
    locations = keep(targets.drop("customer_id").distinct(), "places-to-erase")
    lapsed_ids = targets.select("customer_id", lit(True).alias("_lapsed")).distinct()

    # Either lookup identifies whom to erase. With regular erasure, few customers lapse between runs.
    lookup_df = min(
        active_ids, keep(lapsed_ids, "lapsed-customers"), key=estimate_size_bytes
    )
    rewrite_count = 0
    for store_id, table in enumerate(tables):
        rewrite_count += _erase_days(
            table, locations.filter(col("store") == store_id), lookup_df
        )
    rewrite_count += _erase_history(lake, locations, lookup_df, first_store=len(tables))
    log.info("The erasure rewrote %d days, loads and snapshots", rewrite_count)
    return rewrite_count


def _get_contact_columns(df: DataFrame) -> dict[str, Column]:
    """Return the contact columns present in ``df``. Summary balances nest them in a struct."""
    is_nested = "known_total" in df.columns
    field_names = df.schema["contact"].dataType.names if is_nested else df.columns
    return {
        x: col(f"contact.{x}" if is_nested else x)
        for x in ERASED_VALUES
        if x in field_names
    }


def _locate_contacts(
    df: DataFrame, store_id: int, location_cols: Sequence[str]
) -> DataFrame:
    """Return the customer id, store id and location of each row that has contact details."""
    contact_cols = _get_contact_columns(df)
    erased = array(*[lit(ERASED_VALUES[name]).cast("string") for name in contact_cols])
    contacts_df = df.filter(
        isnotnull("customer_id") & (array(*contact_cols.values()) != erased)
    )
    return contacts_df.select(
        "customer_id", lit(store_id).alias("store"), *location_cols
    )


def _find_erasure_targets(
    contact_dfs: Sequence[DataFrame], active_ids: DataFrame
) -> DataFrame:
    """Return one row per inactive customer and location of their contact details, across stores."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), contact_dfs
    )
    return union_df.distinct().join(active_ids, "customer_id", "left_anti")


def _erase_contacts(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Erase inactive customers' details, given a lookup of ``_active`` or ``_lapsed`` customers."""
    is_inactive = (
        isnotnull("_lapsed") if "_lapsed" in lookup_df.columns else isnull("_active")
    )
    should_erase = isnotnull("customer_id") & is_inactive
    joined_df = join_lookup_table(df, lookup_df, ["customer_id"], struct("*"), "left")
    for name, value in _get_contact_columns(df).items():
        value = when(should_erase, lit(ERASED_VALUES[name])).otherwise(value)
        if name in df.columns:
            joined_df = joined_df.withColumn(name, value)
        else:
            joined_df = joined_df.withColumn(
                "contact", col("contact").withField(name, value)
            )
    return joined_df.select(*map(sql_name, df.columns))


def _erase_days(table: DayTable, locations: DataFrame, lookup_df: DataFrame) -> int:
    if days := collect_days(locations.select(*table.partition_by)):
        table.rewrite(_erase_contacts(table.read(days), lookup_df), days)
    return len(days)


def _get_history_stores(lake: Lake) -> list[_HistoryStore]:
    staging, summary = lake.staging, lake.summary
    return [
        _HistoryStore(staging.loads_path, STAGED, staging.overwrite_load),
        _HistoryStore(
            summary.snapshots_path, STORED_SUMMARY, summary.overwrite_snapshot
        ),
        _HistoryStore(
            summary.additions_path, SUMMARY_DELTA, summary.overwrite_addition
        ),
    ]


def _read_history_table(lake: Lake, store: _HistoryStore, name: str = "") -> DataFrame:
    reader = lake.spark.read.schema(store.schema).option("recursiveFileLookup", True)
    return reader.parquet(escape_glob(f"{store.path}/{name}"))


def _locate_history_contacts(lake: Lake, first_store: int) -> Iterator[DataFrame]:
    for store_id, store in enumerate(_get_history_stores(lake), first_store):
        folder = Folder(lake.spark, store.path)
        if folder.exists():
            rel_path = substr("_metadata.file_path", lit(len(folder.uri()) + 1))
            df = _read_history_table(lake, store).withColumn(
                "name", substring_index(rel_path, "/", 1)
            )
            yield _locate_contacts(df, store_id, ["name"])


def _resume_pending_erasure(lake: Lake) -> None:
    if pending := lake.erasures.pending():
        df, metadata = pending
        _get_history_stores(lake)[metadata["shelf"]].overwrite(metadata["name"], df)
        lake.erasures.end()


def _erase_history(
    lake: Lake, locations: DataFrame, lookup_df: DataFrame, first_store: int
) -> int:
    affected = locations.filter(col("store") >= first_store).collect()
    if affected:
        forget_publications(lake)
    for index, store in enumerate(_get_history_stores(lake)):
        for name in (row.name for row in affected if row.store == first_store + index):
            lake.erasures.begin(
                _erase_contacts(_read_history_table(lake, store, name), lookup_df),
                shelf=index,
                name=name,
            )
            _resume_pending_erasure(lake)
    return len(affected)
