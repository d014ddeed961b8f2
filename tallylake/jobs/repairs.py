"""Repair stored daily partitions. Only the affected partitions are rewritten.

A partition rewritten from its own rows is first copied to the workspace, so a second copy exists
during the swap. Every repair records its days as pending before modifying them, and
``propagate_repairs`` applies them to gold and the summary, even if the repair was interrupted.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_date, struct

from tallylake.days import (
    DAY_PARTITION_COLUMNS,
    Day,
    collect_days,
    day_predicate,
    filter_by_days,
)
from tallylake.jobs.layers import build_gold_days, load_silver_rows
from tallylake.jobs.summary import correct_days
from tallylake.lake import Lake
from tallylake.operators.gold import GOLD_KEY, to_gold
from tallylake.operators.rates import reconvert_amounts
from tallylake.operators.silver import USD_TO_AUD, Conversion, to_silver
from tallylake.operators.table_checks import deduplicate_gold_rows
from tallylake.schemas import CUSTOMER
from tallylake.sources.workspace import keep


class RepairResult(NamedTuple):
    """The rewritten days and a report that remains readable after the rewrite."""

    days: list[Day]
    report: DataFrame


def propagate_repairs(lake: Lake) -> list[Day]:
    """Apply all pending repairs to gold and the summary, and return the affected days."""
    commit_id, pending = lake.repairs.latest()
    silver, gold = (
        {Day(*day) for day in pending.get(layer, ())} for layer in ("silver", "gold")
    )
    if silver:
        build_gold_days(lake, silver)
    if days := sorted(silver | gold):
        correct_days(lake, days)
        lake.repairs.append({}, after=commit_id)
    return days


def _record_pending_days(lake: Lake, layer: str, days: Collection[Day]) -> None:
    commit_id, pending = lake.repairs.latest()
    existing_days = {Day(*day) for day in pending.get(layer, ())}
    lake.repairs.append(
        pending | {layer: sorted(existing_days.union(days))}, after=commit_id
    )


def restate_late_days(
    lake: Lake,
    bronze_df: DataFrame,
    late_df: DataFrame,
    conversion: Conversion = USD_TO_AUD,
) -> RepairResult:
    """Rebuild the silver and gold partitions affected by the late-arriving rows in ``late_df``.

    ``bronze_df`` holds all data delivered so far, including the late rows, so this is idempotent.
    The report lists each gold row that received late data, with its total before and after.
    """
    key = struct(*GOLD_KEY).alias("key")
    total = col("total_spent_aud")
    late_groups = to_gold(to_silver(late_df, conversion)).select(
        *GOLD_KEY, "purchase_count"
    )
    late_groups = keep(late_groups, "late-groups")
    days = collect_days(late_groups)
    before_df = late_groups.select(key, col("purchase_count").alias("late_rows")).join(
        lake.gold.read(days).select(key, total.alias("total_before")), "key", "left"
    )
    before_df = keep(before_df, "totals-before")

    _record_pending_days(lake, "silver", days)
    load_silver_rows(lake, bronze_df, days, conversion)
    build_gold_days(lake, days)

    date_cols = ["first_purchase_date", "last_purchase_date"]
    after_df = lake.gold.read(days).select(key, total.alias("total_after"), *date_cols)
    report = before_df.join(after_df, "key").select(
        make_date(*[f"key.{part}" for part in DAY_PARTITION_COLUMNS]).alias(
            "ingestion_date"
        ),
        *[f"key.{name}" for name in CUSTOMER.names],
        "late_rows",
        "total_before",
        "total_after",
        *date_cols,
    )
    return RepairResult(days, report)


def deduplicate_gold(lake: Lake) -> RepairResult:
    """Remove duplicate gold rows appended by reruns.

    The report lists each distinct row, its number of copies, and whether it conflicts with a rerun.
    Conflicting rows are all retained, since there is no way to tell which run was the latest.
    """
    lake.gold.finish_rewrite()
    report = deduplicate_gold_rows(lake.gold.read())
    days = collect_days(report.filter(col("copies") > 1))
    if days:
        _record_pending_days(lake, "gold", days)
        lake.gold.rewrite(filter_by_days(report, days), days)
    return RepairResult(days, report)


def restate_rates(lake: Lake, rates: DataFrame) -> RepairResult:
    """Reconvert silver from the original amounts, using each day's effective exchange rate.

    The report lists every silver row with its ``conversion_rate`` and ``old_amount_aud``.
    """
    lake.silver.finish_rewrite()
    restated = reconvert_amounts(lake.silver.read(), rates)
    days = collect_days(
        restated.filter(~col("amount_aud").eqNullSafe(col("old_amount_aud")))
    )
    if not days:
        return RepairResult(days, restated)
    rewritten = keep(filter_by_days(restated, days), "restated-silver")
    _record_pending_days(lake, "silver", days)
    lake.silver.rewrite(rewritten, days)
    return RepairResult(
        days, rewritten.union(restated.filter(~day_predicate(restated, days)))
    )
