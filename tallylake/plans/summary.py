"""Queries that merge spend into the customer summary or report its change history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tallylake.days import DAY_PARTITION_COLUMNS, Day, collect_days
from tallylake.jobs import daily, summary
from tallylake.lake import Lake
from tallylake.operators import balances
from tallylake.operators.constraints import get_accepted_rows, summary_rejection_reason
from tallylake.plans import sql_parts as sql
from tallylake.plans.lakes import lake_with_summary, stored_totals
from tallylake.sources.line_archive import dated_folders, restore_drops
from tallylake.sources.tables import read_table

UPSERT_TIME = dt.datetime(2024, 9, 15)


def daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the CSV-to-summary pipeline for each day in the drop folder, in date order."""
    lines_df = read_table(spark, sf_dir, "bronze_lines")
    input_paths, days = dated_folders(lines_df, restore_drops(lines_df))
    lake = lake_with_summary(spark, sf_dir)
    for day in days:
        daily.run_day(lake, *day, input_paths)
    return stored_totals(lake)


DAILY_RUN_SQL = sql.build_summary_sql(
    sql.build_gold_sql(sql.build_silver_sql(sql.DATA_RECORDS)), opening=True
)


def daily_run_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all purchases, simulating a restart on the latest day, and return the summary.

    The latest day's run stops after staging, resumes from a new ``Lake`` instance, and is rerun.
    """
    purchases_df = read_table(spark, sf_dir, "purchases")
    days = collect_days(purchases_df)
    lake = lake_with_summary(spark, sf_dir)
    if backfill_days := days[:-1]:
        daily.run_days(lake, backfill_days, purchases_df)
    if restart_days := days[-1:]:
        daily.run_days(lake, restart_days, purchases_df, stop_after=daily.Stage.STAGING)
        lake = Lake(spark, lake.root)
        daily.resume(lake)
        daily.run_days(lake, restart_days, purchases_df)
    return stored_totals(lake)


DAILY_RUN_RESTART_SQL = sql.build_summary_sql(
    sql.build_gold_sql(sql.USD_PURCHASES), opening=True
)


def staging_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the staging table into the summary: insert new customers, add to existing totals."""
    lake = lake_with_summary(spark, sf_dir)
    summary.stage_table(
        lake, read_table(spark, sf_dir, "summary_staging"), Day.of(UPSERT_TIME)
    )
    summary.merge_staging(lake, run_time=UPSERT_TIME)
    return summary.read_summary(lake)


_UPSERTED = sql.build_summary_sql(
    "SELECT *, 1 AS year, 1 AS month, 1 AS day FROM summary_staging", opening=True
)
_IS_CHANGED = """(prior.customer_id IS NULL
    OR prior.total_spent_aud IS DISTINCT FROM merged.total_spent_aud
    OR prior.first_purchase_date IS DISTINCT FROM merged.first_purchase_date
    OR prior.last_purchase_date IS DISTINCT FROM merged.last_purchase_date)"""
STAGING_UPSERT_SQL = f"""
SELECT merged.*,
       CASE WHEN {_IS_CHANGED} THEN TIMESTAMP '{UPSERT_TIME}' ELSE updated_at END AS updated_at
FROM ({_UPSERTED}) merged LEFT JOIN customer_summary prior USING (customer_id)"""


def summary_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staging merge's inserts and updates for downstream systems, excluding no-ops."""
    staging_df = read_table(spark, sf_dir, "summary_staging")
    return balances.change_feed(
        read_table(spark, sf_dir, "customer_summary"), staging_df
    )


SUMMARY_CHANGE_FEED_SQL = f"""
SELECT customer_id,
       CASE WHEN prior.customer_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       prior.total_spent_aud AS old_total, merged.total_spent_aud AS new_total,
       prior.first_purchase_date AS old_first_date, merged.first_purchase_date AS new_first_date,
       prior.last_purchase_date AS old_last_date, merged.last_purchase_date AS new_last_date
FROM ({_UPSERTED}) merged LEFT JOIN customer_summary prior USING (customer_id)
WHERE {_IS_CHANGED}"""


def summary_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully rebuild the summary from all gold days, e.g. after data loss or a duplicate merge."""
    lake = Lake.in_workspace(spark)
    summary.rebuild(lake, read_table(spark, sf_dir, "gold_days"))
    return stored_totals(lake)


SUMMARY_REBUILD_SQL = sql.build_summary_sql(sql.GOLD_IN_CENTS)


def summary_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the gold days missing from the summary and count the days merged per customer."""
    lake = lake_with_summary(spark, sf_dir)
    summary.catch_up(lake, read_table(spark, sf_dir, "gold_days"))
    merged_df = lake.staging.accepted(lake.summary.version().loads)
    day_counts_df = merged_df.groupBy("customer_id").agg(
        count_distinct(*DAY_PARTITION_COLUMNS).alias("days_merged")
    )
    return (
        stored_totals(lake)
        .join(day_counts_df, "customer_id", "left")
        .fillna(0, ["days_merged"])
    )


SUMMARY_CATCH_UP_SQL = f"""
SELECT merged.*, coalesce(days, 0) AS days_merged
FROM ({sql.build_summary_sql(sql.GOLD_IN_CENTS, opening=True)}) merged LEFT JOIN (
    SELECT customer_id, count(DISTINCT [year, month, day]) AS days
    FROM ({sql.ACCEPTED_GOLD}) GROUP BY customer_id
) USING (customer_id)"""


def summary_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a snapshot of each customer's summary as of every gold day they appear in."""
    return balances.history(
        get_accepted_rows(
            read_table(spark, sf_dir, "gold_days"), summary_rejection_reason()
        )
    )


SUMMARY_HISTORY_SQL = f"""
SELECT DISTINCT customer_id, year, month, day,
       {sql.round_to_cents(sql.null_propagating_agg("sum", "g.total_spent_aud", "OVER that_day"))} AS day_total,
       {sql.round_to_cents(sql.null_propagating_agg("sum", "g.total_spent_aud", "OVER so_far"))} AS total_spent_aud,
       {sql.null_propagating_agg("min", "g.first_purchase_date", "OVER so_far")} AS first_purchase_date,
       {sql.null_propagating_agg("max", "g.last_purchase_date", "OVER so_far")} AS last_purchase_date
FROM ({sql.ACCEPTED_GOLD}) g
WINDOW that_day AS (PARTITION BY customer_id, year, month, day),
       so_far AS (PARTITION BY customer_id ORDER BY year, month, day)"""
