"""Queries that correct stored data and report the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.days import Day, get_date_bounds
from tallylake.jobs import layers, repairs, summary
from tallylake.lake import Lake
from tallylake.operators.purchase_checks import is_late
from tallylake.plans import sql_parts as sql
from tallylake.schemas import UNROUNDED_GOLD
from tallylake.sources.tables import read_table


def late_file_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold from on-time data, restate days with late-arriving files, and report changes."""
    purchases = read_table(spark, sf_dir, "purchases")
    lake = Lake.in_workspace(spark)
    layers.backfill(
        lake, purchases.filter(~is_late()), *map(Day.of, get_date_bounds(purchases))
    )
    return repairs.restate_late_days(
        lake, purchases, purchases.filter(is_late())
    ).report


LATE_FILE_RESTATEMENT_SQL = f"""
SELECT ingestion_date, customer_id, full_name, email, count(*) FILTER (late) AS late_rows,
       {sql.total("amount_aud", "NOT late")} AS total_before,
       {sql.total("amount_aud")} AS total_after,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date
FROM (SELECT *, arrived_at::DATE > ingestion_date AS late FROM ({sql.USD_PURCHASES}))
GROUP BY ALL HAVING late_rows > 0"""


def gold_rerun_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate gold rows appended by reruns, and flag rows that conflict between runs."""
    lake = Lake.in_workspace(spark, UNROUNDED_GOLD)
    lake.gold.replace_from_scan(read_table(spark, sf_dir, "gold_days"))
    return repairs.deduplicate_gold(lake).report


GOLD_RERUN_REPAIR_SQL = """
SELECT *, count(*) OVER (PARTITION BY year, month, day, customer_id, full_name, email) > 1
              AS conflicting
FROM (SELECT *, count(*) AS copies FROM gold_days GROUP BY ALL)"""


def silver_rate_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restate silver at each day's exchange rate, and report every row's old and new amount."""
    lake = Lake.in_workspace(spark)
    lake.silver.replace_from_scan(read_table(spark, sf_dir, "silver_purchases"))
    report = repairs.restate_rates(
        lake, read_table(spark, sf_dir, "conversion_rates")
    ).report
    purchase_cols = ["customer_id", "purchase_id", "ingestion_date", "amount"]
    return report.select(
        *purchase_cols, "conversion_rate", "old_amount_aud", "amount_aud"
    )


SILVER_RATE_RESTATEMENT_SQL = """
SELECT customer_id, purchase_id, ingestion_date, amount, conversion_rate,
       s.amount_aud AS old_amount_aud,
       CASE WHEN conversion_rate IS NULL THEN s.amount_aud ELSE amount * conversion_rate END
           AS amount_aud
FROM silver_purchases s
ASOF LEFT JOIN conversion_rates r ON s.currency = r.currency AND ingestion_date >= valid_from"""


def summary_day_withdrawal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the summary from gold, roll back its earliest day, and report affected customers."""
    lake = Lake.in_workspace(spark)
    merge_result = summary.rebuild(lake, read_table(spark, sf_dir, "gold_days"))
    return summary.withdraw_days(lake, sorted(merge_result.days)[:1])


_ON_FIRST_DAY = "[year, month, day] = (SELECT min([year, month, day]) FROM gold_days)"
SUMMARY_DAY_WITHDRAWAL_SQL = f"""
SELECT *, CASE WHEN rest.customer_id IS NULL THEN 'deleted' ELSE 'restated' END AS action
FROM (SELECT DISTINCT customer_id FROM ({sql.ACCEPTED_GOLD}) WHERE {_ON_FIRST_DAY})
LEFT JOIN ({sql.build_summary_sql(f"{sql.GOLD_IN_CENTS} WHERE NOT {_ON_FIRST_DAY}")}) rest
USING (customer_id)"""
