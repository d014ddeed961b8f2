"""Data quality queries that detect bad records and reconcile how the load handles them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from tallylake.jobs.validation import check_gold
from tallylake.lake import Lake
from tallylake.operators import purchase_checks, table_checks
from tallylake.operators.constraints import get_accepted_rows, summary_rejection_reason
from tallylake.operators.silver import to_silver
from tallylake.plans import sql_parts as sql
from tallylake.schemas import PURCHASE, UNROUNDED_GOLD
from tallylake.sources.tables import read_table


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the purchase columns by month: null count, distinct count and max string length."""
    return purchase_checks.profile_columns(read_table(spark, sf_dir, "purchases"))


def _profile_sql(field: StructField) -> str:
    string_expr = field.name if field.dataType == StringType() else "NULL::TEXT"
    return f"""
SELECT date_trunc('month', ingestion_date)::DATE AS month, '{field.name}' AS column_name,
       count(*) AS row_count, count(*) - count({field.name}) AS null_count,
       count(DISTINCT {field.name}) AS distinct_count, max(length({string_expr}))::INT AS max_length
FROM purchases GROUP BY 1"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_profile_sql, PURCHASE))


def dropped_currencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the rows the USD filter drops by month and currency, flagging misspelled USD."""
    return purchase_checks.summarize_dropped_currencies(
        read_table(spark, sf_dir, "purchases")
    )


DROPPED_CURRENCIES_SQL = f"""
SELECT date_trunc('month', ingestion_date)::DATE AS month, currency, count(*) AS dropped_rows,
       count(DISTINCT customer_id) AS customers, {sql.total("amount")} AS total_amount,
       regexp_full_match(currency, ' *[Uu][Ss][Dd] *') IS TRUE AS misspelt_usd
FROM purchases WHERE currency IS DISTINCT FROM 'USD' GROUP BY 1, 2"""


def purchase_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket each day's rows by purchase-to-arrival delay, to determine when a day is complete."""
    return purchase_checks.bucket_arrival_delays(read_table(spark, sf_dir, "purchases"))


PURCHASE_LATENESS_SQL = """
SELECT ingestion_date,
       CASE WHEN days IS NULL THEN 'undated' WHEN days < 0 THEN 'future'
            WHEN days = 0 THEN 'same_day' WHEN days <= 7 THEN 'week'
            WHEN days <= 30 THEN 'month' ELSE 'older' END AS band,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY ingestion_date) AS share,
       max(days)::INT AS max_lag
FROM (SELECT *, arrived_at::DATE - purchase_date AS days FROM purchases) GROUP BY 1, 2"""


def daily_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days with no rows, or with a row count far above or below their weekday's baseline."""
    return purchase_checks.flag_volume_anomalies(read_table(spark, sf_dir, "purchases"))


DAILY_VOLUME_ALERTS_SQL = """
WITH counted AS (SELECT ingestion_date AS d, count(*) AS n FROM purchases GROUP BY 1),
calendar AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE d FROM counted),
days AS (SELECT d, coalesce(n, 0) AS n FROM calendar LEFT JOIN counted USING (d))
SELECT day.d AS ingestion_date, day.n AS row_count, median(earlier.n) AS usual_rows,
       CASE WHEN row_count = 0 THEN 'missing' WHEN coalesce(usual_rows, 0) = 0 THEN 'unknown'
            WHEN row_count < usual_rows / 2 THEN 'low' WHEN row_count > usual_rows * 2 THEN 'high'
            ELSE 'ok' END AS status
FROM days AS day LEFT JOIN days AS earlier ON day.d - earlier.d IN (7, 14, 21, 28) GROUP BY 1, 2"""


def duplicate_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate purchase IDs and classify each as an exact copy, update or ID collision."""
    return purchase_checks.find_duplicate_purchase_ids(
        read_table(spark, sf_dir, "purchases")
    )


DUPLICATE_PURCHASES_SQL = f"""
SELECT purchase_id, count(*) AS deliveries, count(DISTINCT ({sql.PURCHASE_COLUMNS})) AS versions,
       count(DISTINCT customer_id) AS customers,
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen,
       CASE WHEN customers > 1 THEN 'clash' WHEN versions > 1 THEN 'changed' ELSE 'copy' END AS kind
FROM purchases WHERE purchase_id IS NOT NULL GROUP BY purchase_id HAVING deliveries > 1"""


def deduplicated_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each customer's total spend before and after deduplicating purchases."""
    return purchase_checks.compute_deduplicated_totals(
        to_silver(read_table(spark, sf_dir, "purchases"))
    )


DEDUPLICATED_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS delivered_rows, count(*) FILTER (kept) AS kept_rows,
       {sql.total("amount_aud")} AS delivered_total, {sql.total("amount_aud", "kept")} AS kept_total
FROM (
    SELECT *, purchase_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY customer_id, purchase_id
        ORDER BY arrived_at DESC, CASE WHEN isfinite(amount) THEN amount END NULLS LAST) AS kept
    FROM ({sql.USD_PURCHASES}) WHERE customer_id IS NOT NULL
) GROUP BY customer_id"""


def unusual_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag outliers above 20 times the customer's median amount, e.g. cents entered as dollars."""
    return purchase_checks.find_outlier_purchases(
        to_silver(read_table(spark, sf_dir, "purchases"))
    )


UNUSUAL_PURCHASES_SQL = """
WITH sales AS (FROM purchases WHERE currency = 'USD' AND isfinite(amount) AND amount > 0)
SELECT customer_id, purchase_id, ingestion_date, amount, median_amount
FROM sales JOIN (
    SELECT customer_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM sales GROUP BY customer_id HAVING count(*) >= 5
) USING (customer_id)
WHERE amount > 20 * median_amount"""


def customer_refunds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize sales, refunds and unmatched refunds for each customer with a refund."""
    return purchase_checks.summarize_customer_refunds(
        to_silver(read_table(spark, sf_dir, "purchases"))
    )


CUSTOMER_REFUNDS_SQL = f"""
SELECT customer_id, count(*) FILTER (amount < 0) AS refund_rows,
       count(*) FILTER (amount < 0 AND turn > sales) AS unmatched_refunds,
       {sql.coalesce_zero(sql.total("amount_aud", "amount > 0"))} AS sales_aud,
       {sql.total("-amount_aud", "amount < 0")} AS refunds_aud
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, amount_aud) AS turn,
           count(*) FILTER (amount > 0) OVER (PARTITION BY customer_id, abs(amount_aud)) AS sales
    FROM ({sql.USD_PURCHASES}) WHERE customer_id IS NOT NULL AND isfinite(amount_aud)
) GROUP BY customer_id HAVING refund_rows > 0"""


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile daily row counts and totals from bronze through to the rows the summary accepts."""
    return purchase_checks.reconcile_layers(read_table(spark, sf_dir, "purchases"))


LAYER_RECONCILIATION_SQL = f"""
WITH delivered AS (
    SELECT ingestion_date, count(*) AS bronze_rows,
           count(*) FILTER (currency = 'USD') AS silver_rows,
           {sql.coalesce_zero(sql.total("amount * 1.5", "currency = 'USD'"))} AS silver_total
    FROM purchases GROUP BY 1
)
SELECT ingestion_date, bronze_rows, silver_rows, count(year) AS gold_rows,
       count(year) FILTER (NOT ({sql.IS_ACCEPTED})) AS rejected_rows, silver_total,
       {sql.coalesce_zero("sum(total_spent_aud)")} AS gold_total,
       {sql.coalesce_zero(f"sum(total_spent_aud) FILTER ({sql.IS_ACCEPTED})")} AS accepted_total
FROM delivered
LEFT JOIN ({sql.build_gold_sql(sql.USD_PURCHASES)}) ON ingestion_date = make_date(year, month, day)
GROUP BY ALL"""


def gold_missing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the date ranges that are missing from gold and need a backfill."""
    return table_checks.find_missing_days(read_table(spark, sf_dir, "gold_days"))


GOLD_MISSING_DAYS_SQL = """
WITH present AS (SELECT DISTINCT try(make_date(year, month, day)) AS d FROM gold_days),
calendar AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE d FROM present),
gaps AS (
    SELECT d, d - (row_number() OVER (ORDER BY d))::INT AS run
    FROM (FROM calendar EXCEPT FROM present)
)
SELECT min(d) AS gap_start, max(d) AS gap_end, count(*)::INT AS missing_days
FROM gaps GROUP BY run"""


def rerun_overcount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how much duplicate gold rows from reruns would inflate each customer's total."""
    return table_checks.compute_overcounted_spend(
        read_table(spark, sf_dir, "gold_days")
    )


RERUN_OVERCOUNT_SQL = f"""
SELECT customer_id, count(*) AS extra_rows,
       {sql.coalesce_zero(f"sum({sql.round_to_cents(sql.to_exact_amount('total_spent_aud'))})")} AS overcount_aud
FROM (FROM gold_days EXCEPT ALL SELECT DISTINCT * FROM gold_days)
WHERE {sql.IS_ACCEPTED} GROUP BY customer_id"""


def staging_constraint_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find and store the gold rows that violate key, length or numeric precision constraints."""
    lake = Lake.in_workspace(spark, UNROUNDED_GOLD)
    return check_gold(lake, read_table(spark, sf_dir, "gold_days"))


STAGING_CONSTRAINT_REJECTS_SQL = """
SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer'
               WHEN length(full_name) > 255 THEN 'name_too_long'
               WHEN length(email) > 255 THEN 'email_too_long'
               WHEN isfinite(total_spent_aud) AND abs(total_spent_aud) >= 1e16
                   THEN 'total_too_large' END AS reason
FROM gold_days WHERE reason IS NOT NULL"""

_LOAD_TABLES = ("summary_staging", "customer_summary")


def load_table_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check staging and summary for invalid keys, nulls and reversed dates before a merge."""
    staging_checks, summary_checks = (
        table_checks.check_table(read_table(spark, sf_dir, name), name)
        for name in _LOAD_TABLES
    )
    return staging_checks.union(summary_checks)


LOAD_TABLE_CHECKS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count(customer_id) AS null_ids,
       count(DISTINCT customer_id) FILTER (sharing > 1) AS repeated_ids,
       count(*) - count(total_spent_aud) AS null_totals,
       count(*) FILTER (first_purchase_date IS NULL OR last_purchase_date IS NULL) AS null_dates,
       count(*) FILTER (first_purchase_date > last_purchase_date) AS reversed_dates,
       null_ids = 0 AND repeated_ids = 0 AS key_ok
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS sharing FROM {name})"""
    for name in _LOAD_TABLES
)


def nulled_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers whose total is null after the merge, with the sum of their non-null spend."""
    gold = get_accepted_rows(
        read_table(spark, sf_dir, "gold_days"), summary_rejection_reason()
    )
    return table_checks.find_null_totals(
        gold, read_table(spark, sf_dir, "customer_summary")
    )


NULLED_TOTALS_SQL = f"""
SELECT customer_id, count(*) - count(total_spent_aud) AS null_inputs,
       {sql.round_to_cents("sum(total_spent_aud)")} AS known_total,
       bool_or(year IS NULL AND total_spent_aud IS NULL) AS already_null
FROM ({sql.ACCEPTED_GOLD} UNION ALL BY NAME FROM customer_summary)
GROUP BY customer_id HAVING null_inputs > 0"""
