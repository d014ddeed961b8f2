"""Reporting queries for customer rankings, spend trends and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators import balances, rankings, trends
from tallylake.operators.constraints import get_accepted_rows, summary_rejection_reason
from tallylake.operators.gold import to_gold
from tallylake.operators.rates import compute_all_currency_totals
from tallylake.operators.silver import to_silver
from tallylake.plans import sql_parts as sql
from tallylake.sources.tables import read_table


def top_five_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five customers by spend from the summary."""
    return rankings.get_top_customers(read_table(spark, sf_dir, "customer_summary"))


TOP_FIVE_CUSTOMERS_SQL = sql.build_top_five_sql("FROM customer_summary")


def purchases_to_top_five(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top five customers by spend end to end from raw purchases, with no writes."""
    return (
        read_table(spark, sf_dir, "purchases")
        .transform(to_silver)
        .transform(to_gold)
        .transform(get_accepted_rows, summary_rejection_reason())
        .transform(balances.tally)
        .transform(balances.as_summary)
        .transform(rankings.get_top_customers)
    )


PURCHASES_TO_TOP_FIVE_SQL = sql.build_top_five_sql(
    sql.build_summary_sql(sql.build_gold_sql(sql.USD_PURCHASES))
)


def monthly_top_five_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five customers by spend for each month in gold."""
    return rankings.get_monthly_top_customers(read_table(spark, sf_dir, "gold_days"))


MONTHLY_TOP_FIVE_CUSTOMERS_SQL = f"""
SELECT year, month,
       (row_number() OVER (PARTITION BY year, month ORDER BY spent DESC, customer_id))::INT
           AS place,
       customer_id, spent AS total_spent_aud
FROM (
    SELECT year, month, customer_id, {sql.round_to_cents("sum(total_spent_aud)")} AS spent
    FROM ({sql.GOLD_IN_CENTS}) WHERE customer_id IS NOT NULL GROUP BY ALL
)
WHERE spent IS NOT NULL QUALIFY place <= 5"""


def spend_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all customers by spend, with the cumulative share to show spend concentration."""
    return rankings.rank_by_spend(read_table(spark, sf_dir, "customer_summary"))


SPEND_RANKING_SQL = """
SELECT customer_id, total_spent_aud, row_number() OVER by_spend AS place,
       (1 + 10 * (place - 1) // count(*) OVER ())::INT AS decile,
       (sum(total_spent_aud) OVER by_spend)::DECIMAL(28, 2) AS running_total,
       running_total::DOUBLE / nullif(sum(total_spent_aud) OVER (), 0)::DOUBLE AS running_share
FROM customer_summary WHERE total_spent_aud IS NOT NULL
WINDOW by_spend AS (ORDER BY total_spent_aud DESC, customer_id)"""


def recency_frequency_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each customer."""
    purchases = read_table(spark, sf_dir, "purchases")
    as_of = purchases.agg(F.max("ingestion_date")).first()[0]
    return rankings.score_customers(to_silver(purchases), as_of)


RECENCY_FREQUENCY_SPEND_SQL = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_aud) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id,
           ((SELECT max(ingestion_date) FROM purchases) - max(purchase_date))::INT AS recency_days,
           count(DISTINCT purchase_date) AS frequency,
           {sql.coalesce_zero(sql.total("amount_aud"))} AS spend_aud
    FROM ({sql.USD_PURCHASES})
    WHERE customer_id IS NOT NULL AND purchase_date <= (SELECT max(ingestion_date) FROM purchases)
    GROUP BY customer_id
)"""


def all_currency_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each customer's spend in AUD over all currencies with an exchange rate, not just USD."""
    rates = read_table(spark, sf_dir, "conversion_rates")
    return compute_all_currency_totals(read_table(spark, sf_dir, "purchases"), rates)


ALL_CURRENCY_TOTALS_SQL = f"""
SELECT customer_id, count(*) FILTER (converted) AS converted_rows,
       count(*) - converted_rows AS unconverted_rows, {sql.total("aud")} AS total_spent_aud,
       min(purchase_date) FILTER (converted) AS first_purchase_date,
       max(purchase_date) FILTER (converted) AS last_purchase_date
FROM (
    SELECT p.*, amount * conversion_rate AS aud, isfinite(aud) AS converted FROM purchases p
    ASOF LEFT JOIN conversion_rates r ON p.currency = r.currency AND ingestion_date >= valid_from
)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def daily_spend_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report spend by purchase date, with a rolling seven-day total and a running total."""
    return trends.compute_spend_trend(to_silver(read_table(spark, sf_dir, "purchases")))


DAILY_SPEND_TREND_SQL = f"""
SELECT *, {sql.round_to_cents("sum(spend_aud) OVER last_week")} AS week_spend_aud,
       {sql.round_to_cents("sum(spend_aud) OVER (ORDER BY purchase_date)")} AS running_spend_aud
FROM (
    SELECT purchase_date, count(*) AS purchase_count, count(DISTINCT customer_id) AS customers,
           {sql.coalesce_zero(sql.total("amount_aud"))} AS spend_aud
    FROM ({sql.USD_PURCHASES}) WHERE purchase_date IS NOT NULL GROUP BY purchase_date
)
WINDOW last_week AS (ORDER BY purchase_date RANGE INTERVAL 6 DAYS PRECEDING)"""


def new_and_returning_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down daily customer counts and spend in gold by new and returning customers."""
    summary = read_table(spark, sf_dir, "customer_summary")
    return trends.summarize_new_and_returning(
        read_table(spark, sf_dir, "gold_days"), summary
    )


NEW_AND_RETURNING_CUSTOMERS_SQL = f"""
SELECT year, month, day, count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
       count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_customers,
       {sql.coalesce_zero("sum(total_spent_aud) FILTER (is_new)")} AS new_spend_aud,
       {sql.coalesce_zero("sum(total_spent_aud) FILTER (NOT is_new)")} AS returning_spend_aud
FROM (
    SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY year, month, day) = 1
              AND customer_id NOT IN (SELECT customer_id FROM customer_summary) AS is_new
    FROM ({sql.GOLD_IN_CENTS}) WHERE customer_id IS NOT NULL
) GROUP BY year, month, day"""


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    silver = to_silver(read_table(spark, sf_dir, "purchases"))
    return trends.compute_cohort_retention(
        silver, read_table(spark, sf_dir, "customer_summary")
    )


COHORT_RETENTION_SQL = """
WITH bought AS (
    SELECT customer_id, purchase_date FROM purchases
    WHERE currency = 'USD' AND customer_id IS NOT NULL AND purchase_date IS NOT NULL
), members AS (
    SELECT customer_id, date_trunc('month', min(purchase_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (FROM bought UNION ALL SELECT customer_id, first_purchase_date FROM customer_summary)
    GROUP BY customer_id
)
SELECT cohort_month, date_trunc('month', purchase_date)::DATE AS active_month,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM bought JOIN members USING (customer_id) GROUP BY 1, 2, 4"""
