"""Spend and customer trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
)

from tallylake.days import DAY_PARTITION_COLUMNS
from tallylake.functions.money import (
    sum_exact,
    sum_money,
    cents_or_zero,
    round_to_cents,
)
from tallylake.operators.gold import total_in_cents
from tallylake.schemas import TOTAL_LIMIT

# The UNION ALL branch adds the grand total row for an empty table, which ROLLUP omits.
_SPEND_ROLLUP_SQL = f"""
SELECT CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END
           AS level,
       year, month, day,
       count(*) AS gold_rows,
       count(DISTINCT customer_id) AS customers,
       TRY_CAST(sum(cents) AS DECIMAL(18, 2)) AS total_spent_aud
FROM (
    SELECT year, month, day, customer_id,
           CASE WHEN abs(total_spent_aud) < {TOTAL_LIMIT}
                THEN CAST(CAST(total_spent_aud AS DECIMAL(28, 6)) AS DECIMAL(18, 2)) END AS cents
    FROM IDENTIFIER(:gold)
)
GROUP BY ROLLUP (year, month, day)
UNION ALL
SELECT 'all', NULL, NULL, NULL, 0, 0, NULL WHERE NOT EXISTS (SELECT 1 FROM IDENTIFIER(:gold))
"""


def compute_spend_rollup(spark: SparkSession, gold_table: str) -> DataFrame:
    """Roll up a registered gold table's rows, customers and spend by day, month, year and overall."""
    return spark.sql(_SPEND_ROLLUP_SQL, {"gold": gold_table})


def summarize_silver_by_day(silver: DataFrame) -> DataFrame:
    """Return the row count, distinct customer count and spend for each ingestion day."""
    return silver.groupBy("ingestion_date").agg(
        count("*").alias("silver_rows"),
        count_distinct("customer_id").alias("customers"),
        sum_money(col("amount_aud")).alias("spend_aud"),
    )


def compute_spend_trend(silver: DataFrame) -> DataFrame:
    """Compute spend per purchase date, with a rolling seven-day total and a running total.

    The windows run over one row per calendar day, regardless of the number of purchases.
    """
    date_window = Window.orderBy(unix_date("purchase_date"))
    return (
        silver.filter(col("purchase_date").isNotNull())
        .groupBy("purchase_date")
        .agg(
            count("*").alias("purchase_count"),
            count_distinct("customer_id").alias("customers"),
            cents_or_zero(sum_exact(col("amount_aud"))).alias("spend_aud"),
        )
        .select(
            "*",
            round_to_cents(
                F.sum("spend_aud").over(date_window.rangeBetween(-6, 0))
            ).alias("week_spend_aud"),
            round_to_cents(F.sum("spend_aud").over(date_window)).alias(
                "running_spend_aud"
            ),
        )
    )


def summarize_new_and_returning(gold: DataFrame, summary: DataFrame) -> DataFrame:
    """Split each gold day's customer count and spend into new and returning customers.

    A customer is new on their earliest day, unless they already exist in ``summary``.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(*DAY_PARTITION_COLUMNS)
    customer_days = (
        gold.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", *DAY_PARTITION_COLUMNS)
        .agg(F.sum(total_in_cents(gold)).alias("spend"))
        .withColumn("visit", row_number().over(customer_window))
    )
    existing_customers = summary.select("customer_id", lit(True).alias("known"))
    is_new = (col("visit") == 1) & col("known").isNull()
    return (
        customer_days.join(existing_customers, "customer_id", "left")
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            count_if(is_new).alias("new_customers"),
            count_if(~is_new).alias("returning_customers"),
            cents_or_zero(F.sum(when(is_new, col("spend")))).alias("new_spend_aud"),
            cents_or_zero(F.sum(when(~is_new, col("spend")))).alias(
                "returning_spend_aud"
            ),
        )
    )


def compute_cohort_retention(silver: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by month of first purchase.

    ``summary`` supplies first purchases that predate ``silver``. Each customer's set of active
    months is bounded by the calendar. A null sentinel is appended to it so that every customer
    counts toward the cohort size.
    """
    month = trunc("purchase_date", "month")
    activity = silver.select(
        "customer_id", month.alias("month"), month.alias("active_month")
    )
    first_purchases = summary.select(
        "customer_id", trunc("first_purchase_date", "month").alias("month")
    )
    customers = (
        activity.unionByName(first_purchases, allowMissingColumns=True)
        .dropna(subset=["customer_id", "month"])
        .groupBy("customer_id")
        .agg(
            F.min("month").alias("cohort_month"),
            collect_set("active_month").alias("months"),
        )
    )
    exploded_months = explode(array_append("months", lit(None).cast("date"))).alias(
        "active_month"
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customers.select("cohort_month", exploded_months)
        .groupBy("cohort_month", "active_month")
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .filter(col("active_month").isNotNull())
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
