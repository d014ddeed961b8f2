"""Customer spend rankings: top-N lists, the full ranking, and RFM scores."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    datediff,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    try_divide,
)

from tallylake.functions.money import sum_exact, cents_or_zero, round_to_cents
from tallylake.operators.gold import total_in_cents
from tallylake.operators.skew import compute_exact_quantiles, with_running_sums
from tallylake.schemas import CUSTOMER, MONEY_SUM
from tallylake.sources.workspace import keep

TOP_N = 5
SCORE_LEVELS = 5


def _spend_sort_order() -> list[Column]:
    return [desc_nulls_last("total_spent_aud"), asc("customer_id")]


def get_top_customers(summary: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top customers by spend. Null totals rank last, and ties go to the lower id.

    Each task keeps only its local top N, so the summary is never fully sorted.
    """
    return (
        summary.select(*CUSTOMER.names, "total_spent_aud")
        .orderBy(*_spend_sort_order())
        .limit(places)
    )


def get_top_customers_per_period(
    totals: DataFrame, period_cols: Sequence[str], places: int = TOP_N
) -> DataFrame:
    """Return the top customers by spend in each period, excluding null ids and totals.

    Spark also applies the limit before the shuffle, so only each task's local top N is shuffled.
    """
    rank = row_number().over(
        Window.partitionBy(*period_cols).orderBy(*_spend_sort_order())
    )
    return (
        totals.dropna(subset=["customer_id", "total_spent_aud"])
        .select(*period_cols, rank.alias("place"), "customer_id", "total_spent_aud")
        .filter(col("place") <= places)
    )


def get_monthly_top_customers(gold: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top customers by spend for each month in gold."""
    total = round_to_cents(F.sum(total_in_cents(gold))).alias("total_spent_aud")
    totals = gold.groupBy("year", "month", "customer_id").agg(total)
    return get_top_customers_per_period(totals, ["year", "month"], places)


def get_top_groups(
    silver: DataFrame, groups: DataFrame, places: int = TOP_N
) -> DataFrame:
    """Return the top groups of linked customer ids by total spend. Ties go to the lower group id.

    Spend is aggregated per customer before the join, so both sides have one row per customer.
    """
    customer_spend = silver.groupBy("customer_id").agg(
        sum_exact(col("amount_aud")).alias("spent")
    )
    return (
        customer_spend.join(groups, "customer_id")
        .groupBy("group_id", "group_size")
        .agg(round_to_cents(F.sum("spent")).alias("total_spent_aud"))
        .orderBy(desc_nulls_last("total_spent_aud"), "group_id")
        .limit(places)
    )


def rank_by_spend(summary: DataFrame) -> DataFrame:
    """Rank customers with a non-null total, adding decile, running total and cumulative share."""
    totals = summary.select("customer_id", "total_spent_aud").dropna()
    sum_exprs = {"place": lit(1), "running": col("total_spent_aud")}
    share = try_divide(
        col("running").cast("double"), col("running_overall").cast("double")
    )
    return with_running_sums(totals, _spend_sort_order(), sum_exprs).select(
        "customer_id",
        "total_spent_aud",
        "place",
        expr("1 + 10 * (place - 1) div place_overall").cast("int").alias("decile"),
        col("running").cast(MONEY_SUM).alias("running_total"),
        share.alias("running_share"),
    )


def score_customers(silver: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend (RFM). Ties get the same score.

    A score is one plus the number of quintile boundaries that the value exceeds. Only the twelve
    boundaries are collected to the driver, and customers are never sorted or joined.
    """
    as_of = lit(as_of).cast("date")
    buyers = (
        silver.filter(col("customer_id").isNotNull() & (col("purchase_date") <= as_of))
        .groupBy("customer_id")
        .agg(
            datediff(as_of, F.max("purchase_date")).alias("recency_days"),
            count_distinct("purchase_date").alias("frequency"),
            cents_or_zero(sum_exact(col("amount_aud"))).alias("spend_aud"),
        )
    )
    buyers = keep(buyers, "buyers")
    metrics = {
        "recency_score": round_to_cents(-col("recency_days")),
        "frequency_score": round_to_cents(col("frequency")),
        "spend_score": col("spend_aud"),
    }
    metric_values = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .dropna()
    )
    scores = dict.fromkeys(metrics, lit(1))
    for quantile in compute_exact_quantiles(
        metric_values, "score", "merit", SCORE_LEVELS
    ).collect():
        scores[quantile.score] += (metrics[quantile.score] > quantile.merit).cast("int")
    return buyers.withColumns(scores)
