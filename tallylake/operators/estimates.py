"""Approximate aggregates from fixed-size sketches, where exact ones would shuffle all customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    when,
)

from tallylake.functions.money import is_finite

# 2**14 registers: at most 16 KB per day, with a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (50, 90, 99)
# A percentile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5_000


def build_daily_customer_sketches(silver: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of customer ids per ingestion date."""
    sketch = hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    return (
        silver.filter(col("customer_id").isNotNull())
        .groupBy("ingestion_date")
        .agg(sketch)
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall.

    Filter ``sketches`` first to cover a different period.
    """
    customer_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("customers")

    def estimate_by_period(level: str, start: Column) -> DataFrame:
        period_cols = lit(level).alias("level"), start.alias("period_start")
        return sketches.groupBy(*period_cols).agg(customer_count)

    overall = sketches.agg(lit("all"), lit(None).cast("date"), customer_count)
    day = col("ingestion_date")
    return (
        estimate_by_period("day", day)
        .union(estimate_by_period("month", trunc(day, "month")))
        .union(overall)
    )


def estimate_amount_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of the finite amounts in AUD."""
    fractions = [percentile / 100 for percentile in percentiles]
    monthly_stats = (
        silver.filter(is_finite(col("amount")))
        .groupBy(trunc("ingestion_date", "month").alias("month"))
        .agg(
            count("*").alias("value_count"),
            percentile_approx("amount_aud", fractions, RANK_ACCURACY).alias(
                "amount_aud"
            ),
        )
        .withColumn("percentile", array(*map(lit, percentiles)))
    )
    pairs = inline(arrays_zip("percentile", "amount_aud"))
    return monthly_stats.select("month", "value_count", pairs).select(
        "month", "percentile", "value_count", "amount_aud"
    )


def find_frequent_customers(
    purchases: DataFrame, inverse_support: int = 100
) -> DataFrame:
    """Find customers with at least ``1 / inverse_support`` of the rows that have a customer id.

    The first scan finds at most ``2 * inverse_support`` candidates, with no false negatives. The
    second counts only those candidates, giving exact counts with a minimal shuffle.
    """
    customer_id = col("customer_id")
    ids = purchases.select(customer_id).dropna()
    candidates = ids.freqItems(["customer_id"], support=0.5 / inverse_support).first()[
        0
    ]
    candidate_id = when(customer_id.isin(candidates), customer_id).alias("customer_id")
    return (
        ids.groupBy(candidate_id)
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(
            customer_id.isNotNull()
            & (col("estimated_rows") * inverse_support >= col("total_rows"))
        )
    )
