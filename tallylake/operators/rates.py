"""Currency conversion using the exchange rate in effect on each ingestion day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from tallylake.functions.money import is_finite, sum_money
from tallylake.operators.skew import salted_join
from tallylake.schemas import sql_name

MAX_BROADCAST_RATES = 1_000_000


def with_rate(
    df: DataFrame, rates: DataFrame, broadcast_limit: int = MAX_BROADCAST_RATES
) -> DataFrame:
    """Add the ``conversion_rate`` for each row's currency and ingestion day, null if there is none.

    Up to ``broadcast_limit`` rates are broadcast with their effective date ranges. Larger tables
    are resolved once per distinct currency and day, then joined back with a salted join.
    """
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("currency").orderBy("valid_from")
    )
    rate_ranges = rates.withColumn("next_change", next_valid_from).withColumnRenamed(
        "currency", "rated"
    )
    day = col("ingestion_date")
    join_keys = ["currency", "ingestion_date"]
    is_effective = (
        (col("currency") == col("rated"))
        & (day >= col("valid_from"))
        & (isnull("next_change") | (day < col("next_change")))
    )
    if rates.count() <= broadcast_limit:
        joined_df = df.join(broadcast(rate_ranges), is_effective, "left")
    else:
        daily_rates = (
            df.select(*join_keys)
            .distinct()
            .join(rate_ranges.hint("merge"), is_effective)
        )
        joined_df = salted_join(df, daily_rates, join_keys, struct("*"), "left")
    return joined_df.select(*map(sql_name, df.columns), "conversion_rate")


def reconvert_amounts(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Recompute ``amount_aud`` at each day's rate, keeping the stored value as ``old_amount_aud``.

    Rows without a rate keep their stored amount.
    """
    rate = col("conversion_rate")
    stored_amount = col("amount_aud")
    amount = when(rate.isNull(), stored_amount).otherwise(col("amount") * rate)
    return with_rate(silver, rates).withColumns(
        {"old_amount_aud": stored_amount, "amount_aud": amount}
    )


def compute_all_currency_totals(purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each customer's AUD spend over all rows with a rate and a finite converted amount."""
    amount = col("amount") * col("conversion_rate")
    is_converted = coalesce(is_finite(amount), lit(False))
    purchase_date = when(is_converted, col("purchase_date"))
    return (
        with_rate(purchases.filter(col("customer_id").isNotNull()), rates)
        .groupBy("customer_id")
        .agg(
            count_if(is_converted).alias("converted_rows"),
            count_if(~is_converted).alias("unconverted_rows"),
            sum_money(amount).alias("total_spent_aud"),
            F.min(purchase_date).alias("first_purchase_date"),
            F.max(purchase_date).alias("last_purchase_date"),
        )
    )
