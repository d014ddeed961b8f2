"""Forecast total daily spend two weeks ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    percentile,
    try_divide,
    weekday,
    when,
)

from tallylake.days import get_date_bounds
from tallylake.functions.money import sum_exact, cents_or_zero

FORECAST_DAYS = 14
# Half-life of a day's weight in the weekly seasonal pattern.
HALF_LIFE_DAYS = 26 * 7
LEVEL_DAYS = 4 * 7


def forecast_daily_spend(
    silver: DataFrame, as_of: dt.date, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return the forecast and any actual spend for each of the ``days`` after ``as_of``.

    The forecast is the recency-weighted median for that weekday over the full history, times the
    median ratio of the last four weeks to that pattern. Medians are robust to sale days, missing
    days and mistyped amounts. Only days up to ``as_of`` affect the forecast. The window functions
    run over one row per calendar day.
    """
    date = col("ingestion_date")
    spend = col("actual_spend_aud").cast("double")
    age_days = datediff(lit(as_of), date)
    start_date = min(get_date_bounds(silver)[0], as_of)
    calendar = silver.sparkSession.range(
        (start_date - as_of).days, days + 1, numPartitions=1
    ).select(date_add(lit(as_of), col("id").cast("int")).alias("ingestion_date"))
    weight = ceil(1_000_000 * F.pow(0.5, greatest(age_days, lit(0)) / HALF_LIFE_DAYS))
    daily_spend = (
        silver.filter(date <= as_of + dt.timedelta(days))
        .select(date, "amount_aud", date.alias("traded_on"))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy(date)
        .agg(
            cents_or_zero(sum_exact(col("amount_aud"))).alias("actual_spend_aud"),
            F.min("traded_on").alias("traded_on"),
        )
    )
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(weekday(date))
    past_spend = when(
        (age_days >= 0) & (date >= F.min("traded_on").over(global_window)), spend
    )
    ratio = when(age_days < LEVEL_DAYS, try_divide("past_spend", "pattern"))
    level = coalesce(percentile(ratio, 0.5).over(global_window), lit(1.0))
    return (
        daily_spend.withColumn("past_spend", past_spend)
        .withColumn(
            "pattern", percentile("past_spend", 0.5, weight).over(weekday_window)
        )
        .withColumn("forecast_aud", coalesce(col("pattern") * level, lit(0.0)))
        .filter(age_days < 0)
        .select(date, "actual_spend_aud", "forecast_aud")
    )
