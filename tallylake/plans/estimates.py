"""Approximate aggregations and predictive models. Predictions are returned alongside actuals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallylake.days import get_date_bounds
from tallylake.models import buyers
from tallylake.models.forecast import FORECAST_DAYS, forecast_daily_spend
from tallylake.models.segments import train_segments
from tallylake.operators import estimates
from tallylake.operators.silver import to_silver
from tallylake.sources.tables import read_table
from tallylake.sources.workspace import keep, new_scratch_path


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, per month and overall from stored daily sketches."""
    sketches = estimates.build_daily_customer_sketches(
        to_silver(read_table(spark, sf_dir, "purchases"))
    )
    return estimates.estimate_active_customers(keep(sketches, "customer-sketches"))


def approx_amount_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each month's median, 90th and 99th percentile of the purchase amount in AUD."""
    return estimates.estimate_amount_percentiles(
        to_silver(read_table(spark, sf_dir, "purchases"))
    )


def approx_frequent_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers with at least 1% of purchase rows, e.g. point-of-sale or reseller accounts."""
    return estimates.find_frequent_customers(read_table(spark, sf_dir, "purchases"))


APPROX_FREQUENT_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
QUALIFY 100 * estimated_rows >= total_rows"""


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster summary customers into five segments; save the scaling parameters and centroids."""
    summary = read_table(spark, sf_dir, "customer_summary")
    model = train_segments(summary)
    model.save(spark, new_scratch_path(spark, "segment-model"))
    return model.assign(summary)


def _read_history_with_cutoff(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, dt.date, dt.date]:
    """Return silver, its start date and the cutoff (the last date before the 30-day holdout)."""
    purchases = read_table(spark, sf_dir, "purchases")
    start_date, end_date = get_date_bounds(purchases)
    return to_silver(purchases), start_date, end_date - buyers.HORIZON


def repeat_purchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model of 30-day repeat purchase probability and backtest it on the latest 30 days."""
    silver, start_date, cutoff = _read_history_with_cutoff(spark, sf_dir)
    model = buyers.train_repeat_purchase(silver, start_date, cutoff)
    model.save(spark, new_scratch_path(spark, "repeat-purchase-model"))
    return buyers.build_buyer_features(silver, start_date, cutoff).select(
        "customer_id", "bought_again", model.predict().alias("probability")
    )


def future_spend_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model of customer spend in the next 30 days and backtest it on the latest 30 days."""
    silver, start_date, cutoff = _read_history_with_cutoff(spark, sf_dir)
    model = buyers.train_future_spend(silver, start_date, cutoff)
    model.save(spark, new_scratch_path(spark, "future-spend-model"))
    return buyers.build_buyer_features(silver, start_date, cutoff).select(
        "customer_id", "actual_spend_aud", model.predict().alias("predicted_spend_aud")
    )


def daily_spend_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast total daily spend two weeks ahead, backtesting on the latest 14 days."""
    purchases = read_table(spark, sf_dir, "purchases")
    _, end_date = get_date_bounds(purchases)
    return forecast_daily_spend(
        to_silver(purchases), end_date - dt.timedelta(FORECAST_DAYS)
    )
