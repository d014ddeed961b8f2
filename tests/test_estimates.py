"""Compare approximate queries with exact results and evaluate models on held-out dates."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallylake.days import get_date_bounds
from tallylake.models import buyers, segments
from tallylake.models.forecast import forecast_daily_spend
from tallylake.operators.silver import to_silver
from tallylake.plans import estimates
from tallylake.schemas import BRONZE, SUMMARY
from tallylake.sources.tables import read_table
from tests.small_shop import generate_shop_tables
from tests.support import (
    to_multiset,
    date,
    connect_duckdb,
    export_tables,
    create_df,
    purchase_row,
    summary_row,
)

SPEND_SQL = """
SELECT customer_id, ingestion_date, CASE WHEN isfinite(amount) THEN amount * 1.5 END AS aud,
       (SELECT max(ingestion_date) FROM purchases) - ingestion_date AS age
FROM purchases WHERE currency = 'USD'"""


@pytest.fixture(scope="module", params=["small shop", "sf0.01", "sf0.1"])
def tables(request, data_dir, tmp_path_factory):
    if request.param == "small shop":
        return export_tables(tmp_path_factory.mktemp("shop"), generate_shop_tables())
    return f"{data_dir}/{request.param}"


def run_exact_query(tables_dir, query):
    return (
        connect_duckdb(tables_dir)
        .sql(f"WITH spend AS ({SPEND_SQL}) {query}")
        .fetchall()
    )


def to_column_arrays(rows):
    """Sort rows by the first column and return the remaining columns as float arrays."""
    return np.array([row[1:] for row in sorted(rows)], dtype=float).T


def test_approx_active_customers_are_within_five_percent(spark, tables):
    rows = estimates.approx_active_customers(spark, tables).collect()
    approx_counts = {(level, start): customers for level, start, customers in rows}
    month_expr = "date_trunc('month', ingestion_date)"
    for level, start_expr in {
        "day": "ingestion_date",
        "month": month_expr,
        "all": "NULL",
    }.items():
        counts_sql = f"SELECT {start_expr}::DATE, count(DISTINCT customer_id) FROM spend GROUP BY 1"
        for period, count in run_exact_query(tables, counts_sql):
            assert approx_counts.pop((level, period)) == pytest.approx(
                count, rel=0.05, abs=2
            )
    assert not approx_counts


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    monthly_sql = """SELECT date_trunc('month', ingestion_date)::DATE, list(aud)
                 FROM spend WHERE aud IS NOT NULL GROUP BY 1"""
    amounts_by_month = {
        month: np.array(values)
        for month, values in run_exact_query(tables, monthly_sql)
    }
    rows = estimates.approx_amount_percentiles(spark, tables).collect()
    assert len(rows) == 3 * len(amounts_by_month)
    for month, percentile, count, amount in rows:
        values = amounts_by_month[month]
        assert count == len(values) and amount in values
        assert (values < amount).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (values <= amount).sum() >= (percentile / 100 - 0.002) * count - 1


def test_segments_converge_with_low_within_cluster_variance(spark, tables):
    features_sql = """SELECT customer_id, total_spent_aud,
                    max(last_purchase_date) OVER () - last_purchase_date,
                    last_purchase_date - first_purchase_date AS custom
             FROM customer_summary WHERE total_spent_aud IS NOT NULL AND custom IS NOT NULL"""
    log_features = np.log1p(
        to_column_arrays(run_exact_query(tables, features_sql)).clip(0)
    ).T
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    (labels,) = to_column_arrays(
        estimates.customer_segments(spark, tables).collect()
    ).astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_segment_model_round_trips_with_fewer_customers_than_segments(spark, tmp_path):
    totals = {1: "10", 2: "10", 3: "900", 4: None}
    summary_df = create_df(
        spark, SUMMARY, [summary_row(*customer) for customer in totals.items()]
    )
    segments.train_segments(summary_df).save(spark, str(tmp_path))
    assignments_df = segments.SegmentModel.load(spark, str(tmp_path)).assign(summary_df)
    assert dict(assignments_df.collect()) == {1: 0, 2: 0, 3: 1}


def test_repeat_purchase_model_beats_constant_baseline(spark, tables):
    labels, probabilities = to_column_arrays(
        estimates.repeat_purchase_model(spark, tables).collect()
    )
    labels_sql = """SELECT customer_id, min(age) < 30 FROM spend
               WHERE customer_id IS NOT NULL GROUP BY 1 HAVING max(age) >= 30"""
    assert (labels == to_column_arrays(run_exact_query(tables, labels_sql))[0]).all()
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert ((probabilities - labels) ** 2).mean() <= 0.8 * labels.var()


def test_future_spend_model_beats_zero_and_last_month_baselines(spark, tables):
    actual, predicted = to_column_arrays(
        estimates.future_spend_model(spark, tables).collect()
    )
    monthly_sql = """SELECT customer_id, coalesce(sum(aud) FILTER (age < 30), 0),
                       coalesce(sum(aud) FILTER (age BETWEEN 30 AND 59), 0)
                FROM spend WHERE customer_id IS NOT NULL GROUP BY 1 HAVING max(age) >= 30"""
    expected, last_month_spend = to_column_arrays(run_exact_query(tables, monthly_sql))
    assert actual == pytest.approx(expected, abs=0.006)
    mae = np.abs(predicted - actual).mean()
    assert predicted.min() >= 0 and mae < np.abs(actual).mean()
    if len(actual) >= 5000:
        assert mae < np.abs(last_month_spend - actual).mean()
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_forecast_beats_four_week_mean_baseline(spark, tables):
    actual, forecast = to_column_arrays(
        estimates.daily_spend_forecast(spark, tables).collect()
    )
    reference_sql = """SELECT count(*), sum(aud) FILTER (age < 14),
                      sum(aud) FILTER (age BETWEEN 14 AND 41) / 28 FROM spend"""
    ((row_count, expected_total, baseline),) = run_exact_query(tables, reference_sql)
    assert len(actual) == 14 and actual.sum() == pytest.approx(expected_total, abs=0.1)
    max_error_ratio = 0.6 if row_count >= 100_000 else 1
    assert (
        np.abs(forecast - actual).mean()
        < max_error_ratio * np.abs(baseline - actual).mean()
    )


def test_rows_after_cutoff_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    silver_df = to_silver(read_table(spark, f"{data_dir}/sf0.01", "purchases"))
    start_date, end_date = get_date_bounds(silver_df)
    cutoff = end_date - dt.timedelta(30)

    def train_and_predict(df, model_dir):
        buyers.train_future_spend(df, start_date, cutoff).save(
            spark, str(tmp_path / model_dir)
        )
        spend_model = buyers.FutureSpendModel.load(spark, str(tmp_path / model_dir))
        features_df = buyers.build_buyer_features(df, start_date, cutoff)
        forecast_df = forecast_daily_spend(df, cutoff).drop("actual_spend_aud")
        models = spend_model, buyers.train_repeat_purchase(df, start_date, cutoff)
        prediction_cols = [F.round(model.predict(), 4) for model in models]
        return to_multiset(
            features_df.select("customer_id", *prediction_cols)
        ), to_multiset(forecast_df)

    history_df = silver_df.filter(col("ingestion_date") <= cutoff)
    assert train_and_predict(silver_df, "all") == train_and_predict(history_df, "known")


@pytest.mark.parametrize(
    "train", [buyers.train_repeat_purchase, buyers.train_future_spend]
)
def test_models_train_on_any_history_longer_than_one_day(
    spark, data_dir, monkeypatch, train
):
    silver_df = to_silver(read_table(spark, f"{data_dir}/sf0.01", "purchases"))
    start_date, _ = get_date_bounds(silver_df)
    untrained_model, *trained_models = (
        train(silver_df, start_date, start_date + dt.timedelta(n)) for n in (0, 29, 150)
    )
    assert not untrained_model.trained and all(
        model.converged for model in trained_models
    )
    monkeypatch.setattr(buyers, "MOST_ITERATIONS", 1)
    unconverged_model = train(silver_df, start_date, start_date + dt.timedelta(29))
    assert not unconverged_model.converged
    for model in (*trained_models, unconverged_model):
        assert (
            model.trained
            and not model.weights.items() & untrained_model.weights.items()
        )


def test_forecast_uses_two_years_of_history_weighted_by_recency(spark):
    def forecast_monday(older_amount):
        """Forecast a Monday's spend from 104 weeks of history.

        The latest 4 Mondays have sales of 20, the previous 22 alternate between 10 and 30,
        and all earlier Mondays use ``older_amount``.
        """
        monday_amounts = [20.0] * 4 + [10.0, 30.0] * 11 + [older_amount] * 78
        amount_by_age = {
            age: monday_amounts[age // 7] if age % 7 == 6 else 1.0 for age in range(728)
        }
        rows = [
            purchase_row(1, amount, ingestion_date=date(31) - dt.timedelta(age))
            for age, amount in amount_by_age.items()
        ]
        return forecast_daily_spend(
            to_silver(create_df(spark, BRONZE, rows)), date(31), 1
        ).first()[-1]

    assert (forecast_monday(1.0), forecast_monday(99.0)) == (15, 45)
