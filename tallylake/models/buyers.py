"""Predict each customer's repeat purchase probability and spend over the next 30 days.

Both models are generalised linear models. Labels come from the last 30 days of history and features
from the days before that window, so no data after the prediction date leaks into training. A
history of under 60 days is split in half instead, and rates are computed per that shorter window,
so that the fitted coefficients carry over to a 30-day horizon.

A model has ``trained=False`` only if the history is a single day or has no buyers or spend to train
on. This fallback assumes that customers keep purchasing at their recent rate.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from tallylake.functions.money import sum_exact, is_finite, cents_or_zero
from tallylake.models.stored import Model, StoredModel
from tallylake.sources.workspace import keep

log = logging.getLogger(__name__)

HORIZON = dt.timedelta(days=30)
# A purchase's weight in the recent rate decays to 1/e over this many days.
MEMORY_DAYS = 45
# Prior strength: at this many purchases, a customer's own mean and the global mean weigh equally.
TRUSTED_PURCHASES = 2
MOST_ITERATIONS = 50


@dataclass(frozen=True)
class RepeatPurchaseModel(StoredModel):
    """Logistic regression on the features from ``build_buyer_features``."""

    trained: bool = False
    converged: bool = False
    intercept: float = 0.0
    weights: dict[str, float] = field(
        default_factory=lambda: {
            "log_recent_rate": 1.0,
            "log_lifetime_rate": 0.0,
            "lapse": 0.0,
        }
    )

    def predict(self) -> Column:
        """Return the probability of a repeat purchase."""
        return 1 / (1 + exp(-_linear_predictor(self.intercept, self.weights)))


@dataclass(frozen=True)
class FutureSpendModel(StoredModel):
    """Baseline customer spend, adjusted by Poisson regression on ``build_buyer_features``."""

    trained: bool = False
    converged: bool = False
    typical_log_amount: float = 0.0
    scale: float = 1.0
    intercept: float = 0.0
    weights: dict[str, float] = field(
        default_factory=lambda: {"amount_doubt": 0.0, "lapse": 0.0}
    )

    def usual_spend(self) -> Column:
        """Return baseline spend: recent rate times a mean amount shrunk towards the global mean."""
        log_amount = (
            col("own_log_amount") + col("amount_doubt") * self.typical_log_amount
        )
        return exp(col("log_recent_rate") + log_amount) * self.scale

    def predict(self) -> Column:
        """Return the expected spend in AUD."""
        return self.usual_spend() * exp(_linear_predictor(self.intercept, self.weights))


def train_repeat_purchase(
    silver: DataFrame, since: dt.date, as_of: dt.date
) -> RepeatPurchaseModel:
    """Train the repeat purchase model on rows ingested from ``since`` up to ``as_of``."""
    training_df = _build_training_set(silver, since, as_of)
    if training_df.isEmpty():
        return _fallback_model(RepeatPurchaseModel())
    label = col("bought_again").cast("double")
    return _fit_model(
        RepeatPurchaseModel(), training_df, "binomial", label, weight=lit(1.0)
    )


def train_future_spend(
    silver: DataFrame, since: dt.date, as_of: dt.date
) -> FutureSpendModel:
    """Train the future spend model on rows ingested from ``since`` up to ``as_of``.

    The label is the ratio of actual to baseline spend, weighted by the baseline and scaled to a
    mean of 1. This is equivalent to modelling spend with an offset, but the solver starts near the
    solution; on raw spend, with its many zeros, it overshoots and diverges.
    """
    training_df = _build_training_set(silver, since, as_of)
    mean_log_amount = training_df.agg(
        try_divide(F.sum("log_amounts"), F.sum("amounts"))
    ).first()[0]
    model = FutureSpendModel(typical_log_amount=mean_log_amount or 0.0)
    spend = greatest(col("actual_spend_aud").cast("double"), lit(0.0))
    scale = training_df.agg(F.sum(spend) / F.sum(model.usual_spend())).first()[0]
    if not scale:
        return _fallback_model(model)
    model = replace(model, scale=scale)
    return _fit_model(
        model, training_df, "poisson", spend / model.usual_spend(), model.usual_spend()
    )


def build_buyer_features(
    silver: DataFrame, since: dt.date, as_of: dt.date, horizon: dt.timedelta = HORIZON
) -> DataFrame:
    """Build features and labels for each customer with a purchase on or before ``as_of``.

    Features use rows up to ``as_of`` and labels use later rows. ``since`` is the first day of
    history. Rates are purchases per ``horizon``, normalised for the length of the history so that a
    model stays valid as it grows. ``lapse`` measures the expected purchases missed since the last
    one. Amounts are averaged in log space to limit the influence of mistyped values;
    ``amount_doubt`` is the shrinkage weight given to the model's global mean in that average.
    """
    age_days = datediff(lit(as_of), "ingestion_date")
    amount = col("amount_aud")
    is_observed = age_days >= 0
    log_amount = when(is_observed & is_finite(amount) & (amount > 0), F.log(amount))
    buyers = (
        silver.filter(col("customer_id").isNotNull())
        .filter(col("ingestion_date") <= as_of + horizon)
        .groupBy("customer_id")
        .agg(
            count_if(is_observed).alias("purchases"),
            F.sum(when(is_observed, exp(-age_days / MEMORY_DAYS))).alias(
                "recent_purchases"
            ),
            F.min(when(is_observed, age_days)).alias("silence"),
            F.max(when(is_observed, age_days)).alias("tenure"),
            coalesce(F.sum(log_amount), lit(0.0)).alias("log_amounts"),
            count(log_amount).alias("amounts"),
            bool_or(~is_observed).alias("bought_again"),
            cents_or_zero(sum_exact(when(~is_observed, amount))).alias(
                "actual_spend_aud"
            ),
        )
        .filter(col("purchases") > 0)
    )
    purchases = col("purchases")
    recency = col("silence")
    tenure = col("tenure")
    history_days = max((as_of - since).days + 1, 1)
    effective_days = MEMORY_DAYS * -math.expm1(-history_days / MEMORY_DAYS)
    recent_rate = col("recent_purchases") * horizon.days / effective_days
    smoothed_count = col("amounts") + TRUSTED_PURCHASES
    return buyers.withColumns(
        {
            "log_recent_rate": F.log(recent_rate + 1e-9),
            "log_lifetime_rate": F.log(
                purchases * horizon.days / (tenure + HORIZON.days)
            ),
            "lapse": log1p(
                recency * (purchases - 1) / (tenure - recency + HORIZON.days / 2)
            ),
            "own_log_amount": col("log_amounts") / smoothed_count,
            "amount_doubt": TRUSTED_PURCHASES / smoothed_count,
        }
    )


def _build_training_set(silver: DataFrame, since: dt.date, as_of: dt.date) -> DataFrame:
    """Build features one label window before ``as_of``, materialised for the iterative solver."""
    label_window = min(HORIZON, dt.timedelta(max(1, ((as_of - since).days + 1) // 2)))
    return keep(
        build_buyer_features(silver, since, as_of - label_window, label_window),
        "examples",
    )


def _fallback_model(model: Model) -> Model:
    log.warning("%s has nothing to learn from", type(model).__name__)
    return model


def _linear_predictor(intercept: float, weights: Mapping[str, float]) -> Column:
    """Return the linear predictor as a column expression, so scoring needs no feature vectors."""
    return sum((col(name) * weight for name, weight in weights.items()), lit(intercept))


def _fit_model(
    model: Model, training_df: DataFrame, family: str, label: Column, weight: Column
) -> Model:
    """Return a copy of ``model`` with the intercept and weights fitted on ``training_df``."""
    features = list(model.weights)
    df = training_df.select(*features, label.alias("label"), weight.alias("weight"))
    regression = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=1e-3,
        tol=1e-2,
        maxIter=MOST_ITERATIONS,
    )
    fitted = regression.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(df)
    )
    if not (converged := fitted.summary.numIterations < MOST_ITERATIONS):
        log.warning(
            "%s has not settled after %d passes", type(model).__name__, MOST_ITERATIONS
        )
    weights = dict(zip(features, map(float, fitted.coefficients)))
    fitted_params = {"intercept": fitted.intercept, "weights": weights}
    return replace(model, trained=True, converged=converged, **fitted_params)
