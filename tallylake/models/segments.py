"""Customer segmentation: k-means on spend, recency and tenure.

K-means can converge to a poor local optimum, and each restart on the full dataset would cost dozens
of scans. Instead, one scan bins the customers into a fixed-size grid, the restarts run on its
weighted cells, and only the best centroids are refined by Lloyd's algorithm over all customers.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    rint,
    stddev_pop,
    unix_date,
)

from tallylake.models.stored import StoredModel

log = logging.getLogger(__name__)

SEGMENTS = 5
FEATURES = ("spend", "recency", "custom")
# Cells are a quarter of a standard deviation wide. Values beyond four standard deviations are
# clamped to the outermost cells, so there are at most 33**3 cells.
CELLS_PER_STDDEV = 4
MAX_CELL_INDEX = 16
RESTARTS = 8
MOST_ITERATIONS = 50
# Converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class SegmentModel(StoredModel):
    """Scaling parameters and centroids. Recency is relative to ``as_of``, in days since epoch."""

    as_of: int
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def scaled(self, summary: DataFrame) -> DataFrame:
        """Return the three standardised features for each customer with a total and both dates."""
        scaling_params = zip(FEATURES, self.means, self.deviations)
        return _build_features(summary, self.as_of).withColumns(
            {
                name: (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
                for name, mean, stddev in scaling_params
            }
        )

    def nearest(self) -> Column:
        """Return the index of the nearest centroid for a row of ``scaled``."""
        distances = array(
            *[
                sum(
                    (col(name) - coord) * (col(name) - coord)
                    for name, coord in zip(FEATURES, centroid)
                )
                for centroid in self.centres
            ]
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def assign(self, summary: DataFrame) -> DataFrame:
        """Assign a segment to each customer with a total and both dates."""
        return self.scaled(summary).select(
            "customer_id", self.nearest().alias("segment")
        )


def train_segments(
    summary: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> SegmentModel:
    """Fit the scaling parameters and centroids. Segments are numbered by ascending spend."""
    as_of = (
        _drop_incomplete_rows(summary)
        .agg(unix_date(F.max("last_purchase_date")))
        .first()[0]
    )
    if as_of is None:
        origin = [0.0] * len(FEATURES)
        return SegmentModel(0, origin, origin, [origin])
    moments = [array(*map(agg_func, FEATURES)) for agg_func in (avg, stddev_pop)]
    model = SegmentModel(
        as_of, *_build_features(summary, as_of).agg(*moments).first(), centres=[]
    )
    points = model.scaled(summary)

    cells = np.array(
        sorted(
            row[-4:]
            for row in _compute_group_means(points, *map(_grid_cell_index, FEATURES))
        )
    )
    rng = np.random.default_rng(seed)
    runs = [
        _cluster_cells(cells[:, :3], cells[:, 3], num_segments, rng)
        for _ in range(RESTARTS)
    ]
    centroids = min(runs)[1]

    for _ in range(MOST_ITERATIONS):
        model = replace(model, centres=centroids)
        means = {
            row[0]: list(row[1:4])
            for row in _compute_group_means(points, model.nearest())
        }
        centroids = [
            means.get(index, centroid) for index, centroid in enumerate(centroids)
        ]
        if np.abs(np.subtract(centroids, model.centres)).max() <= CONVERGENCE_TOLERANCE:
            break
    else:
        log.warning(
            "The segments' centres have not settled after %d passes", MOST_ITERATIONS
        )
    return replace(model, centres=sorted(centroids))


def _drop_incomplete_rows(summary: DataFrame) -> DataFrame:
    return summary.dropna(
        subset=["total_spent_aud", "first_purchase_date", "last_purchase_date"]
    )


def _build_features(summary: DataFrame, as_of: int) -> DataFrame:
    raw_features = (
        col("total_spent_aud").cast("double"),
        as_of - unix_date("last_purchase_date"),
        datediff("last_purchase_date", "first_purchase_date"),
    )
    log_features = [
        log1p(greatest(value, lit(0))).alias(name)
        for name, value in zip(FEATURES, raw_features)
    ]
    return _drop_incomplete_rows(summary).select("customer_id", *log_features)


def _grid_cell_index(measure: str) -> Column:
    max_index = lit(MAX_CELL_INDEX)
    return least(greatest(rint(col(measure) * CELLS_PER_STDDEV), -max_index), max_index)


def _compute_group_means(points: DataFrame, *group_cols: Column) -> list[tuple]:
    """Collect each group's key, feature means and row count. The number of groups is bounded."""
    return points.groupBy(*group_cols).agg(*map(avg, FEATURES), count("*")).collect()


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means++ once on the grid and return the squared error and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = cells[:0], weights
    while len(centroids) < num_segments and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [
                centroids,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(MOST_ITERATIONS):
        member_weights = (
            np.eye(len(centroids))[squared_distances(centroids).argmin(axis=1)].T
            * weights
        )
        sizes = member_weights.sum(axis=1, keepdims=True)
        new_centroids = np.where(
            sizes > 0, member_weights @ cells / np.maximum(sizes, 1), centroids
        )
        if np.allclose(new_centroids, centroids):
            break
        centroids = new_centroids
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids.tolist()
