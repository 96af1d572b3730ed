"""K-means clustering of symbols into risk classes by volatility and trading volume.

A single k-means run often converges to a poor local optimum, and each distributed restart
costs dozens of passes. With only two features, Spark can instead aggregate all symbols into
a grid of bounded size. The restarts run on that grid on the driver, and the best result is
refined with Lloyd iterations over the full dataset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, rint

from barmill.operators.series import RETURN_CAP, with_log_return
from barmill.sources.scratch import checkpoint_reliably

_FEATURES = {"x": "log_move", "y": "log_volume"}
_GRID_STEPS = 64
_RESTARTS = 24
_SEED = 1957


@dataclass(frozen=True)
class RiskClasses:
    """Each symbol's features and ``cluster_no``, and each cluster's centre and size."""

    symbols: DataFrame
    clusters: DataFrame


def fit_risk_classes(
    bars: DataFrame, num_clusters: int = 5, min_returns: int = 60
) -> RiskClasses:
    """Group symbols into ``num_clusters`` non-empty clusters, or one per distinct point if there are fewer."""
    abs_return = f"if(abs(log_return) > {RETURN_CAP}D, {RETURN_CAP}D, abs(log_return))"
    features = checkpoint_reliably(
        with_log_return(bars)
        .groupBy("symbol")
        .agg(
            expr("count(log_return) as returns"),
            expr(f"ln(0.001D + avg({abs_return})) as log_move"),
            expr("ln(1 + avg(greatest(volume, 0))) as log_volume"),
        )
        .filter(f"returns >= {min_returns}")
    )
    points = _standardise(features)
    centres = _refine_centres(
        points,
        _fit_kmeans_with_restarts(
            *_aggregate_to_grid(points, num_clusters), num_clusters
        ),
    )
    symbols = points.select(
        "symbol", *_FEATURES.values(), _nearest_centre(centres).alias("cluster_no")
    )
    clusters = symbols.groupBy("cluster_no").agg(
        *(avg(name).alias(name) for name in _FEATURES.values()),
        expr("count(*) as symbols"),
    )
    return RiskClasses(symbols, clusters)


def _standardise(features: DataFrame) -> DataFrame:
    """Add the features' z-scores as ``x`` and ``y``; a constant feature becomes 0."""
    stats = features.selectExpr(
        *(f"struct(avg({f}), stddev_pop({f}))" for f in _FEATURES.values())
    ).first()
    return features.withColumns(
        {
            axis: (col(name) - mean) / stddev if stddev else lit(0.0)
            for (axis, name), (mean, stddev) in zip(_FEATURES.items(), stats)
        }
    )


def _aggregate_to_grid(
    points: DataFrame, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and point count of each non-empty cell, refining the grid while there are too few."""
    extent = points.selectExpr("greatest(max(x) - min(x), max(y) - min(y))").first()[0]
    cell_width = (extent or 1.0) / _GRID_STEPS
    while True:
        cells = (
            points.groupBy(rint(col("x") / cell_width), rint(col("y") / cell_width))
            .agg(
                avg("x"),
                avg("y"),
                count("*"),
                expr("min(x) < max(x) or min(y) < max(y) as mixed"),
            )
            .collect()
        )
        if len(cells) >= 4 * num_clusters or not any(cell.mixed for cell in cells):
            summary = np.array([cell[2:5] for cell in sorted(cells)]).reshape(-1, 3)
            return summary[:, :2], summary[:, 2]
        cell_width /= 16


def _fit_kmeans_with_restarts(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    if len(cells) <= num_clusters:
        return cells
    rng = np.random.default_rng(_SEED)
    runs = (
        _run_lloyd(
            cells, weights, _init_kmeans_plus_plus(cells, weights, num_clusters, rng)
        )
        for _ in range(_RESTARTS)
    )
    return min(
        runs,
        key=lambda centres: weights @ _squared_distances(cells, centres).min(axis=1),
    )


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with weighted k-means++."""
    centre_indices, sampling_weights = [], weights
    for _ in range(num_clusters):
        centre_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            cells, cells[centre_indices]
        ).min(axis=1)
    return cells[centre_indices]


def _run_lloyd(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    def update_centres(centres: np.ndarray) -> np.ndarray:
        membership = (
            np.eye(len(centres))[_squared_distances(cells, centres).argmin(axis=1)].T
            * weights
        )
        membership = membership[membership.any(axis=1)]
        return membership @ cells / membership.sum(axis=1, keepdims=True)

    return _iterate_until_converged(update_centres, centres, shift=1e-3)


def _refine_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    def update_centres(centres: np.ndarray) -> np.ndarray:
        means = points.groupBy(_nearest_centre(centres)).avg("x", "y").collect()
        return np.array([mean[1:] for mean in sorted(means)])

    return (
        _iterate_until_converged(update_centres, centres, shift=0.02)
        if len(centres)
        else centres
    )


def _iterate_until_converged(
    step: Callable[[np.ndarray], np.ndarray], centres: np.ndarray, shift: float
) -> np.ndarray:
    """Repeat ``step`` until all centres move less than ``shift``, and return the last centres with no empty cluster.

    The loop terminates because each move reduces the sum of squared distances by at least its squared length.
    """
    last_valid = centres
    while len(new_centres := step(centres)) == len(centres):
        last_valid, centres = centres, new_centres
        if np.abs(centres - last_valid).max() < shift:
            break
    return last_valid


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (cells[:, :1] - centres[:, 0]) ** 2 + (cells[:, 1:] - centres[:, 1]) ** 2


def _nearest_centre(centres: np.ndarray) -> Column:
    distances = (
        ", ".join(
            f"pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2)" for x, y in centres.tolist()
        )
        or "0D"
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )
