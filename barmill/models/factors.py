"""A statistical factor model of daily returns across all symbols.

The factors are the leading right singular vectors of the symbol-by-day matrix ``A``, computed by
block Krylov iteration (Musco and Musco, 2015). ``A`` stays distributed. Each iteration broadcasts
a tall-and-skinny block with one row per day and collects ``A'A`` times that block, so the data
broadcast and collected scales with the number of days rather than the number of symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.operators.series import (
    compute_capped_returns,
    to_dense_returns,
    slice_batches,
    build_return_vectors,
)
from barmill.sources.scratch import checkpoint_reliably

_OVERSAMPLING = 27
_SEED = 2015


@dataclass(frozen=True)
class ReturnFactors:
    """Each symbol's ``loadings`` and sums of squares, and the ``factors`` of each ``trade_date``."""

    symbols: DataFrame
    days: DataFrame


def fit_return_factors(
    bars: DataFrame,
    num_factors: int = 5,
    min_returns: int = 60,
    tolerance: float = 0.002,
) -> ReturnFactors:
    """Fit orthonormal factors, strongest first, until the relative gain in explained variance is within ``tolerance``."""
    vectors = checkpoint_reliably(
        build_return_vectors(compute_capped_returns(bars), min_returns)
    )
    days = np.sort(
        vectors.selectExpr("explode(days) as day")
        .distinct()
        .toArrow()["day"]
        .to_numpy()
    )
    factors = np.zeros((len(days), num_factors))
    if len(days):
        factors = _top_eigenvectors(vectors, days, num_factors, tolerance)
    daily_factors = pa.table(
        {
            "trade_date": pa.array(days, pa.int32()).cast(pa.date32()),
            "factors": _to_list_array(factors),
        }
    )
    return ReturnFactors(
        _compute_loadings(vectors, days, factors),
        bars.sparkSession.createDataFrame(daily_factors),
    )


def _top_eigenvectors(
    vectors: DataFrame, days: np.ndarray, num_factors: int, tolerance: float
) -> np.ndarray:
    block = np.random.default_rng(_SEED).standard_normal(
        (len(days), num_factors + _OVERSAMPLING)
    )
    basis = gram_products = np.empty((len(days), 0))
    explained = 0.0
    while True:
        new_basis = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = _multiply_gram(vectors, days, new_basis)
        basis = np.hstack([basis, new_basis])
        gram_products = np.hstack([gram_products, block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_products)
        prev_explained = explained
        explained = eigenvalues[-num_factors:].sum()
        if explained - prev_explained <= tolerance * explained or basis.shape[1] == len(
            days
        ):
            factors = basis @ eigenvectors[:, ::-1][:, :num_factors]
            # Eigenvector signs are arbitrary, so make each factor's largest-magnitude entry positive.
            return factors * np.sign(
                factors[np.abs(factors).argmax(axis=0), range(num_factors)]
            )


def _multiply_gram(
    vectors: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute ``A'A @ block``. Each task sums over its own symbols, and the partial sums are aggregated by day."""
    broadcast_block = vectors.sparkSession.sparkContext.broadcast((days, block))
    column_names = [f"vector_{i}" for i in range(block.shape[1])]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_days, rhs = broadcast_block.value
        partial_sum = np.zeros(rhs.shape)
        for batch in slice_batches(batches):
            batch_days, returns = to_dense_returns(batch)
            day_idx = np.searchsorted(all_days, batch_days)
            partial_sum[day_idx] += returns.T @ (returns @ rhs[day_idx])
        yield pa.record_batch([all_days, *partial_sum.T], ["day", *column_names])

    partials = vectors.mapInArrow(
        multiply, ", ".join(["day int", *(f"{name} double" for name in column_names)])
    )
    product = partials.groupBy("day").sum(*column_names).toArrow().sort_by("day")
    broadcast_block.destroy()
    return np.column_stack([column.to_numpy() for column in product.columns[1:]])


def _compute_loadings(
    vectors: DataFrame, days: np.ndarray, factors: np.ndarray
) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            batch_days, returns = to_dense_returns(batch)
            loadings = returns @ factors[np.searchsorted(days, batch_days)]
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "total_squares": (returns**2).sum(axis=1),
                    "explained_squares": (loadings**2).sum(axis=1),
                    "loadings": _to_list_array(loadings),
                }
            )

    schema = "symbol string, total_squares double, explained_squares double, loadings array<double>"
    return vectors.mapInArrow(project, schema)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )
