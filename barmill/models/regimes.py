"""Calm and turbulent regime detection with a two-state hidden Markov model of returns.

All symbols share one model, with returns normalised by each symbol's typical absolute return.
It is fitted by Baum-Welch: in each iteration, tasks run the forward-backward algorithm on
batches of symbols, and Spark sums eight sufficient statistics and the log likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from barmill.operators.series import (
    RETURN_CAP,
    slice_batches,
    build_return_vectors,
    with_log_return,
)
from barmill.sources.scratch import checkpoint_reliably

# Clip scaled returns so that the turbulent state does not overfit to one-day outliers.
_CLIP = 6.0
_SYMBOLS_PER_BATCH = 256


@dataclass(frozen=True)
class RegimeModel:
    """Variance of scaled returns and daily exit probability for each state, ordered (calm, turbulent)."""

    variance: tuple[float, float] = (0.8, 4.0)
    leave: tuple[float, float] = (0.02, 0.06)


@dataclass(frozen=True)
class Regimes:
    """Per-bar state probabilities and the fitted model that produced them."""

    days: DataFrame
    model: RegimeModel


def fit_regimes(bars: DataFrame, tolerance: float = 1e-4) -> Regimes:
    """Fit the model until the log likelihood per return improves by less than ``tolerance``, then score each bar.

    ``p_calm`` and ``p_turbulent`` are smoothed over a symbol's full history. ``p_turbulent_live`` is filtered,
    using only returns up to that day, although the model and scale are still fitted on the full history.
    A bar without a return is a missing observation, so its probabilities are inferred from the other days.
    """
    abs_return = expr(f"least(abs(coalesce(log_return, 0)), {RETURN_CAP}D)")
    abs_returns = with_log_return(bars).withColumn("log_return", abs_return)
    # Sort by length to minimise padding, since each history is padded to the longest in its batch.
    vectors = checkpoint_reliably(
        build_return_vectors(abs_returns, 1).sortWithinPartitions(size("returns"))
    )
    prev_log_likelihood, (model, log_likelihood) = -np.inf, _baum_welch_step(
        vectors, RegimeModel()
    )
    while log_likelihood - prev_log_likelihood >= tolerance:
        prev_log_likelihood, (model, log_likelihood) = log_likelihood, _baum_welch_step(
            vectors, model
        )
    return Regimes(_compute_state_probabilities(vectors, model), model)


def _baum_welch_step(
    vectors: DataFrame, model: RegimeModel
) -> tuple[RegimeModel, float]:
    """Run one Baum-Welch step and return the updated model and the input model's log likelihood per return."""
    names = [f"count_{i}" for i in range(9)]

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SYMBOLS_PER_BATCH):
            yield pa.record_batch(
                list(_Smoother(batch["returns"], model).expected_counts()[:, None]),
                names,
            )

    partials = vectors.select("returns").mapInArrow(
        run_e_step, ", ".join(f"{name} double" for name in names)
    )
    stats = np.array([total or 0.0 for total in partials.groupBy().sum().first()])
    observations, sum_squares, transitions, exits = stats[:8].reshape(4, 2)
    # Add one pseudo-observation from the previous model to keep every estimate defined.
    variance = (sum_squares + model.variance) / (observations + 1)
    p_exit = (exits + model.leave) / (transitions + 1)
    state_order = np.argsort(variance)
    updated_model = RegimeModel(
        tuple(variance[state_order].tolist()), tuple(p_exit[state_order].tolist())
    )
    return updated_model, stats[8] / max(observations.sum(), 1)


def _compute_state_probabilities(vectors: DataFrame, model: RegimeModel) -> DataFrame:
    def infer_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SYMBOLS_PER_BATCH):
            smoother = _Smoother(batch["returns"], model)
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(smoother.symbol_of_return),
                    "trade_date": batch["days"].flatten().cast(pa.date32()),
                    "p_turbulent": smoother.per_return(smoother.smoothed),
                    "p_turbulent_live": smoother.per_return(smoother.filtered),
                }
            )

    probabilities = vectors.mapInArrow(
        infer_states,
        "symbol string, trade_date date, p_turbulent double, p_turbulent_live double",
    )
    return probabilities.selectExpr(
        "symbol",
        "trade_date",
        "if(p_turbulent > 0.5, 'turbulent', 'calm') as regime",
        "1 - p_turbulent as p_calm",
        "p_turbulent",
        "p_turbulent_live",
    )


class _Smoother:
    """Forward-backward smoother for a batch of histories, using matrices of shape (step, symbol).

    With two states, each distribution is stored as one number: the probability of the turbulent state.
    """

    def __init__(self, histories: pa.ListArray, model: RegimeModel) -> None:
        lengths = histories.value_lengths().to_numpy()
        self.symbol_of_return = np.repeat(np.arange(len(lengths)), lengths)
        self._exists = np.arange(lengths.max())[:, None] < lengths
        abs_returns = np.zeros(self._exists.shape)
        abs_returns.T[self._exists.T] = np.abs(histories.flatten().to_numpy())
        # An unchanged close usually means a stale feed, so treat it as a missing observation.
        self._moved = abs_returns > 0
        self._leave = model.leave
        # Initialise each symbol's scale to its mean absolute return. This is too high for symbols
        # that were often turbulent, so re-estimate it once using the inferred states.
        expected_abs = np.ones(abs_returns.shape)
        for _ in range(2):
            scale = (abs_returns / expected_abs).sum(axis=0) / np.maximum(
                self._moved.sum(axis=0), 1
            )
            self._squares = (
                np.minimum(abs_returns / np.where(scale > 0, scale, 1), _CLIP) ** 2
            )
            self._forward(*map(self._density, model.variance))
            self._backward()
            calm_mean_abs, turbulent_mean_abs = np.sqrt(
                np.multiply(model.variance, 2 / np.pi)
            )
            expected_abs = calm_mean_abs + self.smoothed * (
                turbulent_mean_abs - calm_mean_abs
            )
        self._scale = scale

    def per_return(self, matrix: np.ndarray) -> np.ndarray:
        return np.clip(matrix.T[self._exists.T], 0, 1)

    def expected_counts(self) -> np.ndarray:
        """Return expected observations, sums of squares, transitions and exits per state, then the log likelihood."""
        posteriors = np.stack([1 - self.smoothed, self.smoothed])
        has_next = self._exists[1:]
        calm_exits = (
            (1 - self.filtered[:-1])
            * self._leave[0]
            * self.smoothed[1:]
            / self._predicted[1:]
        )
        turbulent_exits = (
            self.filtered[:-1]
            * self._leave[1]
            * (1 - self.smoothed[1:])
            / (1 - self._predicted[1:])
        )
        return np.hstack(
            [
                (posteriors * self._moved).sum(axis=(1, 2)),
                (posteriors * self._squares).sum(axis=(1, 2)),
                (posteriors[:, :-1] * has_next).sum(axis=(1, 2)),
                [calm_exits[has_next].sum(), turbulent_exits[has_next].sum()],
                np.log(
                    self._evidence[self._moved]
                    / (self._scale * self._moved)[self._moved]
                ).sum(),
            ]
        )

    def _density(self, variance: float) -> np.ndarray:
        return np.where(
            self._moved, np.exp(-self._squares / (2 * variance)) / np.sqrt(variance), 1
        )

    def _forward(self, calm_density: np.ndarray, turbulent_density: np.ndarray) -> None:
        p_exit_calm, p_exit_turbulent = self._leave
        self._predicted, self._evidence, self.filtered = np.empty(
            (3, *self._exists.shape)
        )
        prior = p_exit_calm / (p_exit_calm + p_exit_turbulent)
        for step, (calm_likelihood, turbulent_likelihood) in enumerate(
            zip(calm_density, turbulent_density)
        ):
            self._predicted[step] = prior
            self._evidence[step] = (
                prior * turbulent_likelihood + (1 - prior) * calm_likelihood
            )
            self.filtered[step] = prior * turbulent_likelihood / self._evidence[step]
            prior = p_exit_calm + self.filtered[step] * (
                1 - p_exit_calm - p_exit_turbulent
            )

    def _backward(self) -> None:
        p_exit_turbulent = self._leave[1]
        # Probability of the turbulent state at each step, given the state at the next step.
        given_turbulent = (
            self.filtered[:-1] * (1 - p_exit_turbulent) / self._predicted[1:]
        )
        given_calm = self.filtered[:-1] * p_exit_turbulent / (1 - self._predicted[1:])
        self.smoothed = self.filtered.copy()
        for step in reversed(range(len(given_calm))):
            self.smoothed[step] = given_calm[step] + self.smoothed[step + 1] * (
                given_turbulent[step] - given_calm[step]
            )
