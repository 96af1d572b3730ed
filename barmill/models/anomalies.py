"""Anomaly scores for every stored bar, relative to its symbol's history and its peers on the same day.

Each bar has four features, scaled by the symbol's recent history: its residual return after
regressing on peer and market returns, its overnight gap, its range and its volume. Their joint
distribution is fitted on inliers, and a bar's score is its Mahalanobis distance from that
distribution. A crash across a whole peer group therefore scores lower than an isolated glitch.

A stale feed shows too little movement rather than too much, so a fifth feature measures how unlikely
the current run of unchanged closes is, given the symbol's historical rate of unchanged closes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lit,
    row_number,
    sqrt,
)

from barmill.functions.labels import infer_market
from barmill.models.moments import compute_gram_matrix, fit_linear, weighted_sum
from barmill.operators.series import (
    RETURN_CAP,
    symbol_window,
    expanding_window,
    trailing_window,
    trailing_sum,
)
from barmill.sources.scratch import cached, checkpoint_reliably

# Penalty added to the score of a bar with invalid or inconsistent OHLCV values.
INVALID_BAR_SCORE = 25.0

_JOINT_FEATURES = ["move", "gap", "range", "volume"]
_RECENT_BARS = 30
# In log units: the prior scale of each change, and the cap on one bar's contribution to a symbol's scale estimate.
_SCALE_PARAMS = {
    "move": (0.015, RETURN_CAP),
    "range": (0.03, RETURN_CAP),
    "volume": (0.4, 2.0),
}
# Number of pseudo-observations at the prior scale added to every symbol's history.
_PRIOR_BARS = 3
# Bars with a feature beyond this are excluded from fitting, and moves are clipped to it in peer and market means.
_INLIER_THRESHOLD = 6


def score_bars(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each bar's ``anomaly_score``, its ``main_cause``, and the z-score of each feature.

    Typical bars score about 2, and rarely above 6.
    """
    features = with_market_and_peer_moves(
        _compute_symbol_z_scores(_compute_log_changes(bars)), sectors
    )
    inliers = features.filter(
        " and ".join(
            [
                "not impossible",
                *(f"abs({name}) < {_INLIER_THRESHOLD}" for name in _JOINT_FEATURES),
            ]
        )
    )
    betas = fit_linear(inliers, "move", {"peer_move": 0.5, "market_move": 0.5})
    residual_cols = {"move": col("move") - weighted_sum(betas)}
    means, stddevs, correlation = _fit_gaussian(inliers.withColumns(residual_cols))

    z_score_cols = {
        name: coalesce((col(name) - mean) / stddev, lit(0.0))
        for name, mean, stddev in zip(_JOINT_FEATURES, means.tolist(), stddevs.tolist())
    }
    whitening = np.linalg.inv(np.linalg.cholesky(correlation))
    squared_distance = (
        sum(weighted_sum(dict(zip(_JOINT_FEATURES, row))) ** 2 for row in whitening)
        + col("stillness") ** 2
    )
    feature_names = [*_JOINT_FEATURES, "stillness"]
    causes_sql = ", ".join(
        f"struct(abs({name}) as size, '{name}' as cause)" for name in feature_names
    )
    return (
        features.withColumns(residual_cols)
        .withColumns(z_score_cols)
        .select(
            "symbol",
            "trade_date",
            (
                sqrt(squared_distance)
                + expr(f"if(impossible, {INVALID_BAR_SCORE}D, 0D)")
            ).alias("anomaly_score"),
            expr(
                f"if(impossible, 'impossible', greatest({causes_sql}).cause) as main_cause"
            ),
            *(col(name).alias(f"{name}_surprise") for name in feature_names),
        )
    )


def _compute_log_changes(bars: DataFrame) -> DataFrame:
    """Compute each bar's return, gap, range and volume change in log units; null where undefined."""

    def log_ratio_sql(price: str, base: str) -> str:
        return f"if({price} > 0 and {base} > 0, ln(double({price}) / double({base})), null)"

    invalid_condition = (
        "low_price <= 0 or volume < 0 or high_price < greatest(open_price, close_price) "
        "or low_price > least(open_price, close_price)"
    )
    window_cols = {
        "bar_no": row_number().over(symbol_window()),
        "prev_close": lag("close_price").over(symbol_window()),
        "volume_level": avg("log_volume").over(trailing_window(10, skip=1)),
    }
    return (
        bars.withColumn("log_volume", expr("ln(1D + greatest(volume, 0))"))
        .withColumns(window_cols)
        .selectExpr(
            "symbol",
            "trade_date",
            "bar_no",
            f"{invalid_condition} as impossible",
            "close_price <=> prev_close as unchanged",
            f"{log_ratio_sql('close_price', 'prev_close')} as move",
            f"{log_ratio_sql('open_price', 'prev_close')} as gap",
            f"abs({log_ratio_sql('high_price', 'low_price')}) as range",
            "log_volume - volume_level as volume",
        )
    )


def _compute_symbol_z_scores(changes: DataFrame) -> DataFrame:
    """Normalise each change using only the symbol's own history."""
    history_cols = {
        "past": expr(f"least(bar_no - 1, {_RECENT_BARS})"),
        "last_change_no": expr("max(if(unchanged, null, bar_no))").over(
            expanding_window()
        ),
        "unchanged_bars": count_if("unchanged").over(expanding_window()),
    }
    for name, (prior_scale, cap) in _SCALE_PARAMS.items():
        capped_magnitude = f"least(abs(coalesce({name}, {prior_scale}D)), {cap}D)"
        history_cols[f"{name}_sizes"] = trailing_sum(
            capped_magnitude, _RECENT_BARS, skip=1
        )

    def scaled_sql(name: str, scale_feature: str) -> str:
        return f"{name} * (past + {_PRIOR_BARS}) / ({scale_feature}_sizes + {_PRIOR_BARS * _SCALE_PARAMS[scale_feature][0]}D)"

    # A short history gives an unreliable scale estimate, so shrink the scores towards zero.
    shrinkage = f"past / (past + {_PRIOR_BARS})"
    run_length = "(bar_no - last_change_no)"
    unchanged_probability = (
        f"(unchanged_bars - {run_length} + 1) / (last_change_no + 2)"
    )
    return changes.withColumns(history_cols).selectExpr(
        "symbol",
        "trade_date",
        "impossible",
        f"{shrinkage} * {scaled_sql('move', 'move')} as move",
        f"{shrinkage} * {scaled_sql('gap', 'move')} as gap",
        f"{shrinkage} * ln(({scaled_sql('range', 'range')} + 1) / 2) as range",
        f"{shrinkage} * {scaled_sql('volume', 'volume')} as volume",
        f"sqrt(2 * {run_length} * -ln({unchanged_probability})) as stillness",
    )


def with_market_and_peer_moves(z_scores: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add the same-day leave-one-out mean ``move`` of each symbol's market and peers, or 0 if it has no other symbols.

    Peers are the symbol's peer group, falling back to its sector. Peer totals are joined on
    both date and group, which avoids skew from large groups. Market totals have only two rows
    per day and are broadcast.
    """
    peer_groups = sectors.groupBy("symbol").agg(
        expr(
            "if(count(peer_group) > 0, xxhash64(min(peer_group)), xxhash64(min(sector))) as circle"
        )
    )
    enriched = (
        z_scores.join(peer_groups, "symbol", "left")
        .withColumn("circle", expr("coalesce(circle, xxhash64(string(null)))"))
        .select(
            "*",
            infer_market(),
            expr(
                f"if(abs(move) > {_INLIER_THRESHOLD}, sign(move) * {_INLIER_THRESHOLD}, move) as told"
            ),
        )
    )

    def aggregate_moves(prefix: str, group_keys: list[str]) -> DataFrame:
        return enriched.groupBy(*group_keys).agg(
            expr(f"sum(told) as {prefix}_total"), expr(f"count(told) as {prefix}_count")
        )

    def leave_one_out_mean(prefix: str) -> Column:
        mean = f"try_divide({prefix}_total - coalesce(told, 0), {prefix}_count - int(told is not null))"
        return expr(f"coalesce({mean}, 0D) as {prefix}_move")

    market_keys = ["trade_date", "market"]
    peer_keys = ["trade_date", "circle"]
    with cached(enriched):
        return checkpoint_reliably(
            enriched.join(
                broadcast(aggregate_moves("market", market_keys)), market_keys
            )
            .join(aggregate_moves("peer", peer_keys), peer_keys)
            .select(
                *z_scores.columns,
                leave_one_out_mean("peer"),
                leave_one_out_mean("market"),
            )
        )


def _fit_gaussian(inliers: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate the means, standard deviations and correlation matrix of the four joint features."""
    gram = compute_gram_matrix(inliers, ["1", *_JOINT_FEATURES])
    # One unit-variance pseudo-observation keeps the covariance invertible on any input.
    count = gram[0, 0] + 1
    means = gram[0, 1:] / count
    covariance = (gram[1:, 1:] + np.eye(len(_JOINT_FEATURES))) / count - np.outer(
        means, means
    )
    stddevs = np.sqrt(np.diag(covariance))
    return means, stddevs, covariance / np.outer(stddevs, stddevs)
