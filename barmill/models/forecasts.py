"""Volatility and volume forecasts from each symbol's own history, with coefficients pooled across symbols.

Both models regress on short-, medium- and long-term moving averages (after the HAR model of Corsi,
2009). They are trained on bars before a cutoff date and evaluated on bars from that date onwards.
All features are backward-looking, so there is no look-ahead bias.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lag, lead, lit, ln

from barmill.models.moments import fit_linear, weighted_sum
from barmill.operators.series import (
    compute_capped_returns,
    symbol_window,
    expanding_window,
    trailing_sum,
)
from barmill.sources.scratch import checkpoint_reliably

_MOVE_PRIOR = {"baseline": 0.2, "month_mean": 0.4, "life_mean": 0.4, "1": 0.0}

# Volumes differ by orders of magnitude, so the features are deviations from the monthly mean.
_VOLUME_PRIOR = {
    "baseline - month_mean": 0.2,
    "two_day_mean - month_mean": 0.0,
    "week_mean - month_mean": 0.4,
    "life_mean - month_mean": 0.0,
    **{f"int(weekday(trade_date) = {day})": 0.0 for day in range(5)},
}


@dataclass(frozen=True)
class Forecast:
    """Rows of ``baseline``, ``actual`` and ``forecast``, the fitted weights, and the model and baseline MSE."""

    rows: DataFrame
    weights: dict[str, float]
    model_error: float | None
    baseline_error: float | None


def forecast_moves(bars: DataFrame, start: date) -> Forecast:
    """Forecast the mean absolute value of the next seven returns; the baseline is that of the last seven."""
    train_df = _move_features(bars.filter(col("trade_date") < start)).filter(
        "actual is not null"
    )
    weights = fit_linear(train_df, "actual", _MOVE_PRIOR)
    return _evaluate_forecast(
        _move_features(bars), start, weights, greatest(weighted_sum(weights), lit(0.0))
    )


def forecast_volume(bars: DataFrame, start: date) -> Forecast:
    """Forecast the log volume of each bar with positive volume; the baseline is that of the previous such bar."""
    train_df = _volume_features(bars.filter(col("trade_date") < start))
    weights = fit_linear(train_df, "actual - month_mean", _VOLUME_PRIOR)
    return _evaluate_forecast(
        _volume_features(bars),
        start,
        weights,
        col("month_mean") + weighted_sum(weights),
    )


def _move_features(bars: DataFrame) -> DataFrame:
    abs_returns = compute_capped_returns(bars).withColumn("size", F.abs("log_return"))
    features = _with_trailing_means(
        abs_returns, "size", {"baseline": 7, "month_mean": 30}
    )
    return features.withColumn("actual", lead("baseline", 7).over(symbol_window()))


def _volume_features(bars: DataFrame) -> DataFrame:
    log_volumes = bars.filter("volume > 0").withColumn("actual", ln("volume"))
    log_volumes = log_volumes.withColumn(
        "baseline", lag("actual").over(symbol_window())
    )
    return _with_trailing_means(
        log_volumes,
        "actual",
        {"two_day_mean": 2, "week_mean": 5, "month_mean": 30},
        skip=1,
    )


def _with_trailing_means(
    df: DataFrame, value_col: str, window_sizes: dict[str, int], skip: int = 0
) -> DataFrame:
    """Add a column's trailing means and expanding mean (``life_mean``), dropping rows with incomplete windows."""
    trailing_cols = {
        name: trailing_sum(value_col, size, skip) / size
        for name, size in window_sizes.items()
    }
    expanding_cols = {
        "seen": count(value_col).over(expanding_window(skip)),
        "life_mean": avg(value_col).over(expanding_window(skip)),
    }
    return df.withColumns({**trailing_cols, **expanding_cols}).filter(
        f"seen >= {max(window_sizes.values())}"
    )


def _evaluate_forecast(
    features: DataFrame, start: date, weights: dict[str, float], forecast: Column
) -> Forecast:
    test_df = features.filter(col("trade_date") >= start)
    predictions = checkpoint_reliably(
        test_df.select(
            "symbol", "trade_date", "baseline", "actual", forecast.alias("forecast")
        )
    )
    errors = predictions.selectExpr(
        "avg(pow(forecast - actual, 2))", "avg(pow(baseline - actual, 2))"
    ).first()
    return Forecast(predictions, weights, *errors)
