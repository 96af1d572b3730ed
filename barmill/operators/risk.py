"""Risk metrics: drawdowns, volatility and tail risk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lead, percentile_approx

from barmill.functions.dates import month_start
from barmill.functions.exact import from_units, pct_change, to_units
from barmill.functions.labels import infer_market
from barmill.operators.keys import first_per_key
from barmill.operators.marts import with_daily_metrics
from barmill.operators.series import (
    compute_log_returns,
    build_return_vectors,
    expanding_window,
)
from barmill.schemas import RETURN_PCT_TYPE

SESSIONS_PER_YEAR = 252

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown over positive closes, with its peak, trough and recovery dates."""
    positive_bars = bars.filter("close_price > 0").withColumn(
        "close", to_units("close_price")
    )
    # A drawdown period starts with a close at the running peak and recovers at the next such close.
    drawdowns = (
        positive_bars.withColumn("peak", F.max("close").over(expanding_window()))
        .withColumn(
            "peak_date",
            expr("max(if(close = peak, trade_date, null))").over(expanding_window()),
        )
        .groupBy("symbol", "peak_date", "peak")
        .agg(expr("min(struct(close, trade_date)) as trough"))
        .withColumn(
            "recovery_date",
            lead("peak_date").over(Window.partitionBy("symbol").orderBy("peak_date")),
        )
    )
    # Sort by trough / peak to 18 decimal places, then by the remainder, to compare drawdowns exactly.
    scaled_trough = "cast(trough.close as decimal(15,0)) * 1000000000000000000BD"
    with_sort_keys = drawdowns.selectExpr(
        "*",
        f"{scaled_trough} div peak as kept",
        f"double({scaled_trough} % peak) / peak as rest",
    )
    max_drawdowns = first_per_key(
        with_sort_keys, ["symbol"], ["kept", "rest", "peak_date"]
    ).withColumns(
        {
            "peak": from_units("peak"),
            "low": from_units("trough.close"),
            "trough_date": col("trough.trade_date"),
        }
    )
    date_columns = (
        expr(f"if(low < peak, {name}, null) as {name}")
        for name in ("peak_date", "trough_date", "recovery_date")
    )
    return max_drawdowns.select(
        "symbol", F.abs(pct_change("low", "peak")).alias("drawdown_pct"), *date_columns
    )


def yearly_risk(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute annualized volatility, 95% value at risk and 95% expected shortfall per symbol and year."""
    yearly = (
        compute_log_returns(bars)
        .groupBy("symbol", expr("year(trade_date) as trade_year"))
        .agg(
            expr("int(count(*)) as return_count"),
            expr(
                f"stddev_pop(log_return) * sqrt({SESSIONS_PER_YEAR}) as annual_volatility"
            ),
            expr(
                "slice(sort_array(collect_list(log_return)), 1, int(ceil(count(*) / 20))) as worst"
            ),
        )
    )
    return yearly.filter(f"return_count >= {min_returns}").selectExpr(
        "* except (worst)",
        "element_at(worst, -1) as var_95",
        "aggregate(worst, 0D, (total, move) -> total + move) / size(worst) as shortfall_95",
    )


def robust_volatility(
    bars: DataFrame, sigma_threshold: float = 3.5, min_returns: int = 30
) -> DataFrame:
    """Compute each symbol's volatility after iteratively sigma-clipping its returns until no outliers remain."""

    @arrow_udf("kept_count int, rounds int, raw_stddev double, robust_stddev double")
    def sigma_clip_udf(return_vectors: pa.Array) -> pa.Array:
        return pa.array(
            [
                _sigma_clip(returns.values.to_numpy(), sigma_threshold)
                for returns in return_vectors
            ]
        )

    vectors = build_return_vectors(compute_log_returns(bars), min_returns).withColumn(
        "clipped", sigma_clip_udf("returns")
    )
    return vectors.selectExpr("symbol", "size(returns) as return_count", "clipped.*")


def estimate_return_quantiles(bars: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate daily return percentiles per market and month, plus a per-market rollup with a null month.

    Each estimate is an observed return from its group, with a relative rank error of at most ``1 / accuracy``.
    """
    returns = with_daily_metrics(bars).select(
        infer_market(), month_start(), to_units("daily_return_pct").alias("move")
    )
    aggregated = returns.groupingSets(
        [["market", "month_start"], ["market"]], "market", "month_start"
    ).agg(
        expr("count(move) as return_count"),
        percentile_approx("move", list(_QUANTILES.values()), accuracy).alias("moves"),
    )
    percentiles = (
        from_units(f"moves[{i}]", RETURN_PCT_TYPE).alias(name)
        for i, name in enumerate(_QUANTILES)
    )
    return aggregated.filter("return_count > 0").select(
        "market", "month_start", "return_count", *percentiles
    )


def _sigma_clip(returns: np.ndarray, sigma_threshold: float) -> dict[str, float]:
    inliers, stddevs = returns, []
    while True:
        stddev = float(inliers.std()) if inliers.min() < inliers.max() else 0.0
        stddevs.append(stddev)
        inlier_mask = np.abs(inliers - inliers.mean()) <= sigma_threshold * stddev
        if stddev == 0 or inlier_mask.all():
            return {
                "kept_count": len(inliers),
                "rounds": len(stddevs) - 1,
                "raw_stddev": stddevs[0],
                "robust_stddev": stddev,
            }
        inliers = inliers[inlier_mask]
