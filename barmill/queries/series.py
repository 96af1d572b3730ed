"""Per-symbol time series queries for signals, trends and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import risk, signals, trends
from barmill.sources.inputs import Inputs


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large close-to-close jumps and classify them as splits, one-day glitches or moves to review."""
    inputs = Inputs(spark, data_dir)
    return signals.price_jumps(inputs.bars, inputs.splits)


def price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect long streaks of rising, falling or unchanged closes. Unchanged closes indicate a stale feed."""
    return signals.price_streaks(Inputs(spark, data_dir).bars)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a symbol traded more than three times its recent median volume."""
    return signals.volume_spikes(Inputs(spark, data_dir).bars)


def ma_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bullish and bearish crossovers of the 7-bar and 30-bar moving averages."""
    return signals.detect_crossovers(Inputs(spark, data_dir).bars)


def crossover_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether crossovers predicted the subsequent price move, per market, year and horizon."""
    return signals.evaluate_crossovers(Inputs(spark, data_dir).bars)


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 52-week high and low for each bar and flag new highs and lows."""
    return trends.year_range(Inputs(spark, data_dir).bars)


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 3- and 12-month and year-to-date returns as of each month's last bar."""
    return trends.trailing_returns(Inputs(spark, data_dir).bars)


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7- and 30-bar exponential moving averages of the close over each symbol's full history."""
    return trends.exponential_averages(Inputs(spark, data_dir).bars)


def bull_bear_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series into bull and bear phases using the 20 percent rule."""
    return trends.bull_bear_phases(Inputs(spark, data_dir).bars)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return risk.max_drawdown(Inputs(spark, data_dir).bars)


def yearly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility, value at risk and expected shortfall per symbol and year."""
    return risk.yearly_risk(Inputs(spark, data_dir).bars)


def robust_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility, excluding outliers from glitches and splits."""
    return risk.robust_volatility(Inputs(spark, data_dir).bars)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return percentiles per market and month, and over the full history."""
    return risk.estimate_return_quantiles(Inputs(spark, data_dir).bars)
