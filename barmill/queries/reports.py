"""Standard report, lookup and preview queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import reports
from barmill.operators.marts import with_daily_metrics
from barmill.queries.settings import LOOKUP_RANGE, BENCHMARK_SYMBOL
from barmill.schemas import BAR_COLUMNS, BAR_KEY
from barmill.sources.inputs import Inputs


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day count, date range and close price statistics for each symbol."""
    return reports.summarize_symbols(Inputs(spark, data_dir).bars)


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored bar for each symbol."""
    return reports.get_latest_per_symbol(Inputs(spark, data_dir).bars)


def recent_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous close and daily return for the first 20 bars, by symbol and descending date."""
    return reports.get_recent_returns(Inputs(spark, data_dir).bars)


def recent_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both moving averages, rounded to cents, for the first 30 bars, by symbol and descending date."""
    return reports.get_recent_moving_averages(Inputs(spark, data_dir).bars)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close price statistics and volume for the first 24 symbol-months, by symbol and descending month."""
    return reports.summarize_months(Inputs(spark, data_dir).bars)


def best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest daily gains across all symbols and dates."""
    return reports.best_days(Inputs(spark, data_dir).bars)


def latest_raw_sample(
    spark: SparkSession, data_dir: str, symbol: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Return a symbol's three latest bars as a post-load spot check."""
    return reports.latest_raw_sample(Inputs(spark, data_dir).bars, symbol)


def daily_preview(
    spark: SparkSession, data_dir: str, symbol: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Return a symbol's five latest daily mart rows."""
    return reports.daily_preview(
        with_daily_metrics(Inputs(spark, data_dir).bars), symbol
    )


def monthly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twelve monthly mart rows, latest month first."""
    return reports.build_monthly_preview_from_bars(Inputs(spark, data_dir).bars)


def filter_symbol(
    spark: SparkSession, data_dir: str, symbol: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Return all stored bars for a symbol."""
    return reports.filter_by_symbol(Inputs(spark, data_dir).bars, symbol)


def symbol_date_range(
    spark: SparkSession, data_dir: str, symbol: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Return a symbol's bars within a date range, the typical lookup pattern."""
    return reports.symbol_date_range(
        Inputs(spark, data_dir).bars, symbol, *LOOKUP_RANGE
    )


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars sorted by symbol and date."""
    return Inputs(spark, data_dir).bars.selectExpr(*BAR_COLUMNS).orderBy(*BAR_KEY)
