"""Individual mart calculations over all stored bars, for debugging a single metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from barmill.functions import dates, exact
from barmill.operators.marts import with_daily_metrics, with_month_closes
from barmill.operators.numbering import number_rows
from barmill.operators.reports import CENTS, format_series_labels
from barmill.queries.settings import RUN_TIME
from barmill.schemas import BAR_KEY, PRICE_COLUMNS
from barmill.sources.inputs import Inputs


def prev_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with the close of its symbol's previous stored bar."""
    return _select_daily_metric(spark, data_dir, "prev_close")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percentage return relative to the previous close."""
    return _select_daily_metric(spark, data_dir, "daily_return_pct")


def ma_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of closes over the current bar and up to 6 preceding bars."""
    return _select_daily_metric(spark, data_dir, "ma_7d")


def ma_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of closes over the current bar and up to 29 preceding bars."""
    return _select_daily_metric(spark, data_dir, "ma_30d")


def volatility_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of closes over the current bar and up to 6 preceding bars."""
    return _select_daily_metric(spark, data_dir, "volatility_7d")


def month_first_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its symbol's first close of the month."""
    return with_month_closes(Inputs(spark, data_dir).bars).select(
        *BAR_KEY, "month_start", "month_open_price"
    )


def month_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its symbol's last close of the month."""
    return with_month_closes(Inputs(spark, data_dir).bars).select(
        *BAR_KEY, "month_start", "month_close_price"
    )


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's surrogate key in the daily mart, numbered consecutively from 1 by symbol and date."""
    return number_rows(_select_per_bar(spark, data_dir), BAR_KEY).select("id", *BAR_KEY)


def round_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each bar's prices to two decimal places, with ties rounded away from zero."""
    return _select_per_bar(
        spark,
        data_dir,
        *(exact.round_decimal(price, CENTS).alias(price) for price in PRICE_COLUMNS),
    )


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percentage change from open to close."""
    return _select_per_bar(
        spark,
        data_dir,
        exact.pct_change("close_price", "open_price").alias("intraday_pct"),
    )


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each bar's trade date to the start of its month."""
    return _select_per_bar(spark, data_dir, dates.month_start())


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's ingestion timestamp and a ``transformed_at`` timestamp set to the run time."""
    return _select_per_bar(
        spark,
        data_dir,
        "ingested_at",
        dates.timestamp_ntz_literal(RUN_TIME).alias("transformed_at"),
    )


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each bar's date, month, close and volume as report labels."""
    return _select_per_bar(spark, data_dir, *format_series_labels())


def _select_daily_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return with_daily_metrics(Inputs(spark, data_dir).bars).select(
        *BAR_KEY, "close_price", metric
    )


def _select_per_bar(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return Inputs(spark, data_dir).bars.select(*BAR_KEY, *columns)
