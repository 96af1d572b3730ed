"""Standard analyst reports and post-run spot checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, desc_nulls_last, expr
from pyspark.sql.types import DecimalType

from barmill.functions.dates import month_start
from barmill.functions.exact import bigint_sum, round_decimal, rounded_mean
from barmill.functions.labels import (
    date_label,
    format_month,
    format_price,
    format_volume,
)
from barmill.operators.keys import last_per_key
from barmill.operators.marts import compute_monthly_metrics, with_daily_metrics
from barmill.schemas import BAR_COLUMNS, DAILY_METRICS, PRICE_COLUMNS

CENTS = DecimalType(15, 2)


def summarize_symbols(bars: DataFrame) -> DataFrame:
    """Compute the day count, date range and close price statistics per symbol and company name."""
    summary = bars.groupBy("symbol", "company_name").agg(
        expr("count(*) as total_days"),
        expr("min(trade_date) as earliest_date"),
        expr("max(trade_date) as latest_date"),
        *_close_statistics("avg_close", "min_close", "max_close"),
    )
    return summary.orderBy("symbol", "company_name")


def get_latest_per_symbol(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each symbol."""
    # Including company_name in the grouping keys lets the full scan use a hash aggregation instead of a sort.
    by_company = bars.groupBy("symbol", "company_name").agg(
        expr("max(trade_date) as last_date"),
        expr("max_by(close_price, trade_date) as close_price"),
        expr("max_by(volume, trade_date) as volume"),
    )
    latest = last_per_key(by_company, ["symbol"], ["last_date"]).orderBy("symbol")
    return latest.selectExpr(
        "symbol", "company_name", "last_date as trade_date", "close_price", "volume"
    )


def get_recent_returns(bars: DataFrame, limit: int = 20) -> DataFrame:
    """Return the previous close and daily return for the first ``limit`` bars by symbol, then date descending."""
    metrics = with_daily_metrics(
        _filter_to_first_keys(bars, ["symbol"], limit), return_type=DecimalType(24, 4)
    )
    top_rows = metrics.orderBy("symbol", desc("trade_date")).limit(limit)
    return top_rows.select(
        "trade_date", "symbol", "close_price", "prev_close", "daily_return_pct"
    )


def get_recent_moving_averages(bars: DataFrame, limit: int = 30) -> DataFrame:
    """Return moving averages, rounded once to cents, for the first ``limit`` bars by symbol, then date descending."""
    metrics = with_daily_metrics(
        _filter_to_first_keys(bars, ["symbol"], limit), average_type=CENTS
    )
    top_rows = metrics.orderBy("symbol", desc("trade_date")).limit(limit)
    return top_rows.select("trade_date", "symbol", "close_price", "ma_7d", "ma_30d")


def summarize_months(bars: DataFrame, limit: int = 24) -> DataFrame:
    """Return the first ``limit`` monthly close price and volume summaries by symbol, then month descending."""
    monthly = (
        _filter_to_first_keys(bars, ["symbol"], limit)
        .groupBy("symbol", month_start())
        .agg(
            *_close_statistics("avg_close", "month_low", "month_high"),
            bigint_sum("volume").alias("total_volume"),
        )
    )
    return monthly.orderBy("symbol", desc("month_start")).limit(limit)


def best_days(bars: DataFrame, limit: int = 10) -> DataFrame:
    """Return the largest daily gains across all symbols, ranked by return rounded to two decimals."""
    metrics = with_daily_metrics(bars, return_type=DecimalType(22, 2))
    returns = metrics.select("symbol", "trade_date", "close_price", "daily_return_pct")
    return returns.orderBy(
        desc_nulls_last("daily_return_pct"), "symbol", "trade_date"
    ).limit(limit)


def filter_by_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Filter on an exact symbol. The predicate is pushed to the scan, even through windows partitioned by symbol."""
    return df.filter(col("symbol") == symbol)


def symbol_date_range(
    bars: DataFrame, symbol: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one symbol's bars within an inclusive date range."""
    return (
        filter_by_symbol(bars, symbol)
        .filter(col("trade_date").between(start_date, end_date))
        .selectExpr(*BAR_COLUMNS)
    )


def latest_raw_sample(bars: DataFrame, symbol: str, limit: int = 3) -> DataFrame:
    """Return the latest stored bars for one symbol."""
    sample = filter_by_symbol(bars, symbol).selectExpr(
        "trade_date", "symbol", *PRICE_COLUMNS, "volume"
    )
    return sample.orderBy(desc("trade_date")).limit(limit)


def daily_preview(daily: DataFrame, symbol: str, limit: int = 5) -> DataFrame:
    """Return the latest daily mart rows for one symbol."""
    metrics = filter_by_symbol(daily, symbol).selectExpr(
        "trade_date", "symbol", "close_price", *DAILY_METRICS
    )
    return metrics.orderBy(desc("trade_date")).limit(limit)


def monthly_preview(monthly: DataFrame, limit: int = 12) -> DataFrame:
    """Return the first ``limit`` monthly mart rows, ordered by month descending."""
    top_rows = monthly.orderBy(desc("month_start"), "symbol", "company_name").limit(
        limit
    )
    return top_rows.selectExpr(
        "month_start",
        "symbol",
        "company_name",
        "avg_close_price",
        "month_open_price",
        "month_close_price",
        "monthly_return_pct",
        "trading_days",
    )


def build_monthly_preview_from_bars(bars: DataFrame, limit: int = 12) -> DataFrame:
    """Compute :func:`monthly_preview` directly from bars, without a materialized mart."""
    with_month_age = bars.withColumn(
        "month_age", expr("-unix_date(trunc(trade_date, 'month'))")
    )
    return monthly_preview(
        compute_monthly_metrics(
            _filter_to_first_keys(with_month_age, ["month_age", "symbol"], limit)
        ),
        limit,
    )


def format_series_labels() -> list[Column]:
    """Return columns that format a bar's date, month, close and volume for reports."""
    return [
        date_label("trade_date").alias("date_label"),
        format_month("trade_date").alias("month_label"),
        format_price("close_price").alias("close_label"),
        format_volume("volume").alias("volume_label"),
    ]


def _filter_to_first_keys(
    bars: DataFrame, key_columns: Sequence[str], limit: int
) -> DataFrame:
    """Filter to the ``limit`` smallest keys, which cover the first ``limit`` rows of any report sorted by key.

    Catalyst cannot push a limit below a window or an aggregation. Doing it manually avoids
    shuffling the whole table and broadcasts at most ``limit`` keys.
    """
    first_keys = bars.select(*key_columns).distinct().orderBy(*key_columns).limit(limit)
    return bars.join(broadcast(first_keys), list(key_columns), "left_semi")


def _close_statistics(avg_alias: str, min_alias: str, max_alias: str) -> list[Column]:
    return [
        rounded_mean("(sum(close_price) * 10000)", "count(*)", CENTS).alias(avg_alias),
        round_decimal("min(close_price)", CENTS).alias(min_alias),
        round_decimal("max(close_price)", CENTS).alias(max_alias),
    ]
