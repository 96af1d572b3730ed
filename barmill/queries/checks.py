"""Post-load and post-refresh data quality checks, as combined reports and individual queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from barmill.functions.dates import month_start
from barmill.operators import quality
from barmill.operators.feed import to_bar_columns
from barmill.plans.reporting import log_checks, log_examples
from barmill.plans.transform import refresh_daily, refresh_monthly
from barmill.queries.settings import (
    RUN_TIME,
    BENCHMARK_SYMBOL,
    create_scratch_warehouse,
)
from barmill.sources.inputs import Inputs
from barmill.sources.scratch import checkpoint_reliably, new_scratch_path
from barmill.sources.table import overwrite_table


def raw_quality_report(
    spark: SparkSession, data_dir: str, coverage_path: str | None = None
) -> DataFrame:
    """Run the load checks on both the raw table and the unconstrained vendor feed.

    Also writes each symbol's row count and date range to a table at ``coverage_path``.
    """
    tables = Inputs(spark, data_dir)
    coverage = overwrite_table(
        quality.compute_symbol_coverage(tables.bars),
        coverage_path or new_scratch_path(spark, "coverage"),
    )
    log_examples("coverage", coverage)
    raw_checks = quality.run_load_checks(tables.bars).selectExpr(
        "'stock_prices_raw' as table_name", "*"
    )
    vendor_checks = quality.run_load_checks(to_bar_columns(tables.quotes)).selectExpr(
        "'vendor_quotes' as table_name", "*"
    )
    report = checkpoint_reliably(raw_checks.unionByName(vendor_checks))
    for check in report.collect():
        log_checks(check.table_name, [check])
    return report


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six mart checks and add an overall pass/fail result."""
    return quality.with_overall_check(_refresh_and_check_marts(spark, data_dir))


def check_raw_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw table has no null dates, symbols or closes."""
    return quality.run_load_checks(Inputs(spark, data_dir).bars, only="null_rows")


def check_raw_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw table has no duplicate (symbol, date) keys."""
    return quality.run_load_checks(Inputs(spark, data_dir).bars, only="duplicate_keys")


def check_row_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the daily mart and the raw table have the same row count."""
    return _refresh_and_check_marts(spark, data_dir, "row_parity")


def check_null_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the daily mart has no null dates."""
    return _refresh_and_check_marts(spark, data_dir, "null_dates")


def check_null_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the daily mart has no null closes."""
    return _refresh_and_check_marts(spark, data_dir, "null_closes")


def check_null_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the daily mart has one null return per symbol."""
    return _refresh_and_check_marts(spark, data_dir, "null_returns")


def check_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of months in the monthly mart. This check is informational and always passes."""
    return _refresh_and_check_marts(spark, data_dir, "month_coverage")


def check_mart_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the daily mart has no duplicate (symbol, date) keys."""
    return _refresh_and_check_marts(spark, data_dir, "duplicate_keys")


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range per symbol and company name."""
    return quality.compute_symbol_coverage(Inputs(spark, data_dir).bars).orderBy(
        "symbol", "company_name"
    )


def row_counts(
    spark: SparkSession, data_dir: str, symbol: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Count the raw table's rows, in total and for the given symbol."""
    symbol_row_count = count_if(col("symbol") == symbol).alias("symbol_rows")
    return Inputs(spark, data_dir).bars.agg(
        count("*").alias("total_rows"), symbol_row_count
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of symbols and months in the raw table."""
    symbol_months = (
        Inputs(spark, data_dir).bars.select("symbol", month_start()).distinct()
    )
    return symbol_months.selectExpr(
        "count(distinct symbol) as symbols", "count(distinct month_start) as months"
    )


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor quotes with a null timestamp, ticker or close."""
    return quality.find_rows_with_nulls(
        Inputs(spark, data_dir).quotes, ["bar_time", "ticker", "close_px"]
    )


def _refresh_and_check_marts(
    spark: SparkSession, data_dir: str, only: str | None = None
) -> DataFrame:
    """Refresh the marts required by the selected checks, then run those checks on the written data."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh_daily(warehouse.raw, warehouse.marts, RUN_TIME)
    if only in (None, "month_coverage"):
        refresh_monthly(warehouse.marts, RUN_TIME)
    return quality.run_mart_checks(
        warehouse.raw.read(),
        warehouse.marts.daily.read(),
        warehouse.marts.monthly.read(),
        only,
    )
