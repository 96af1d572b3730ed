"""Data quality checks. Each result is a row of ``check_name``, ``observed``, ``expected`` and ``passed``.

Checks report failures instead of raising. Each metric is a scalar subquery; Catalyst merges
subqueries on the same table into one scan and prunes those that no selected check uses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, stack

from barmill.functions.dates import month_start
from barmill.functions.exact import bigint_sum, pct_change
from barmill.operators.marts import with_daily_metrics
from barmill.schemas import BAR_KEY

# Required columns: a bar is unusable if any of these is null.
NOT_NULL_COLUMNS = ["trade_date", "symbol", "close_price"]


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.filter(_any_null(columns))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their ``count``. Nulls compare as equal."""
    return df.groupBy(*key_columns).count().filter("count > 1")


def compute_symbol_coverage(bars: DataFrame) -> DataFrame:
    """Compute the row count and date range per symbol and company name."""
    return bars.groupBy("symbol", "company_name").agg(
        expr("count(*) as row_count"),
        expr("min(trade_date) as earliest_date"),
        expr("max(trade_date) as latest_date"),
    )


def scalar_aggregate(df: DataFrame, agg_expr: str = "count(*)") -> Column:
    """Return a global aggregate as a scalar subquery, usable as a column in any DataFrame."""
    return df.selectExpr(agg_expr).scalar()


def run_load_checks(bars: DataFrame, only: str | None = None) -> DataFrame:
    """Run the post-load checks: ``total_rows``, ``null_rows`` and ``duplicate_keys``."""
    checks = {
        "total_rows": (scalar_aggregate(bars), None),
        "null_rows": (
            scalar_aggregate(bars, f"count_if({_any_null(NOT_NULL_COLUMNS)})"),
            0,
        ),
        "duplicate_keys": (scalar_aggregate(find_duplicate_keys(bars, BAR_KEY)), 0),
    }
    return _checks_to_dataframe(bars.sparkSession, checks, only)


def run_mart_checks(
    raw: DataFrame, daily: DataFrame, monthly: DataFrame, only: str | None = None
) -> DataFrame:
    """Run the six mart checks. Only a symbol's first bar is expected to have a null return."""
    checks = {
        "row_parity": (scalar_aggregate(daily), scalar_aggregate(raw)),
        "null_dates": (scalar_aggregate(daily, "count_if(trade_date is null)"), 0),
        "null_closes": (scalar_aggregate(daily, "count_if(close_price is null)"), 0),
        "null_returns": (
            scalar_aggregate(daily, "count_if(daily_return_pct is null)"),
            scalar_aggregate(raw, "count(distinct symbol)"),
        ),
        "month_coverage": (
            scalar_aggregate(monthly, "count(distinct month_start)"),
            None,
        ),
        "duplicate_keys": (scalar_aggregate(find_duplicate_keys(daily, BAR_KEY)), 0),
    }
    return _checks_to_dataframe(raw.sparkSession, checks, only)


def with_overall_check(checks: DataFrame) -> DataFrame:
    """Append an ``overall`` check whose observed value is the number of failed checks."""
    overall_expr = "struct('overall' as check_name, failed as observed, 0L as expected, failed = 0 as passed)"
    summary = checks.selectExpr(
        "collect_list(struct(*)) as checks", "count_if(not passed) as failed"
    )
    return summary.selectExpr(f"inline(concat(checks, array({overall_expr})))")


def find_daily_blockers(bars: DataFrame) -> DataFrame:
    """Find bars where a failed calculation would write a null to the daily mart."""
    conditions = {
        "daily_zero_base": "prev_close = 0",
        "daily_overflow": "prev_close != 0 and daily_return_pct is null",
        "volatility_overflow": "volatility_7d is null",
    }
    return _build_blocker_rows(
        with_daily_metrics(bars), "daily", "trade_date", conditions
    )


def find_monthly_blockers(bars: DataFrame) -> DataFrame:
    """Find symbol-months with a failed calculation or more than one company name."""
    by_company = bars.groupBy("symbol", month_start(), "company_name").agg(
        expr(
            "struct(min(trade_date), min_by(close_price, trade_date) as close) as first_bar"
        ),
        expr(
            "struct(max(trade_date), max_by(close_price, trade_date) as close) as last_bar"
        ),
        bigint_sum("volume").alias("total_volume"),
    )
    monthly = by_company.groupBy("symbol", "month_start").agg(
        expr("min(first_bar).close as first_close"),
        expr("max(last_bar).close as last_close"),
        expr("count(*) as names"),
        expr("count(total_volume) as sound_totals"),
    )
    conditions = {
        "monthly_zero_base": "first_close = 0",
        "monthly_overflow": "first_close != 0 and monthly_return_pct is null",
        "volume_overflow": "sound_totals < names",
        "monthly_duplicate": "names > 1",
    }
    returns = monthly.withColumn(
        "monthly_return_pct", pct_change("last_close", "first_close")
    )
    return _build_blocker_rows(returns, "monthly", "month_start", conditions)


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, in input order."""
    array_exprs = ", ".join(
        f"if({condition}, array('{name}'), array())"
        for name, condition in conditions.items()
    )
    return expr(f"concat({array_exprs})")


def _build_blocker_rows(
    df: DataFrame, mart: str, date_column: str, conditions: Mapping[str, str]
) -> DataFrame:
    blockers = df.withColumn("reason", explode(matching_condition_names(conditions)))
    return blockers.selectExpr(
        "symbol", f"{date_column} as blocked_on", "reason", f"'{mart}' as mart"
    )


def _any_null(columns: Sequence[str]) -> str:
    return " or ".join(f"{name} is null" for name in columns)


def _checks_to_dataframe(
    spark: SparkSession,
    checks: Mapping[str, tuple[Column, Column | int | None]],
    only: str | None,
) -> DataFrame:
    """Build one row per (observed, expected) pair. A check with no expected value always passes."""
    selected_checks = {only: checks[only]} if only else checks
    stack_args = [
        column
        for name, (observed, expected) in selected_checks.items()
        for column in (lit(name), observed, lit(expected).cast("bigint"))
    ]
    stacked = spark.range(1, numPartitions=1).select(
        stack(lit(len(selected_checks)), *stack_args)
    )
    results = stacked.toDF("check_name", "observed", "expected")
    return results.withColumn("passed", expr("expected is null or observed = expected"))
