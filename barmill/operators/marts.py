"""Metrics for the daily and monthly marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, last, row_number
from pyspark.sql.types import DecimalType

from barmill.functions.dates import month_start, timestamp_ntz_literal
from barmill.functions.exact import (
    bigint_sum,
    estimate_stddev,
    pct_change,
    pct_change_of_units,
    rounded_stddev,
    rounded_mean,
    to_units,
)
from barmill.operators.numbering import rows_before
from barmill.operators.series import symbol_window
from barmill.schemas import (
    BAR_COLUMNS,
    DAILY_MART_SCHEMA,
    MONTH_KEY,
    MONTHLY_COLUMNS,
    MONTHLY_MART_SCHEMA,
    PRICE,
    RETURN_PCT_TYPE,
)
from barmill.sources.layout import compute_bucket_count
from barmill.sources.scratch import checkpoint_reliably

# Rolling window sizes, in bars. Volatility uses the short window.
SHORT_WINDOW_BARS = 7
LONG_WINDOW_BARS = 30


def with_daily_metrics(
    bars: DataFrame,
    return_type: DecimalType = RETURN_PCT_TYPE,
    average_type: DecimalType = PRICE,
    ties_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``bar_no``, ``prev_close``, ``daily_return_pct``, ``ma_7d``, ``ma_30d`` and ``volatility_7d``.

    Windows are measured in bars, not calendar days, and partial windows at the start of a series
    still produce a value. Volatility is the population standard deviation of the closes. All
    metrics share one shuffle, one sort and one window pass, and Catalyst prunes any that
    the caller does not select.
    """
    window_spec = f"partition by symbol order by {', '.join(['trade_date', *ties_by])}"
    delta_columns = [f"_gap_{n}" for n in range(1, SHORT_WINDOW_BARS)]
    short_count = f"least(bar_no, {SHORT_WINDOW_BARS})"
    # Subtract two running totals, which are incremental; a sliding frame would be re-summed for every row.
    running_total = f"sum(_close) over ({window_spec} rows between unbounded preceding and {{}} preceding)"
    windowed = bars.withColumn("_close", to_units("close_price")).selectExpr(
        "*",
        f"row_number() over ({window_spec}) as bar_no",
        f"lag(close_price) over ({window_spec}) as prev_close",
        f"lag(_close) over ({window_spec}) as _before",
        f"{running_total.format(0)} - coalesce({running_total.format(LONG_WINDOW_BARS)}, 0) as _long_total",
        *(
            f"coalesce(lag(_close, {n}) over ({window_spec}) - _close, 0) as {name}"
            for n, name in enumerate(delta_columns, start=1)
        ),
    )
    short_window_stats = {
        "_short_total": expr(f"{short_count} * _close + {' + '.join(delta_columns)}"),
        "_deviation": estimate_stddev(delta_columns, short_count),
    }
    metrics = {
        "daily_return_pct": pct_change_of_units("_close", "_before", return_type),
        "ma_7d": rounded_mean("_short_total", short_count, average_type),
        "ma_30d": rounded_mean(
            "_long_total", f"least(bar_no, {LONG_WINDOW_BARS})", average_type
        ),
        "volatility_7d": rounded_stddev("_deviation", delta_columns, short_count),
    }
    with_metrics = windowed.withColumns(short_window_stats).withColumns(metrics)
    return with_metrics.drop(
        "_close", "_before", "_long_total", *delta_columns, *short_window_stats
    )


def with_month_closes(bars: DataFrame) -> DataFrame:
    """Add ``month_start`` and the first and last close of each bar's symbol and month."""
    month_window = symbol_window("month_start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bars.select("*", month_start()).withColumns(
        {
            "month_open_price": first("close_price").over(month_window),
            "month_close_price": last("close_price").over(month_window),
        }
    )


def compute_monthly_metrics(bars: DataFrame) -> DataFrame:
    """Compute close statistics, return, volume and trading days per symbol, month and company name.

    The return is measured from the first to the last *close* of the symbol's whole month, so a
    mid-month company rename yields two rows with the same return. Bars are aggregated before
    the shuffle; the window across company names reads only monthly rows. Same-day bars are ordered by ``id``.
    """
    # Pack day and id into one number: a two-column sort key would turn the hash aggregation into a sort aggregation.
    sort_key = expr(f"shiftleft(bigint(day(trade_date)), 58) + (id & {2**58 - 1})")
    monthly = (
        bars.withColumns({"_close": to_units("close_price"), "_turn": sort_key})
        .groupBy("symbol", month_start(), "company_name")
        .agg(
            rounded_mean("sum(_close)", "count(*)").alias("avg_close_price"),
            expr("min(close_price) as min_close_price"),
            expr("max(close_price) as max_close_price"),
            expr(
                "struct(min(_turn), min_by(close_price, _turn) as close) as first_bar"
            ),
            expr("struct(max(_turn), max_by(close_price, _turn) as close) as last_bar"),
            bigint_sum("volume").alias("total_volume"),
            expr("int(count(*)) as trading_days"),
        )
    )
    month_window = Window.partitionBy("symbol", "month_start")
    return (
        monthly.withColumns(
            {
                "month_open_price": F.min("first_bar").over(month_window)["close"],
                "month_close_price": F.max("last_bar").over(month_window)["close"],
            }
        )
        .withColumn(
            "monthly_return_pct", pct_change("month_close_price", "month_open_price")
        )
        .selectExpr(*MONTHLY_COLUMNS)
    )


def daily_mart_rows(
    bars: DataFrame,
    run_time: datetime,
    expected_rows: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build the full daily mart, with ids ordered by symbol and date.

    ``buckets`` defaults to a count derived from ``expected_rows``. Bars already stored with
    the same bucketing are not shuffled; otherwise they are shuffled once.
    """
    row_count = bars.count() if expected_rows is None else expected_rows
    buckets = buckets or compute_bucket_count(row_count)
    bucketed = bars.select("id", *BAR_COLUMNS).repartition(buckets, "symbol")
    metrics = with_daily_metrics(bucketed, ties_by=["id"])
    return _with_id_and_timestamp(
        metrics, "bar_no", bars, row_count, buckets, run_time
    ).select(*DAILY_MART_SCHEMA.names)


def monthly_mart_rows(
    daily: DataFrame,
    run_time: datetime,
    expected_rows: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build the full monthly mart, with ids ordered by symbol, month and company name.

    Bucketing works as in :func:`daily_mart_rows`. Scans ``daily`` once.
    """
    monthly = checkpoint_reliably(compute_monthly_metrics(daily))
    row_count = monthly.count() if expected_rows is None else expected_rows
    buckets = buckets or compute_bucket_count(row_count)
    row_no = row_number().over(Window.partitionBy("symbol").orderBy(*MONTH_KEY[1:]))
    bucketed = monthly.repartition(buckets, "symbol").withColumn("row_no", row_no)
    return _with_id_and_timestamp(
        bucketed, "row_no", monthly, row_count, buckets, run_time
    ).select(*MONTHLY_MART_SCHEMA.names)


def _with_id_and_timestamp(
    bucketed: DataFrame,
    row_no_column: str,
    source: DataFrame,
    row_count: int,
    buckets: int,
    run_time: datetime,
) -> DataFrame:
    """Add ``transformed_at`` and a sequential ``id``: the row count of all preceding symbols plus ``row_no_column``."""
    offsets = rows_before(source, "symbol", row_count).repartition(buckets, "symbol")
    audit_columns = {
        "id": expr(f"rows_before + {row_no_column}"),
        "transformed_at": timestamp_ntz_literal(run_time),
    }
    return bucketed.join(offsets.hint("shuffle_hash"), "symbol").withColumns(
        audit_columns
    )
