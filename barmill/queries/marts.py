"""Jobs that build and maintain the marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from barmill.functions.dates import month_start, timestamp_ntz_literal
from barmill.functions.exact import bigint_sum
from barmill.operators.marts import daily_mart_rows, monthly_mart_rows
from barmill.plans.load import FILES_LOADED
from barmill.plans.merge import merge_corrections, merge_daily, merge_monthly
from barmill.plans.transform import (
    DAILY_REFRESHED,
    refresh_daily,
    report_duplicate_months,
    run_transform,
    strict_refresh,
)
from barmill.plans.weekday import Retry, WeekdayRun, fail_once_after
from barmill.queries.settings import (
    JOURNAL_DATES,
    LAST_REFRESH,
    RUN_TIME,
    BENCHMARK_SYMBOL,
    prepare_load,
    create_loadable_warehouse,
    create_refreshed_warehouse,
    create_scratch_warehouse,
)
from barmill.schemas import DAILY_COLUMNS, DAILY_METRICS
from barmill.sources.inputs import Inputs
from barmill.sources.layout import TableStats, PartitionLayout
from barmill.sources.scratch import new_scratch_path
from barmill.sources.warehouse import Marts

_AT_ONCE = Retry(pause_seconds=0)


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily mart: every bar with its return, moving averages and volatility."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh_daily(warehouse.raw, warehouse.marts, RUN_TIME)
    return warehouse.marts.daily.read()


def monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly mart from the daily mart: close statistics, return, volume and trading days."""
    marts = create_refreshed_warehouse(spark, data_dir).marts
    report_duplicate_months(marts)
    return marts.monthly.read()


def mart_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh both marts and return the row count and ID range of each."""
    marts = create_refreshed_warehouse(spark, data_dir).marts
    stats_exprs = ["count(*) as row_count", "min(id) as first_id", "max(id) as last_id"]
    daily_stats = marts.daily.read().selectExpr(
        "'stock_daily_mart' as table_name", *stats_exprs
    )
    return daily_stats.unionByName(
        marts.monthly.read().selectExpr(
            "'stock_monthly_mart' as table_name", *stats_exprs
        )
    )


def transform_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both marts and return the six mart checks with an overall pass/fail result."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return run_transform(
        warehouse.raw, warehouse.marts, RUN_TIME, preview_symbol=BENCHMARK_SYMBOL
    ).checks


def strict_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict refresh and return every division by zero, overflow and duplicate key that blocks it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return strict_refresh(warehouse.raw, warehouse.marts, RUN_TIME).blockers.drop(
        "mart"
    )


def weekday_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled pipeline (extract, load, refresh, validate) and return the daily mart."""
    tables = Inputs(spark, data_dir)
    warehouse = create_loadable_warehouse(spark, data_dir)
    job = WeekdayRun(
        warehouse,
        new_scratch_path(spark, "landing"),
        RUN_TIME,
        preview_symbol=BENCHMARK_SYMBOL,
        retry=_AT_ONCE,
    )
    job.run(tables.quotes, tables.watchlist)
    return warehouse.marts.daily.read().selectExpr(*DAILY_COLUMNS)


def run_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three ingestions into one warehouse and return what each fetched, rejected and stored per watchlist ticker.

    Each run reads only the quotes fetched by the end of its run date.
    """
    tables = Inputs(spark, data_dir)
    warehouse = create_loadable_warehouse(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    for run_date in JOURNAL_DATES:
        run_time = datetime.combine(run_date, RUN_TIME.time())
        job = WeekdayRun(
            warehouse,
            landing_dir,
            run_time,
            preview_symbol=BENCHMARK_SYMBOL,
            retry=_AT_ONCE,
        )
        job.take_in(
            tables.quotes.filter(
                f"fetched_at < timestamp_ntz'{run_date}' + interval 1 day"
            ),
            tables.watchlist,
        )
    return warehouse.journal.read().drop("reason")


def resume_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by injecting failures midway through the load and between mart refreshes, then retrying each stage.

    Returns the trading days, volume and last close of every symbol-month in the final marts.
    """
    warehouse, landing_dir = prepare_load(spark, data_dir)
    job = WeekdayRun(
        warehouse,
        landing_dir,
        RUN_TIME,
        load_commits=2,
        preview_symbol=BENCHMARK_SYMBOL,
        retry=_AT_ONCE,
        on_progress=fail_once_after(FILES_LOADED, DAILY_REFRESHED),
    )
    job.load()
    job.transform()

    month_keys = ["symbol", "month_start"]
    monthly_groups = warehouse.marts.monthly.read().groupBy(*month_keys)
    closes = monthly_groups.agg(
        expr("int(sum(trading_days)) as trading_days"),
        expr("max(month_close_price) as close"),
    )
    # Sum from the daily mart: the volume for one company name can overflow even when the month's total does not.
    volumes = (
        warehouse.marts.daily.read()
        .groupBy("symbol", month_start())
        .agg(bigint_sum("volume").alias("volume"))
    )
    return closes.join(volumes, month_keys).selectExpr(
        *month_keys,
        "trading_days",
        "volume as total_volume",
        "close as month_close_price",
    )


def incremental_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bars loaded since the last refresh into the daily mart and return the changes."""
    existing_bars, new_bars = _split_at_last_refresh(Inputs(spark, data_dir).bars)
    mart = Marts(spark, new_scratch_path(spark, "mart")).daily
    stats = TableStats.of(existing_bars, "trade_date")
    mart.replace(
        daily_mart_rows(existing_bars, LAST_REFRESH, stats.rows),
        placed_for=PartitionLayout.fitting(stats),
    )
    changes = merge_daily(mart, new_bars, RUN_TIME)
    return changes.selectExpr(
        "change_type", "trade_date", "symbol", "close_price", *DAILY_METRICS
    )


def incremental_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace and return the symbol-months affected by bars loaded since the last refresh."""
    bars = Inputs(spark, data_dir).bars
    existing_bars, new_bars = _split_at_last_refresh(bars)
    mart = Marts(spark, new_scratch_path(spark, "mart")).monthly
    mart.replace(monthly_mart_rows(existing_bars, LAST_REFRESH))
    return merge_monthly(mart, bars, new_bars, RUN_TIME).drop("id")


def upsert_restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest vendor revisions into a copy of the stored bars and return the result."""
    tables = Inputs(spark, data_dir)
    merged = merge_corrections(
        new_scratch_path(spark, "corrected"),
        tables.bars,
        tables.quotes,
        tables.watchlist,
    )
    return merged.drop("known_at")


def _split_at_last_refresh(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_new = col("ingested_at") >= timestamp_ntz_literal(LAST_REFRESH)
    return bars.filter(~is_new), bars.filter(is_new)
