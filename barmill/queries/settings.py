"""Shared query parameters and scratch warehouse setup."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from barmill.plans.overlap import run_concurrently
from barmill.plans.transform import refresh_daily, refresh_monthly
from barmill.sources.inputs import Inputs
from barmill.sources.landing import LandingZone
from barmill.sources.scratch import new_scratch_path
from barmill.sources.warehouse import Warehouse

RUN_TIME = datetime(2025, 3, 31, 12, 30)
RUN_DATE = RUN_TIME.date()

# Market index tracker, used as the benchmark and the default symbol for spot checks and lookups.
BENCHMARK_SYMBOL = "ZQINDEX"
LOOKUP_DAY = date(2024, 6, 28)
LOOKUP_RANGE = (date(2024, 1, 1), date(2024, 12, 31))

# Watermark for incremental queries: bars loaded at or after this time are not yet in the initial marts.
LAST_REFRESH = datetime(2025, 2, 1)
# Journal run dates, and the ingestion time cutoffs that split the bars into incremental loads.
JOURNAL_DATES = (date(2025, 2, 28), date(2025, 3, 14), RUN_DATE)
LOAD_CUTOFFS = (datetime(2024, 7, 1), datetime(2025, 1, 1), datetime(2025, 2, 21))
# Train/test split: forecasts are fitted on bars before this date and evaluated on the rest.
FORECAST_START = date(2024, 10, 1)


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose raw table references the ``stock_prices_raw`` files in place, without validation."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.raw.adopt(Inputs(spark, data_dir).path("stock_prices_raw"), vetted=True)
    return warehouse


def create_loadable_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with its own partitioned and bucketed copy of the bars, ready for loads."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.raw.compact()
    return warehouse


def prepare_load(spark: SparkSession, data_dir: str) -> tuple[Warehouse, str]:
    """Return a loadable warehouse and the URI of a new landing folder populated from ``landing_files``."""
    landing = LandingZone(spark, new_scratch_path(spark, "landing"))
    files_df = Inputs(spark, data_dir).landing_files
    warehouse, _ = run_concurrently(
        spark,
        lambda: create_loadable_warehouse(spark, data_dir),
        lambda: landing.drop(files_df),
    )
    return warehouse, landing.uri


def create_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and build its daily and monthly marts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh_daily(warehouse.raw, warehouse.marts, RUN_TIME)
    refresh_monthly(warehouse.marts, RUN_TIME)
    return warehouse
