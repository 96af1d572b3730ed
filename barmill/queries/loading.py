"""Queries for the load job, its individual steps and landing file maintenance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barmill.functions.csv_cells import as_date
from barmill.functions.labels import date_label
from barmill.operators import landing
from barmill.operators.loading import find_conflicting_closes
from barmill.plans.landing_care import (
    archive_landing,
    quarantine_invalid_rows,
    dry_run_load,
)
from barmill.plans.load import append_files, run_load
from barmill.queries.settings import (
    RUN_TIME,
    BENCHMARK_SYMBOL,
    prepare_load,
    create_loadable_warehouse,
    create_scratch_warehouse,
)
from barmill.schemas import BAR_COLUMNS
from barmill.sources.inputs import Inputs
from barmill.sources.scratch import new_scratch_path


def load_landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landing files in a directory, load them into a copy of the raw table, and return the table."""
    warehouse, landing_dir = prepare_load(spark, data_dir)
    run_load(landing_dir, warehouse.raw, RUN_TIME, sample_symbol=BENCHMARK_SYMBOL)
    return warehouse.raw.read().drop("source_file")


def raw_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new bars from the landing files to a copy of the raw table and return only the inserted rows."""
    raw = create_loadable_warehouse(spark, data_dir).raw
    append_files(_read_landing_files(spark, data_dir), raw, RUN_TIME)
    return (
        raw.read()
        .filter("source_file is not null")
        .selectExpr(*BAR_COLUMNS, "source_file")
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing tables alongside a copy of the raw table and count each table's rows and symbols."""
    counts = (
        table.read().selectExpr(
            f"'{name}' as table_name",
            "count(*) as row_count",
            "count(distinct symbol) as symbols",
        )
        for name, table in create_scratch_warehouse(spark, data_dir)
        .create()
        .tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars in each landing file that a load would insert or skip as duplicates."""
    return dry_run_load(
        _read_landing_files(spark, data_dir), Inputs(spark, data_dir).bars
    ).drop("reason")


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's header and report missing and extra columns."""
    return landing.validate_headers(_read_landing_files(spark, data_dir))


def landing_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing files' data rows into string columns, mapping fields by header name."""
    return landing.parse_text_rows(_read_landing_files(spark, data_dir))


def conform_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast landing columns to the raw table schema. Values that cannot be cast become null."""
    return landing.conform_to_raw(landing_csv_scan(spark, data_dir))


def parse_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date field in the landing files and return it as both a date and an ISO string."""
    parsed_dates = landing_csv_scan(spark, data_dir).selectExpr(
        "file_name", "row_no", "date as date_text", f"{as_date('date')} as trade_date"
    )
    return parsed_dates.withColumn("iso_date", date_label("trade_date"))


def reject_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing files that a load would reject entirely, each with its first rejection reason."""
    validation_results = landing.summarize_file_validation(
        landing.validate_lines(_read_landing_files(spark, data_dir))
    )
    return validation_results.filter(col("status") == "rejected").select(
        "file_name", "reason"
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that prevent landing files from loading and return their validation errors."""
    quarantined_rows = quarantine_invalid_rows(
        _read_landing_files(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return quarantined_rows.select("file_name", "row_no", "faults")


def restated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored closes that conflict with the landing files. The append-only load discards these corrections."""
    incoming_bars = landing.filter_accepted_bars(
        landing.validate_lines(_read_landing_files(spark, data_dir))
    )
    return find_conflicting_closes(incoming_bars, Inputs(spark, data_dir).bars)


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing files into a deduplicated archive with one row per distinct version of a bar."""
    return archive_landing(
        _read_landing_files(spark, data_dir), new_scratch_path(spark, "archive")
    ).bars


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).landing_files.drop("arrived_at")
