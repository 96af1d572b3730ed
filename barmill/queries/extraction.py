"""Queries for the extract job and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barmill.functions import labels
from barmill.functions.dates import to_local_date
from barmill.operators import extract
from barmill.operators.landing import parse_text_rows
from barmill.plans.extract import report_extract, run_extract
from barmill.queries.settings import RUN_DATE
from barmill.sources.inputs import Inputs
from barmill.sources.landing import read_landing
from barmill.sources.scratch import checkpoint_reliably, new_scratch_path


def extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five years of cleaned bars per watchlist ticker to landing CSV files and read them back."""
    return parse_text_rows(_extract_and_read_landing(spark, data_dir)).select(
        labels.landing_label("ticker", RUN_DATE).alias("file_name"),
        to_local_date("date").alias("trade_date"),
        "ticker",
        "company",
        *(
            expr(f"double(nullif({price_col}, '')) as {price_col}_px")
            for price_col in ("open", "high", "low", "close")
        ),
        expr("bigint(nullif(volume, '')) as volume"),
    )


def landing_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job and return the bar count for each landing file written."""
    return (
        parse_text_rows(_extract_and_read_landing(spark, data_dir))
        .groupBy("file_name")
        .agg(expr("count(*) as bars"))
    )


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract status, bar count and date range for each watchlist ticker."""
    coverage = extract.compute_ticker_coverage(extract_watchlist(spark, data_dir))
    return report_extract(
        checkpoint_reliably(
            extract.summarize_extract(coverage, Inputs(spark, data_dir).watchlist)
        )
    ).tickers


def extract_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing five years of cleaned bars for each watchlist ticker without writing landing files."""
    tables = Inputs(spark, data_dir)
    return extract.extract_bars(tables.quotes, tables.watchlist, RUN_DATE)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the vendor feed's columns to match the landing schema."""
    return extract.normalize_columns(Inputs(spark, data_dir).quotes)


def tag_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per watchlist ticker and date, enriched with the company name."""
    tables = Inputs(spark, data_dir)
    return extract.tag_instrument(
        extract.get_latest_bars(tables.quotes), tables.watchlist
    )


def project_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight landing columns from the enriched quotes, in header order."""
    return extract.project_ohlcv(tag_instrument(spark, data_dir))


def round_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each quote's OHLC prices to two decimal places."""
    return extract.round_prices(normalize_columns(spark, data_dir)).select(
        "quote_id", "open", "high", "low", "close"
    )


def landing_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist ticker's landing file name for the run date."""
    file_name = labels.landing_file_name("ticker", RUN_DATE)
    return Inputs(spark, data_dir).watchlist.select(
        "ticker", file_name.alias("file_name")
    )


def _extract_and_read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Inputs(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    run_extract(tables.quotes, tables.watchlist, landing_dir, RUN_DATE)
    return read_landing(spark, landing_dir)
