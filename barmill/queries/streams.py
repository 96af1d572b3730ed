"""Streaming queries, each backfilled from its input table with a job restart between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barmill.queries.settings import RUN_TIME, create_loadable_warehouse
from barmill.schemas import BAR_COLUMNS, DAILY_COLUMNS
from barmill.sources.inputs import Inputs
from barmill.sources.landing import LandingZone
from barmill.sources.scratch import new_scratch_path
from barmill.sources.table import Table
from barmill.sources.warehouse import Marts
from barmill.streaming import monitors, quotes
from barmill.streaming.replay import split_into_ordered_batches, replay
from barmill.streaming.warehouse import ingest_landing, maintain_daily_mart

_BUT_THE_CLOSE = ("open_px", "high_px", "low_px")


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files in arrival order and return the bars added to the raw table.

    The files are published to a landing folder in three batches, and the ingest job runs after each one.
    """
    raw_table = create_loadable_warehouse(spark, data_dir).raw
    landing = LandingZone(spark, new_scratch_path(spark, "landing"))
    for batch_number, files_df in enumerate(
        split_into_ordered_batches(
            Inputs(spark, data_dir).landing_files, "arrived_at", 3
        ),
        start=1,
    ):
        landing.publish(f"delivery-{batch_number}", files_df)
        ingest_landing(landing.uri, raw_table, RUN_TIME)
    return (
        raw_table.read()
        .filter("source_file is not null")
        .selectExpr(*BAR_COLUMNS, "source_file as file_name")
    )


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily mart incrementally, recomputing metrics affected by late-arriving bars."""
    job = partial(
        maintain_daily_mart,
        mart=Marts(spark, new_scratch_path(spark, "mart")).daily,
        run_time=RUN_TIME,
    )
    mart = replay(Inputs(spark, data_dir).bars.drop("id"), "ingested_at", job)
    return mart.read().selectExpr(*DAILY_COLUMNS)


def stream_first_seen_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed into an append-only table, keeping the first complete quote per ticker and day."""
    return _backfill(Inputs(spark, data_dir).quotes, quotes.keep_first_seen)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest close for each ticker, tolerating late and duplicate downloads."""
    return _backfill(
        Inputs(spark, data_dir).quotes.drop(*_BUT_THE_CLOSE), quotes.keep_price_board
    )


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running monthly statistics per ticker, using the latest download for each day."""
    quotes_df = Inputs(spark, data_dir).quotes.drop(*_BUT_THE_CLOSE)
    return _backfill(quotes_df, quotes.keep_monthly_statistics).drop("days")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track feed traffic, ticker coverage, duplicates and incomplete quotes over sliding one-hour windows."""
    return _backfill(Inputs(spark, data_dir).quotes, monitors.keep_feed_health)


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ticker's downloads to detect retries and polling that could trigger rate limits."""
    quotes_df = Inputs(spark, data_dir).quotes.select(
        "quote_id", "ticker", "bar_time", "fetched_at"
    )
    return _backfill(quotes_df, monitors.keep_fetch_sessions)


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each download that conflicts with stored history, e.g. after a split or dividend."""
    quotes_df = Inputs(spark, data_dir).quotes.drop(*_BUT_THE_CLOSE, "volume")
    return _backfill(
        quotes_df,
        partial(
            monitors.keep_restatement_alerts,
            raw=create_loadable_warehouse(spark, data_dir).raw,
        ),
    )


def _backfill(quotes_df: DataFrame, job: Callable[..., Table]) -> DataFrame:
    return replay(
        quotes_df,
        "quote_id",
        partial(job, path=new_scratch_path(quotes_df.sparkSession, "stream")),
    ).read()
