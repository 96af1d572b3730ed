"""Vendor feed monitoring. Results do not depend on arrival order or micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barmill.functions.dates import time_bucket, time_bucket_start
from barmill.functions.vendor import CENT_TOLERANCE, is_complete
from barmill.operators.feed import filter_priced_quotes, with_stored_close
from barmill.sources.bucketed import BucketedTable
from barmill.sources.layout import month_number_sql
from barmill.sources.scratch import checkpoint_reliably
from barmill.sources.table import Table
from barmill.streaming.ledger import QUARTER_MINUTES, QuoteLedger
from barmill.streaming.runner import run_available_now

FEED_HEALTH_SCHEMA = "window_start timestamp_ntz, deliveries bigint, quotes bigint, tickers bigint, incomplete_quotes bigint"
FETCH_SESSIONS_SCHEMA = "ticker string, first_fetch timestamp_ntz, last_fetch timestamp_ntz, downloads bigint, quotes bigint"
RESTATEMENT_ALERTS_SCHEMA = "ticker string, fetched_at timestamp_ntz, compared bigint, restated bigint, first_date date, last_date date"


def keep_feed_health(quotes: DataFrame, path: str, window_quarters: int = 4) -> Table:
    """Upsert delivery, quote, distinct ticker and incomplete quote counts over windows that slide every 15 minutes."""
    health_table = Table(
        quotes.sparkSession, path, FEED_HEALTH_SCHEMA, ["window_start"]
    )
    ledger = QuoteLedger(health_table)
    margin_quarters = window_quarters - 1

    def upsert_health_metrics(batch_df: DataFrame, batch_id: int) -> None:
        windows_df = (
            ledger.record(
                batch_df, batch_id, mark=~is_complete(), margin_quarters=margin_quarters
            )
            .withColumn(
                "first_quarter",
                expr(f"explode(sequence(quarter - {margin_quarters}, quarter))"),
            )
            .groupBy(
                time_bucket_start("first_quarter", QUARTER_MINUTES).alias(
                    "window_start"
                )
            )
            .agg(
                expr("sum(deliveries) as deliveries"),
                expr("sum(quotes) as quotes"),
                expr("count(distinct ticker) as tickers"),
                expr("sum(marked) as incomplete_quotes"),
                expr("max(last_batch) as last_batch"),
            )
        )
        health_table.upsert(
            checkpoint_reliably(windows_df.filter(f"last_batch = {batch_id}")),
            batch_id=batch_id,
        )

    return run_available_now(quotes, health_table, upsert_health_metrics)


def keep_fetch_sessions(quotes: DataFrame, path: str, gap_minutes: int = 10) -> Table:
    """Upsert per-ticker sessions of downloads that are at most ``gap_minutes`` apart.

    New data is pre-aggregated into time buckets of ``gap_minutes``, since all downloads in a bucket
    share a session. Each ticker's window partition therefore grows with time, not with traffic.
    """
    sessions_table = BucketedTable(
        quotes.sparkSession,
        path,
        FETCH_SESSIONS_SCHEMA,
        ["ticker", "last_fetch"],
        "last_fetch",
    )
    ledger = QuoteLedger(sessions_table)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        base_commit = sessions_table.head()
        new_intervals_df = checkpoint_reliably(
            ledger.record(batch_df.filter("ticker is not null"), batch_id)
            .filter("new_quotes > 0")
            .groupBy("ticker", time_bucket("fetched_at", gap_minutes).alias("slot"))
            .agg(
                expr("min(fetched_at) as first_fetch"),
                expr("max(fetched_at) as last_fetch"),
                expr(f"count_if(first_batch = {batch_id}) as downloads"),
                expr("sum(new_quotes) as quotes"),
            )
            .drop("slot")
        )
        # Sessions that ended more than the gap before the batch's earliest download cannot be affected.
        min_month = (
            new_intervals_df.selectExpr(
                month_number_sql(f"min(first_fetch) - interval {gap_minutes} minutes")
            ).first()[0]
            or 0
        )
        months = [
            month
            for month in sessions_table.extent(base_commit).months
            if month >= min_month
        ]
        tickers_df = new_intervals_df.select("ticker").distinct()
        existing_df = checkpoint_reliably(
            sessions_table.near(new_intervals_df, base_commit, months).join(
                tickers_df, "ticker", "left_semi"
            )
        )
        merged_df = checkpoint_reliably(
            _merge_intervals(new_intervals_df.unionByName(existing_df), gap_minutes)
        )
        sessions_table.upsert(
            merged_df, after=base_commit, old=existing_df, batch_id=batch_id
        )

    return run_available_now(quotes, sessions_table, upsert_sessions)


def keep_restatement_alerts(
    quotes: DataFrame, raw: BucketedTable, path: str, share: float = 0.01
) -> Table:
    """Upsert one alert per download in which a close's relative difference from the stored close exceeds ``share``."""
    download_keys = ["ticker", "fetched_at"]
    alerts_table = BucketedTable(
        quotes.sparkSession,
        path,
        RESTATEMENT_ALERTS_SCHEMA,
        download_keys,
        "fetched_at",
        bucketed_by=download_keys,
    )
    ledger = QuoteLedger(alerts_table)
    is_restated = expr(
        f"abs(close_px - stored_close) > greatest({CENT_TOLERANCE}D, {share}D * abs(stored_close))"
    )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        priced_df = filter_priced_quotes(batch_df)
        raw_commit = raw.head()
        bars_df = raw.near(priced_df.withColumnRenamed("ticker", "symbol"), raw_commit)
        downloads_df = ledger.record(
            with_stored_close(priced_df, bars_df, raw.layout(raw_commit).buckets),
            batch_id,
            mark=is_restated,
        )
        alerts_df = downloads_df.filter(
            f"marked > 0 and last_batch = {batch_id}"
        ).selectExpr(
            "ticker",
            "fetched_at",
            "quotes as compared",
            "marked as restated",
            "date(first_marked) as first_date",
            "date(last_marked) as last_date",
        )
        alerts_table.upsert(checkpoint_reliably(alerts_df), batch_id=batch_id)

    return run_available_now(quotes, alerts_table, upsert_alerts)


def _merge_intervals(intervals_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each ticker's time intervals that overlap or are at most ``gap_minutes`` apart."""
    ticker_window = Window.partitionBy("ticker").orderBy("first_fetch", "last_fetch")
    max_previous_end = F.max("last_fetch").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = expr(
        f"count_if(first_fetch > reached + interval {gap_minutes} minutes)"
    )
    return (
        intervals_df.withColumn("reached", max_previous_end)
        .withColumn("session_no", gap_count.over(ticker_window))
        .groupBy("ticker", "session_no")
        .agg(
            expr("min(first_fetch) as first_fetch"),
            expr("max(last_fetch) as last_fetch"),
            expr("sum(downloads) as downloads"),
            expr("sum(quotes) as quotes"),
        )
    )
