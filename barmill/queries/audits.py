"""Audits of the vendor feed and the stored time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import feed, load_history, sessions, signals
from barmill.operators.revisions import build_revision_history
from barmill.queries.settings import RUN_DATE
from barmill.sources.inputs import Inputs


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that violate the raw table's null, width or range constraints."""
    tables = Inputs(spark, data_dir)
    return feed.find_rejected_quotes(tables.quotes, tables.watchlist)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (ticker, date) keys in the feed and flag those with conflicting closes."""
    return feed.find_duplicate_quotes(Inputs(spark, data_dir).quotes)


def vendor_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table with the latest vendor quotes: matching, mismatched and missing days per symbol."""
    tables = Inputs(spark, data_dir)
    return feed.reconcile_closes(tables.quotes, tables.bars)


def quote_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor revision of every bar with its validity interval."""
    return build_revision_history(Inputs(spark, data_dir).quotes)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers and bars, per fetch date and cumulatively, to measure duplication in the feed."""
    return feed.estimate_feed_cardinality(Inputs(spark, data_dir).quotes)


def heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 0.1% of the feed."""
    return feed.find_heavy_hitters(Inputs(spark, data_dir).quotes)


def prices_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time prices for each symbol at each month end, using only the bars loaded by then."""
    return load_history.prices_as_known(Inputs(spark, data_dir).bars)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count initial backfill bars and late-arriving bars per load date."""
    return load_history.count_late_arrivals(Inputs(spark, data_dir).bars)


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust bars for stock splits, which leave artificial price jumps in append-only history."""
    tables = Inputs(spark, data_dir)
    return load_history.adjust_for_splits(tables.bars, tables.splits, RUN_DATE)


def implied_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits implied by the vendor's restated history and flag whether each is in the splits table."""
    tables = Inputs(spark, data_dir)
    return signals.detect_implied_splits(tables.bars, tables.quotes, tables.splits)


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series: consecutive trading sessions without a bar."""
    tables = Inputs(spark, data_dir)
    return sessions.find_missing_sessions(tables.bars, tables.calendar)


def filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes across all trading sessions in each symbol's date range."""
    tables = Inputs(spark, data_dir)
    return sessions.forward_fill_closes(tables.bars, tables.calendar)


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist tickers that are stale or were never loaded, and stored symbols no longer on the watchlist."""
    tables = Inputs(spark, data_dir)
    return sessions.stale_symbols(tables.watchlist, tables.bars, tables.calendar)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist ticker's incremental fetch start date, to avoid refetching five years for all of them."""
    tables = Inputs(spark, data_dir)
    return sessions.build_refetch_plan(
        tables.watchlist, tables.bars, tables.calendar, RUN_DATE
    )


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that satisfy the table constraints but fail plausibility checks."""
    tables = Inputs(spark, data_dir)
    return sessions.find_implausible_bars(tables.bars, tables.calendar)
