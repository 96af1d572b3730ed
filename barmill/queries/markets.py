"""Cross-symbol analytics: dashboards, sectors and co-movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import correlation, dashboards, sectors, similarity
from barmill.queries.settings import BENCHMARK_SYMBOL
from barmill.sources.inputs import Inputs


def watchlist_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist ticker's latest close, metrics and trend for the dashboard overview."""
    tables = Inputs(spark, data_dir)
    return dashboards.watchlist_snapshot(tables.watchlist, tables.bars)


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly, quarterly and yearly bars."""
    return dashboards.period_bars(Inputs(spark, data_dir).bars)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per market and date."""
    return dashboards.get_top_movers(Inputs(spark, data_dir).bars)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per market and date, with the cumulative advance-decline line."""
    return dashboards.compute_market_breadth(Inputs(spark, data_dir).bars)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for each drill-down level of market, sector and year, with subtotals and the grand total."""
    tables = Inputs(spark, data_dir)
    return dashboards.dashboard_totals(tables.bars, tables.sectors)


def primary_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most traded symbol per company and month."""
    return dashboards.get_primary_listings(Inputs(spark, data_dir).bars)


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symbol count, mean monthly return and total volume per sector and month."""
    tables = Inputs(spark, data_dir)
    return sectors.compute_sector_rollup(tables.bars, tables.sectors)


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily equal-weighted index for each sector."""
    tables = Inputs(spark, data_dir)
    return sectors.sector_index(tables.bars, tables.sectors)


def monthly_sector_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols within each sector by monthly return, including the previous month's rank."""
    tables = Inputs(spark, data_dir)
    return sectors.monthly_sector_ranks(tables.bars, tables.sectors)


def rolling_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Compute each symbol's rolling 60-day beta and correlation against a benchmark."""
    return correlation.compute_rolling_beta(Inputs(spark, data_dir).bars, benchmark)


def cross_market_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Indian listing's lagged correlation with the previous US session."""
    return correlation.compute_cross_market_correlation(Inputs(spark, data_dir).bars)


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns within each peer group."""
    tables = Inputs(spark, data_dir)
    return correlation.peer_correlations(tables.bars, tables.sectors)


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components of correlated peers."""
    tables = Inputs(spark, data_dir)
    return correlation.comovement_clusters(tables.bars, tables.sectors)


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with nearly identical returns, such as share classes or one listing under two names."""
    return similarity.similar_symbols(Inputs(spark, data_dir).bars)
