"""Audits of the vendor feed.

The feed contains duplicates and can be heavily skewed toward a single polled ticker, so
quotes are either pre-aggregated within each task before the shuffle or not shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_union_agg, when

from barmill.functions.dates import to_local_date
from barmill.functions.vendor import CENT_TOLERANCE, is_finite
from barmill.operators.joins import broadcast_if_small, filter_to_batch_range
from barmill.operators.keys import last_per_key
from barmill.operators.quality import scalar_aggregate, matching_condition_names
from barmill.operators.tasks import group_within_partitions, compute_task_count
from barmill.schemas import (
    BAR_KEY,
    MAX_COMPANY_LENGTH,
    MAX_SYMBOL_LENGTH,
    VENDOR_PRICE_COLUMNS,
)

QUOTE_KEY = ["ticker", "trade_date"]
RECENCY_COLUMNS = ["fetched_at", "quote_id"]

HOT_TICKER_ROWS = 250_000

# 2^14 registers: an 8 kB sketch with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def with_trade_date(quotes: DataFrame) -> DataFrame:
    """Add ``trade_date``, the local date of ``bar_time``."""
    return quotes.withColumn("trade_date", to_local_date("bar_time"))


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a ticker, a bar time and a finite close, and add ``trade_date``."""
    keyed_quotes = quotes.filter("ticker is not null and bar_time is not null")
    return with_trade_date(keyed_quotes.filter(is_finite("close_px")))


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each ticker and trade date."""
    return last_per_key(
        with_trade_date(quotes).drop("bar_time"), QUOTE_KEY, RECENCY_COLUMNS
    )


def find_hot_tickers(quotes: DataFrame, min_rows: int = HOT_TICKER_ROWS) -> DataFrame:
    """Return each ``ticker`` with more than ``min_rows`` quotes, and its ``count``, for skew handling."""
    return broadcast_if_small(
        quotes.groupBy("ticker")
        .count()
        .filter(f"ticker is not null and count > {min_rows}")
    )


def with_stored_close(
    quotes: DataFrame,
    bars: DataFrame,
    buckets: int | None = None,
    hot_rows: int = HOT_TICKER_ROWS,
) -> DataFrame:
    """Inner join :func:`filter_priced_quotes` output to stored bars, adding ``stored_close`` as a double.

    Only stored bars within the quotes' date range are shuffled out of their ``buckets``. Quotes for hot
    tickers are not shuffled as long as their stored bars (one per day) are small enough to broadcast.
    """
    closes = bars.selectExpr(
        "symbol as ticker", "trade_date", "double(close_price) as stored_close"
    )
    stored = filter_to_batch_range(closes, quotes, "ticker", buckets)
    hot_tickers = find_hot_tickers(quotes, hot_rows)
    if hot_tickers.isEmpty():
        return quotes.join(stored, QUOTE_KEY)
    hot_bars = broadcast_if_small(stored.join(hot_tickers, "ticker", "left_semi"))
    hot_joined = quotes.join(hot_tickers, "ticker", "left_semi").join(
        hot_bars, QUOTE_KEY
    )
    return (
        quotes.join(hot_tickers, "ticker", "left_anti")
        .join(stored, QUOTE_KEY)
        .unionByName(hot_joined)
    )


def to_bar_columns(quotes: DataFrame) -> DataFrame:
    """Select the feed's key and close using the raw table's column names, for the load checks."""
    return with_trade_date(quotes).selectExpr(
        "ticker as symbol", "trade_date", "close_px as close_price"
    )


def find_rejected_quotes(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return quotes that violate the raw table's null, length or range rules, with the names of those rules."""
    price_columns = VENDOR_PRICE_COLUMNS
    rules = {
        "null_ticker": "ticker is null",
        "null_date": "bar_time is null",
        "null_price": " or ".join(
            f"{price} is null or isnan({price})" for price in price_columns
        ),
        "null_volume": "volume is null",
        "price_overflow": " or ".join(
            f"abs(nanvl({price}, 0D)) >= 1e11" for price in price_columns
        ),
        "long_ticker": f"length(ticker) > {MAX_SYMBOL_LENGTH}",
    }
    any_violation = " or ".join(rules.values())
    long_name_tickers = watchlist.filter(
        f"length(company) > {MAX_COMPANY_LENGTH}"
    ).selectExpr("ticker", "true as long_name")
    return (
        with_trade_date(quotes)
        .join(broadcast_if_small(long_name_tickers), "ticker", "left")
        .filter(f"{any_violation} or long_name")
        .withColumn(
            "broken_rules",
            matching_condition_names({**rules, "long_company": "long_name"}),
        )
        .select("quote_id", *QUOTE_KEY, "broken_rules")
        .distinct()
    )


def find_duplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Return (ticker, trade date) keys with multiple rows, with counts of distinct quotes and finite closes.

    Aggregates in stages, partitioning by quote, then by close, then by date. This keeps tasks balanced
    even if a single date has most of the quotes or most of the closes.
    """
    num_tasks = compute_task_count(quotes)
    close_key = [*QUOTE_KEY, "close"]
    finite_close = when(is_finite("close_px"), col("close_px")).alias("close")
    quote_closes = with_trade_date(quotes).select(*QUOTE_KEY, finite_close, "quote_id")
    # Each quote has one close, so per-close counts can be summed without double counting.
    per_close = group_within_partitions(
        quote_closes, num_tasks, close_key, dealt_by=["quote_id"]
    ).agg(
        expr("count(*) as row_count"), expr("count(distinct quote_id) as quote_count")
    )
    totals = [F.sum(name).alias(name) for name in ("row_count", "quote_count")]
    partial_counts = group_within_partitions(
        per_close, num_tasks, QUOTE_KEY, dealt_by=close_key
    ).agg(*totals, expr("count(distinct close) as close_count"))
    per_day = partial_counts.repartition(num_tasks, *QUOTE_KEY).groupBy(*QUOTE_KEY)
    return per_day.agg(*totals, expr("sum(close_count) as close_count")).filter(
        "row_count > 1"
    )


def reconcile_closes(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Count days per symbol where the stored and latest vendor closes match, differ or exist on only one side."""
    closes = filter_priced_quotes(quotes).select(
        "ticker", "bar_time", "close_px", *RECENCY_COLUMNS
    )
    vendor = get_latest_quotes(closes).selectExpr(
        "ticker as symbol", "trade_date", "close_px"
    )
    stored = bars.selectExpr(*BAR_KEY, "double(close_price) as stored_close")
    matches = f"abs(close_px - stored_close) < {CENT_TOLERANCE}D"
    return (
        vendor.join(stored, BAR_KEY, "full")
        .groupBy("symbol")
        .agg(
            expr(f"count_if({matches}) as matching_days"),
            expr(f"count_if(not {matches}) as differing_days"),
            expr("count_if(stored_close is null) as vendor_only_days"),
            expr("count_if(close_px is null) as stored_only_days"),
            expr(f"min(if(not {matches}, trade_date, null)) as first_difference"),
        )
    )


def find_heavy_hitters(quotes: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return tickers that account for at least ``1 / share_denominator`` of the feed's rows.

    The counts are exact. Partial aggregation limits the shuffle to one row per
    ticker per task, so a frequent-items sketch would save little.
    """
    counts = (
        quotes.filter("ticker is not null")
        .groupBy("ticker")
        .agg(expr("count(*) as estimated_rows"))
    )
    counts_with_total = counts.withColumn(
        "total_rows", scalar_aggregate(quotes, "count(ticker)")
    )
    return counts_with_total.filter(
        f"estimated_rows * {share_denominator} >= total_rows"
    )


def estimate_feed_cardinality(quotes: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct tickers, bars and cumulative bars per fetch date.

    A single scan builds two HyperLogLog sketches per day. The cumulative estimate merges
    the bar sketches in a window with one row per day.
    """
    has_key = "ticker is not null and bar_time is not null"
    daily_sketches = quotes.groupBy(expr("date(fetched_at) as fetch_date")).agg(
        expr("count(*) as deliveries"),
        expr(
            f"hll_sketch_agg(if({has_key}, xxhash64(ticker), null), {_HLL_LG_CONFIG_K}) as tickers"
        ),
        expr(
            f"hll_sketch_agg(if({has_key}, xxhash64(ticker, date(bar_time)), null), {_HLL_LG_CONFIG_K}) as bars"
        ),
    )
    cumulative = daily_sketches.withColumn(
        "bars_to_date", hll_union_agg("bars").over(Window.orderBy("fetch_date"))
    )
    # After a union, even with itself, a sketch is estimated from its registers alone,
    # which makes the estimate independent of row order and duplicates.
    estimates = (
        f"hll_sketch_estimate(hll_union({s}, {s})) as {s}"
        for s in ("tickers", "bars", "bars_to_date")
    )
    return cumulative.selectExpr("fetch_date", "deliveries", *estimates)
