"""Reporting tables for the market dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from barmill.functions.dates import month_start
from barmill.functions.exact import bigint_sum, decimal_sum
from barmill.functions.labels import infer_market
from barmill.operators.marts import LONG_WINDOW_BARS, with_daily_metrics
from barmill.schemas import DAILY_METRICS

GRAINS = ("week", "month", "quarter", "year")


def watchlist_snapshot(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each watchlist ticker with the close, metrics and trend of its latest bar."""
    # The rank limit is applied in each task before the shuffle, which avoids shuffling the full history.
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("trade_date"))
    )
    recent_bars = bars.withColumn("age", recency_rank).filter(
        f"age <= {LONG_WINDOW_BARS}"
    )
    trend = "case sign(ma_7d - ma_30d) when 1 then 'up' when -1 then 'down' when 0 then 'flat' end as trend"
    latest_bars = with_daily_metrics(recent_bars).filter("age = 1")
    quotes = latest_bars.selectExpr(
        "symbol as ticker", "trade_date", "close_price", *DAILY_METRICS, trend
    )
    return watchlist.select("ticker", "company").join(quotes, "ticker", "left")


def period_bars(bars: DataFrame) -> DataFrame:
    """Resample to weekly, monthly, quarterly and yearly OHLCV bars in one scan and one shuffle."""
    periods = ", ".join(f"'{grain}', trunc(trade_date, '{grain}')" for grain in GRAINS)
    return (
        bars.selectExpr(
            "*", f"stack({len(GRAINS)}, {periods}) as (grain, period_start)"
        )
        .groupBy("grain", "symbol", "period_start")
        .agg(
            expr("min_by(open_price, trade_date) as open_price"),
            expr("max(high_price) as high_price"),
            expr("min(low_price) as low_price"),
            expr("max_by(close_price, trade_date) as close_price"),
            bigint_sum("volume").alias("volume"),
            expr("int(count(*)) as bars"),
        )
    )


def get_top_movers(bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top gainers and losers per market and day.

    Spark applies the rank limit in each task before the shuffle, so each market and day
    shuffles ``top_n`` rows per task and side rather than one row per symbol.
    """
    # explode() drops bars with no price change without evaluating the return twice.
    side = "case sign(daily_return_pct) when 1 then array('gainer') when -1 then array('loser') end"
    movers = with_daily_metrics(bars).select(
        "*", infer_market(), expr(f"explode({side}) as side")
    )
    rank_window = Window.partitionBy("trade_date", "market", "side").orderBy(
        F.abs("daily_return_pct").desc(), "symbol"
    )
    return (
        movers.withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .selectExpr(
            "market",
            "trade_date",
            "side",
            "place",
            "symbol",
            "close_price",
            "daily_return_pct",
        )
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancers, decliners and symbols above their long moving average, per market and day."""
    daily_counts = (
        with_daily_metrics(bars)
        .groupBy(infer_market(), "trade_date")
        .agg(
            expr("count(*) as symbols"),
            expr("count_if(close_price > prev_close) as advancers"),
            expr("count_if(close_price < prev_close) as decliners"),
            expr("count_if(close_price = prev_close) as unchanged"),
            expr("count_if(close_price > ma_30d) as above_ma_30d"),
        )
    )
    advance_decline_line = expr("sum(advancers - decliners)").over(
        Window.partitionBy("market").orderBy("trade_date")
    )
    return daily_counts.withColumn("advance_decline_line", advance_decline_line)


def dashboard_totals(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute a cube of totals by market, sector and year. Rolled-up dimensions are null.

    The cube and its exact distinct counts multiply the input rows, so the bars are
    pre-aggregated to one row per symbol, company name and year.
    """
    yearly_totals = bars.groupBy(
        "symbol", "company_name", expr("year(trade_date) as trade_year")
    ).agg(
        expr("count(*) as bar_count"),
        expr("count_if(close_price > open_price) as up_count"),
        decimal_sum("volume").alias("volume"),
    )
    sector_lookup = sectors.groupBy("symbol").agg(expr("min(sector) as least_sector"))
    return (
        yearly_totals.join(sector_lookup, "symbol", "left")
        .select(
            "*",
            infer_market(),
            expr("coalesce(least_sector, 'Unclassified') as sector"),
        )
        .cube("market", "sector", "trade_year")
        .agg(
            expr("sum(bar_count) as bars"),
            expr("count(distinct symbol) as symbols"),
            expr("count(distinct company_name) as companies"),
            expr("sum(up_count) as up_bars"),
            bigint_sum("volume").alias("total_volume"),
        )
    )


def get_primary_listings(bars: DataFrame) -> DataFrame:
    """Return the highest-volume symbol per company and month.

    Uses two aggregations instead of a window to avoid skew, since one issuer can own a large share of all symbols.
    """
    listings = bars.groupBy("company_name", month_start(), "symbol").agg(
        decimal_sum("volume").alias("traded")
    )
    return listings.groupBy("company_name", "month_start").agg(
        expr("count(*) as listings"),
        expr("min(struct(-traded, symbol)).symbol as primary_symbol"),
        expr("try_cast(max(traded) as bigint) as primary_volume"),
        bigint_sum("traded").alias("total_volume"),
    )
