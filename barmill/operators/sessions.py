"""Align and validate bars against the trading calendar.

The calendar is filtered to the two supported markets and deduplicated before it is
broadcast. That leaves at most 732 rows per year, regardless of the size of the other tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    expr,
    greatest,
    lead,
    least,
)

from barmill.functions.labels import MARKETS, infer_market
from barmill.operators.extract import LOOK_BACK_YEARS
from barmill.operators.quality import scalar_aggregate
from barmill.operators.series import symbol_window

# A watchlist symbol is stale once it is more than this many sessions behind.
STALE_AFTER_SESSIONS = 3


def number_market_sessions(calendar: DataFrame) -> DataFrame:
    """Return each market's distinct sessions with a sequential ``session_no``."""
    sessions = (
        calendar.filter(col("market").isin(*MARKETS))
        .select("market", "session_date")
        .distinct()
    )
    return sessions.withColumn(
        "session_no",
        F.row_number().over(Window.partitionBy("market").orderBy("session_date")),
    )


def forward_fill_closes(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill close prices over every session from a symbol's first bar through its last."""
    return _expand_to_sessions(_with_validity_range(bars), calendar).selectExpr(
        "symbol",
        "session_date",
        "close_price",
        "trade_date as source_date",
        "session_date != trade_date as is_filled",
    )


def find_missing_sessions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find gaps of consecutive missing sessions between each symbol's first and last bar."""
    missing_sessions = _expand_to_sessions(
        _with_validity_range(bars).withColumn("first_day", expr("trade_date + 1")),
        calendar,
    )
    # Gaps and islands: session_no minus the row number is constant across consecutive missing sessions.
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy("session_no"))
    gaps = missing_sessions.withColumn("run", col("session_no") - row_number).groupBy(
        "symbol", "market", "run"
    )
    return gaps.agg(
        expr("min(session_date) as gap_start"),
        expr("max(session_date) as gap_end"),
        expr("int(count(*)) as sessions"),
    ).drop("run")


def build_refetch_plan(
    watchlist: DataFrame,
    bars: DataFrame,
    calendar: DataFrame,
    run_date: date,
    look_back_years: int = LOOK_BACK_YEARS,
) -> DataFrame:
    """Return the backfill start date for each watchlist ticker with missing sessions in the lookback period.

    Sessions before a symbol's first bar do not count as missing. The ``reason`` is ``never_loaded`` if there
    are no bars, ``holes`` if a session is missing between two bars, and ``behind`` otherwise.
    """
    look_back_start = f"add_months(date'{run_date}', {-12 * look_back_years})"
    watchlist_bars = watchlist.selectExpr("ticker as symbol").join(
        bars.select("symbol", "trade_date"), "symbol", "left"
    )
    candidate_gaps = watchlist_bars.withColumn(
        "next_date", lead("trade_date").over(symbol_window())
    ).selectExpr(
        "symbol",
        "case when trade_date is null then 'never_loaded' when next_date is null then 'behind' else 'holes' end as why",
        f"greatest(trade_date + 1, {look_back_start}) as first_day",
        f"least(next_date - 1, date'{run_date}') as last_day",
    )
    return (
        _expand_to_sessions(candidate_gaps, calendar)
        .groupBy(col("symbol").alias("ticker"))
        .agg(
            expr("min_by(why, session_date) as reason"),
            expr("min(session_date) as fetch_from"),
            expr("count(*) as missing_sessions"),
        )
    )


def stale_symbols(
    watchlist: DataFrame,
    bars: DataFrame,
    calendar: DataFrame,
    stale_after: int = STALE_AFTER_SESSIONS,
) -> DataFrame:
    """Report the freshness of every watchlist or stored symbol, in sessions behind the table's latest bar."""
    elapsed_sessions = number_market_sessions(calendar).filter(
        col("session_date") <= scalar_aggregate(bars, "max(trade_date)")
    )
    sessions_by_market = elapsed_sessions.groupBy("market").agg(
        expr("sort_array(collect_list(session_date), false) as sessions")
    )
    latest_dates = bars.groupBy("symbol").agg(expr("max(trade_date) as last_date"))
    # Sessions are sorted descending so the search exits early for up-to-date symbols, the common case.
    sessions_behind_expr = """
        case when array_contains(sessions, last_date) then int(array_position(sessions, last_date)) - 1
             when last_date is not null then size(filter(coalesce(sessions, array()), day -> day > last_date))
        end"""
    status_expr = f"""
        case when last_date is null then 'never_loaded'
             when watched is null then 'unwatched'
             when sessions_behind > {stale_after} then 'stale'
             else 'current'
        end as status"""
    return (
        latest_dates.join(
            watchlist.selectExpr("ticker as symbol", "true as watched"),
            "symbol",
            "full",
        )
        .select("*", infer_market())
        .join(broadcast(sessions_by_market), "market", "left")
        .withColumn("sessions_behind", expr(sessions_behind_expr))
        .selectExpr("symbol", "market", "last_date", "sessions_behind", status_expr)
    )


def find_implausible_bars(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find bars that satisfy the table constraints but fail sanity checks, with one flag column per check."""
    conditions = {
        "nonpositive_price": "least(open_price, high_price, low_price, close_price) <= 0",
        "inverted_range": "high_price < low_price",
        "outside_range": (
            "greatest(open_price, close_price) > high_price or least(open_price, close_price) < low_price"
        ),
        "negative_volume": "volume < 0",
        "moved_without_volume": "volume = 0 and high_price != low_price",
        "off_calendar": "is_session is null",
    }
    sessions = number_market_sessions(calendar).selectExpr(
        "market", "session_date as trade_date", "true as is_session"
    )
    return (
        bars.select("*", infer_market())
        .join(broadcast(sessions), ["market", "trade_date"], "left")
        .selectExpr(
            "symbol",
            "trade_date",
            "id",
            *(f"{condition} as {flag}" for flag, condition in conditions.items()),
        )
        .filter(" or ".join(conditions))
    )


def _with_validity_range(bars: DataFrame) -> DataFrame:
    """Add ``first_day`` (the trade date) and ``last_day`` (the day before the next bar, or the trade date if none)."""
    day_before_next_bar = date_sub(lead("trade_date").over(symbol_window()), 1)
    return bars.withColumns(
        {
            "first_day": col("trade_date"),
            "last_day": coalesce(day_before_next_bar, "trade_date"),
        }
    )


def _expand_to_sessions(date_ranges: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each range into one row per session of the symbol's market, from ``first_day`` through ``last_day``."""
    # Clip ranges to the calendar bounds so that a bar misdated by centuries does not inflate the explode.
    clipped_ranges = date_ranges.withColumns(
        {
            "first_day": greatest(
                "first_day", scalar_aggregate(calendar, "min(session_date)")
            ),
            "last_day": least(
                "last_day", scalar_aggregate(calendar, "max(session_date)")
            ),
        }
    )
    days_expr = "if(first_day <= last_day, sequence(unix_date(first_day), unix_date(last_day)), null)"
    return (
        clipped_ranges.select("*", infer_market(), expr(f"explode({days_expr}) as day"))
        .withColumn("session_date", date_from_unix_date("day"))
        .join(broadcast(number_market_sessions(calendar)), ["market", "session_date"])
    )
