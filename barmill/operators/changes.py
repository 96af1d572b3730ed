"""Compute incremental changes to existing tables from new bars and updated quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, count_if, desc, expr, lag, struct

from barmill.functions.dates import month_start
from barmill.functions.vendor import is_complete, round_to_cents
from barmill.operators.feed import get_latest_quotes
from barmill.operators.joins import broadcast_if_small
from barmill.operators.marts import (
    LONG_WINDOW_BARS,
    compute_monthly_metrics,
    with_daily_metrics,
)
from barmill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    DAILY_COLUMNS,
    DAILY_METRICS,
    MONTH_KEY,
    MONTHLY_COLUMNS,
    PRICE,
    PRICE_COLUMNS,
    VENDOR_PRICE_COLUMNS,
)

# Quoted prices of this magnitude or more are feed errors and are not applied as corrections.
MAX_CORRECTION_PRICE = 1e10

_CHANGE_TYPE = "if(id is null, 'insert', 'update') as change_type"
_NUMERIC_COLUMNS = [*PRICE_COLUMNS, "volume"]


def select_with_lookback(mart: DataFrame, affected_symbols: DataFrame) -> DataFrame:
    """Return each affected symbol's mart rows from ``since`` on, plus a long-window lookback flagged ``run_up``."""
    lookback_rank = count_if("run_up").over(
        Window.partitionBy("symbol").orderBy(desc("trade_date"))
    )
    rows = mart.join(affected_symbols.hint("shuffle_hash"), "symbol").withColumn(
        "run_up", expr("trade_date < since")
    )
    return (
        rows.withColumn("age", lookback_rank)
        .filter(f"age < {LONG_WINDOW_BARS}")
        .drop("age", "since")
    )


def find_incomplete_lookbacks(
    affected_symbols: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the affected symbols for which :func:`select_with_lookback` found less than a full lookback."""
    complete = (
        existing.filter("run_up")
        .groupBy("symbol")
        .count()
        .filter(f"count >= {LONG_WINDOW_BARS - 1}")
    )
    return affected_symbols.join(complete, "symbol", "left_anti")


def compute_daily_upserts(existing: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return the rows to upsert into the daily mart. Updates carry their existing ``id``.

    A late-arriving bar of any age changes the metrics of subsequent bars, so each affected symbol is
    recomputed from its earliest new bar, using the ``existing`` rows from :func:`select_with_lookback`.
    New bars that are already in the mart are dropped as duplicates.
    """
    metrics = f"struct({', '.join(DAILY_METRICS)})"
    prev_date = lag("trade_date").over(
        Window.partitionBy("symbol").orderBy("trade_date", asc_nulls_last("id"))
    )
    deduplicated = (
        existing.selectExpr(
            *BAR_COLUMNS, "id", f"{metrics} as stored_metrics", "run_up"
        )
        .unionByName(
            new_bars.selectExpr(*BAR_COLUMNS, "false as run_up"),
            allowMissingColumns=True,
        )
        .withColumn("day_before", prev_date)
        .filter("not day_before <=> trade_date")
    )
    changed = with_daily_metrics(deduplicated).filter(
        f"id is null or not (run_up or stored_metrics <=> {metrics})"
    )
    return changed.selectExpr(_CHANGE_TYPE, "id", *DAILY_COLUMNS)


def compute_monthly_upserts(
    mart: DataFrame, all_bars: DataFrame, new_bars: DataFrame
) -> DataFrame:
    """Recompute all monthly mart rows for the symbol-months that have a new bar.

    Updates carry their existing ``id``, and ``differs`` is false where the mart already has the same values.
    """
    affected_keys = broadcast_if_small(
        new_bars.select("symbol", month_start()).distinct()
    )
    affected_bars = all_bars.select("*", month_start()).join(
        affected_keys, affected_keys.columns, "left_semi"
    )
    recomputed = compute_monthly_metrics(affected_bars.drop("month_start"))
    values = f"struct({', '.join(name for name in MONTHLY_COLUMNS if name not in MONTH_KEY)})"
    existing = mart.join(affected_keys, affected_keys.columns, "left_semi").selectExpr(
        *MONTH_KEY, "id", f"{values} as stored"
    )
    return recomputed.join(existing, MONTH_KEY, "left").selectExpr(
        _CHANGE_TYPE, "id", *MONTHLY_COLUMNS, f"not stored <=> {values} as differs"
    )


def merge_bar_corrections(
    existing: DataFrame, quotes: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Merge the latest valid quotes for watchlist tickers into the existing bars.

    In both ``existing`` and the result, ``known_at`` is when a bar's values were last
    confirmed. Only a quote fetched after that time can overwrite them.
    """
    in_range = " and ".join(
        f"abs({price}) < {MAX_CORRECTION_PRICE}D" for price in VENDOR_PRICE_COLUMNS
    )
    prices = (
        round_to_cents(px).cast(PRICE).alias(name)
        for px, name in zip(VENDOR_PRICE_COLUMNS, PRICE_COLUMNS)
    )
    source = (
        get_latest_quotes(quotes.filter(is_complete()).filter(in_range))
        .join(watchlist, "ticker")
        .select(
            expr("ticker as symbol"),
            "trade_date",
            "company",
            "fetched_at",
            struct(*prices, "volume").alias("offered"),
        )
    )
    target = existing.selectExpr(
        *BAR_KEY,
        "company_name",
        "known_at",
        f"struct({', '.join(_NUMERIC_COLUMNS)}) as kept",
    )
    change_type = """
        case when kept is null then 'insert'
             when fetched_at > known_at and offered != kept then 'update'
             else 'keep'
        end"""
    return (
        target.join(source, BAR_KEY, "full")
        .withColumn("change_type", expr(change_type))
        .selectExpr(
            "change_type",
            "trade_date",
            "symbol",
            "coalesce(company_name, company) as company_name",
            *(
                f"if(change_type = 'keep', kept.{name}, offered.{name}) as {name}"
                for name in _NUMERIC_COLUMNS
            ),
            "greatest(known_at, fetched_at) as known_at",
        )
    )
