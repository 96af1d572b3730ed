"""Queries based on each bar's ingestion time in the append-only table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr

from barmill.functions.exact import from_units, rounded_mean, to_units
from barmill.operators.keys import last_per_key
from barmill.operators.marts import LONG_WINDOW_BARS
from barmill.operators.series import collect_series


def prices_as_known(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest close and long moving average as of the end of each load month.

    Each symbol's history is collected into an array and filtered per month, so the bars are
    shuffled once rather than once per month.
    """
    loaded = bars.select(
        "symbol",
        "trade_date",
        to_units("close_price").alias("close"),
        expr("last_day(ingested_at) as known_from"),
    )
    month_ends = (
        loaded.select("known_from").distinct().agg(collect_list("known_from")).scalar()
    )
    last_frame = (
        f"slice(known, -least(size(known), {LONG_WINDOW_BARS}), {LONG_WINDOW_BARS})"
    )
    snapshot = f"""
        transform(
            array(filter(series, bar -> bar.known_from <= known_on)),
            known -> struct(size(known) as known_bars, {last_frame} as frame))"""
    return (
        collect_series(loaded, "close", "known_from")
        .withColumns(
            {
                "month_ends": month_ends,
                "first_known": expr("array_min(series.known_from)"),
            }
        )
        .selectExpr(
            "symbol", "series", "first_known", "explode(month_ends) as known_on"
        )
        .filter("known_on >= first_known")
        .selectExpr("symbol", "known_on", f"inline({snapshot})")
        .select(
            "known_on",
            "symbol",
            expr("bigint(known_bars) as known_bars"),
            expr("element_at(frame, -1).trade_date as trade_date"),
            from_units("element_at(frame, -1).close").alias("close_price"),
            rounded_mean(
                "aggregate(frame, 0L, (total, bar) -> total + bar.close)", "size(frame)"
            ).alias("ma_30d"),
        )
    )


def count_late_arrivals(bars: DataFrame) -> DataFrame:
    """Count total, initial backfill and late-arriving bars (loaded after newer bars) per load date."""
    newest_first = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    newer_bars_first_load = F.min("load_date").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    per_symbol = (
        bars.selectExpr("symbol", "trade_date", "date(ingested_at) as load_date")
        .withColumn("newer_loaded", newer_bars_first_load)
        .withColumn(
            "delay",
            expr("if(newer_loaded < load_date, datediff(load_date, trade_date), null)"),
        )
        .groupBy("symbol", "load_date")
        .agg(
            expr("count(*) as loaded"),
            expr("count(delay) as late"),
            expr("max(delay) as longest"),
        )
        .withColumn("first_load", F.min("load_date").over(Window.partitionBy("symbol")))
    )
    return per_symbol.groupBy("load_date").agg(
        expr("sum(loaded) as bars"),
        expr("count(*) as symbols"),
        expr("sum(if(load_date = first_load, loaded, 0)) as backfill_bars"),
        expr("sum(late) as late_bars"),
        expr("max(longest) as max_delay_days"),
    )


def clean_splits(splits: DataFrame) -> DataFrame:
    """Keep splits with an ex-date and positive share counts, deduplicated by symbol and ex-date."""
    valid_splits = splits.filter(
        "ex_date is not null and new_shares > 0 and old_shares > 0"
    )
    return last_per_key(
        valid_splits, ["symbol", "ex_date"], ["new_shares", "old_shares"]
    )


def adjust_for_splits(bars: DataFrame, splits: DataFrame, as_of: date) -> DataFrame:
    """Adjust each bar for splits after both its trade date and load date, up to ``as_of``.

    The vendor has already adjusted each bar for splits before its load date.
    """
    splits_by_symbol = (
        clean_splits(splits)
        .filter(f"ex_date <= date'{as_of}'")
        .groupBy("symbol")
        .agg(
            expr(
                "sort_array(collect_list(struct(ex_date, old_shares / new_shares as ratio))) as splits"
            )
        )
    )
    split_applies = "split.ex_date > greatest(trade_date, date(ingested_at))"
    factor = f"coalesce(aggregate(splits, 1D, (factor, split) -> factor * if({split_applies}, split.ratio, 1D)), 1D)"
    return (
        bars.join(splits_by_symbol, "symbol", "left")
        .withColumn("factor", expr(factor))
        .selectExpr(
            "symbol",
            "trade_date",
            "factor",
            *(
                f"double({name}_price) * factor as adj_{name}"
                for name in ("open", "high", "low", "close")
            ),
            "try_divide(volume, factor) as adj_volume",
        )
    )
