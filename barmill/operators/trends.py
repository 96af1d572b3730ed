"""Long-term trends per symbol: rolling highs and lows, trailing returns, EMAs and bull/bear phases."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import desc, expr, lead
from pyspark.sql.types import DoubleType, StructField, StructType

from barmill.functions.exact import from_units, pct_change, to_units
from barmill.operators.marts import LONG_WINDOW_BARS, SHORT_WINDOW_BARS
from barmill.operators.series import collect_series, symbol_window, rebatch_by_symbol
from barmill.operators.tasks import compute_task_count


def year_range(bars: DataFrame, days: int = 364) -> DataFrame:
    """Compute the highest and lowest close over the last ``days`` calendar days, and flag new highs and lows.

    A sliding window would rescan about 250 bars per row. Instead, dates are split into blocks
    of ``days``, so that each window is a prefix of the current block plus a suffix of the
    previous block, and both parts are running aggregates (van Herk, 1992).
    """
    block_window = Window.partitionBy("symbol", "block")
    prefix_window = block_window.orderBy("day_in_block").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("day_in_block")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def build_window_aggs(
        name_prefix: str, close_expr: str, window: WindowSpec
    ) -> dict[str, Column]:
        return {
            f"{name_prefix}_{agg}": expr(f"{agg}({close_expr})").over(window)
            for agg in ("max", "min", "count")
        }

    bars_with_blocks = bars.repartition(compute_task_count(bars), "symbol").selectExpr(
        "symbol",
        "trade_date",
        "close_price",
        f"floor(unix_date(trade_date) / {days}) as block",
        f"pmod(unix_date(trade_date), {days}) as day_in_block",
    )
    return (
        bars_with_blocks.withColumns(
            build_window_aggs("own", "close_price", prefix_window)
        )
        .withColumn("carried", expr("explode(array(false, true))"))
        .withColumn("block", expr("block + int(carried)"))
        .withColumns(
            build_window_aggs("past", "if(carried, close_price, null)", suffix_window)
        )
        .where("not carried")
        .selectExpr(
            "symbol",
            "trade_date",
            "close_price",
            "greatest(close_price, own_max, past_max) as high_52w",
            "least(close_price, own_min, past_min) as low_52w",
            "int(1 + own_count + past_count) as frame_bars",
            "coalesce(close_price > greatest(own_max, past_max), false) as new_high",
            "coalesce(close_price < least(own_min, past_min), false) as new_low",
        )
    )


def trailing_returns(bars: DataFrame, months: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """Compute trailing N-month and year-to-date returns at each symbol's last bar of every month.

    The base price is the latest close on or before the base date. Base dates are interleaved with
    the symbol's bars as lookup rows and the close is forward-filled: an as-of join in one shuffle.
    """
    base_dates = {f"return_{n}m_pct": f"add_months(trade_date, {-n})" for n in months}
    base_dates["return_ytd_pct"] = "trunc(trade_date, 'year') - 1"
    # Position 0 is the bar itself, so that it sorts before any lookup rows with the same date.
    with_lookups = f"array(trade_date, {', '.join(base_dates.values())})"
    dates_expr = (
        f"if(next_date <= last_day(trade_date), array(trade_date), {with_lookups})"
    )
    asof_window = (
        Window.partitionBy("symbol")
        .orderBy("day", "lookup")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return_aggs = (
        pct_change("close_price", f"max(if(lookup = {position}, base, null))").alias(
            name
        )
        for position, name in enumerate(base_dates, start=1)
    )
    return (
        bars.withColumn("next_date", lead("trade_date").over(symbol_window()))
        .selectExpr(
            "symbol",
            "trade_date",
            "close_price",
            f"posexplode({dates_expr}) as (lookup, day)",
        )
        .withColumn(
            "base",
            expr("last(if(lookup = 0, close_price, null), true)").over(asof_window),
        )
        .where("lookup > 0")
        .groupBy("symbol", "trade_date", "close_price")
        .agg(*return_aggs)
    )


def exponential_averages(
    bars: DataFrame, spans: Sequence[int] = (SHORT_WINDOW_BARS, LONG_WINDOW_BARS)
) -> DataFrame:
    """Compute ``ema_<span>`` for every bar, with smoothing factor 2 / (span + 1), seeded with the first close.

    Each value depends on the previous one, which a window function cannot express, so the sorted bars are
    streamed through pandas' ``ewm``. A worker holds one batch of bars plus one symbol's incomplete history.
    """
    ema_columns = [f"ema_{span}" for span in spans]

    def add_ema_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_symbol(batches):
            symbol_codes = pc.dictionary_encode(
                table["symbol"].combine_chunks(), null_encoding="encode"
            ).indices
            by_symbol = pd.Series(table["close"].to_numpy()).groupby(
                symbol_codes.to_numpy()
            )
            smoothed = table.drop_columns("close")
            for name, span in zip(ema_columns, spans):
                averages = by_symbol.ewm(span=span, adjust=False).mean().to_numpy()
                smoothed = smoothed.append_column(name, pa.array(averages))
            yield from smoothed.to_batches()

    closes = bars.select("symbol", "trade_date", "close_price")
    schema = StructType(
        [
            *closes.schema.toNullable(),
            *(StructField(name, DoubleType()) for name in ema_columns),
        ]
    )
    sorted_closes = closes.repartition(
        compute_task_count(closes), "symbol"
    ).sortWithinPartitions(*closes.columns)
    return sorted_closes.selectExpr("*", "double(close_price) as close").mapInArrow(
        add_ema_columns, schema
    )


def bull_bear_phases(bars: DataFrame, reversal_pct: int = 20) -> DataFrame:
    """Segment each symbol's positive closes into bull and bear phases.

    A phase ends when the close reverses by ``reversal_pct`` percent from the phase's peak or trough.
    This depends on where the phase began, so each history is processed with a left fold.
    """

    def build_phase_sql(
        is_bull: str, start: str, end: str, bar_count: str, extreme: str
    ) -> str:
        span_fields = f"{start} as start_date, {end} as end_date, {bar_count} as bars"
        return f"struct({is_bull} as bull, {span_fields}, {extreme} as extreme)"

    def build_new_phase_sql(bar: str, is_bull: str) -> str:
        return build_phase_sql(
            is_bull, f"{bar}.trade_date", f"{bar}.trade_date", "1", bar
        )

    is_reversal = f"""
        if(state.open.bull,
           100 * bar.close <= {100 - reversal_pct} * state.open.extreme.close,
           100 * bar.close >= {100 + reversal_pct} * state.open.extreme.close)"""
    is_new_extreme = "if(state.open.bull, bar.close > state.open.extreme.close, bar.close < state.open.extreme.close)"
    extended_phase = build_phase_sql(
        "state.open.bull",
        "state.open.start_date",
        "bar.trade_date",
        "state.open.bars + 1",
        f"if({is_new_extreme}, bar, state.open.extreme)",
    )
    initial_phase = build_new_phase_sql("series[0]", "true")
    phases_expr = f"""
        aggregate(
            slice(series, 2, size(series)),
            struct(array_repeat({initial_phase}, 0) as closed, {initial_phase} as open),
            (state, bar) -> if({is_reversal},
                struct(array_append(state.closed, state.open) as closed,
                       {build_new_phase_sql("bar", "not state.open.bull")} as open),
                struct(state.closed as closed, {extended_phase} as open)),
            state -> array_append(state.closed, state.open))"""
    positive_closes = bars.where("close_price > 0").withColumn(
        "close", to_units("close_price")
    )
    return (
        collect_series(positive_closes, "close")
        .selectExpr("symbol", f"posexplode({phases_expr}) as (position, phase)")
        .select(
            "symbol",
            expr("position + 1 as phase_no"),
            expr("if(phase.bull, 'bull', 'bear') as phase"),
            "phase.start_date",
            "phase.end_date",
            "phase.bars",
            from_units("phase.extreme.close").alias("extreme_close"),
            expr("phase.extreme.trade_date as extreme_date"),
        )
    )
