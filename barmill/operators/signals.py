"""Events in a symbol's own series: jumps, streaks, volume spikes and crossovers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    equal_null,
    expr,
    lag,
    lead,
    lit,
)

from barmill.functions.labels import infer_market
from barmill.operators.feed import (
    RECENCY_COLUMNS,
    get_latest_quotes,
    filter_priced_quotes,
)
from barmill.operators.load_history import clean_splits
from barmill.operators.marts import LONG_WINDOW_BARS, with_daily_metrics
from barmill.operators.ranking import compute_exact_medians
from barmill.operators.series import symbol_window, expanding_window, trailing_window
from barmill.schemas import BAR_KEY
from barmill.sources.scratch import checkpoint_reliably

# A close that is back within this band around an earlier one undoes a jump.
_REBOUND_CONDITION = "{0} between 0.9 * {1} and 1.1 * {1}"
# Vendors report a split's date up to this many days off.
_SPLIT_TOLERANCE_DAYS = 7
# Dividends move the log ratio of a stored and a quoted close by less than this.
_LEVEL_TOLERANCE = 0.05


def price_jumps(bars: DataFrame, splits: DataFrame, factor: float = 1.3) -> DataFrame:
    """Moves by ``factor`` or more either way, told apart as split, spike, rebound or unexplained."""
    neighbours = {
        "prev_close": lag("close_price").over(symbol_window()),
        "two_back": lag("close_price", 2).over(symbol_window()),
        "next_close": lead("close_price").over(symbol_window()),
    }
    jumps = bars.withColumns(neighbours).filter(
        "close_price > 0 and prev_close > 0 "
        f"and greatest(close_price, prev_close) >= {factor}BD * least(close_price, prev_close)"
    )
    cause = f"""
        case when is_listed then 'split'
             when {_REBOUND_CONDITION.format("next_close", "prev_close")} then 'spike'
             when {_REBOUND_CONDITION.format("close_price", "two_back")} then 'rebound'
             else 'unexplained'
        end as cause"""
    listed = _with_listed_split_flag(jumps, splits, "trade_date", "trade_date")
    return listed.selectExpr("symbol", "trade_date", "prev_close", "close_price", cause)


def detect_implied_splits(
    bars: DataFrame, quotes: DataFrame, splits: DataFrame, factor: float = 1.2
) -> DataFrame:
    """Where the stored series changes its share basis, found without relying on the list of splits.

    The vendor restates all history after a split and the raw table does not, so the ratio of the
    two closes steps between ``last_old_date`` and ``trade_date``, the first day stored at the new price.
    A step counts if it is at least ``factor``, the ratio is level on both sides of it, and it is the
    stored close that jumps. Each bound allows for the rounding of the stored closes, however cheap.

    Beyond the last shared day the ratio is taken as 1, which reveals a split since the last load; its
    ``trade_date`` is null. ``is_listed`` is false for the splits that the list lacks or garbles.
    """
    closes = (
        filter_priced_quotes(quotes)
        .filter("close_px > 0")
        .select("ticker", "bar_time", "close_px", *RECENCY_COLUMNS)
    )
    vendor = get_latest_quotes(closes).selectExpr(
        "ticker as symbol", "trade_date", "ln(close_px) as quoted", "fetched_at"
    )
    half_tick = "if(close_price % 0.01 = 0, 0.005D, 0.00005D)"
    gaps = (
        bars.filter("close_price > 0")
        .join(vendor, BAR_KEY)
        .selectExpr(
            "*",
            "ln(close_price) - quoted as gap",
            f"-ln(1 - {half_tick} / close_price) as blur",
        )
    )

    def at(name: str, bars_on: int) -> Column:
        return lag(name, -bars_on, 0 if bars_on > 0 else None).over(symbol_window())

    changes = {
        "step": at("gap", 1) - col("gap"),
        "step_blur": col("blur") + at("blur", 1),
        "unevenness": F.abs(col("gap") - at("gap", -1))
        + F.abs(at("gap", 2) - at("gap", 1)),
        "outer_blur": at("blur", -1) + at("blur", 2),
        "move": coalesce(lead("quoted").over(symbol_window()) - col("quoted"), lit(0)),
        "next_date": lead("trade_date").over(symbol_window()),
    }
    steps = gaps.withColumns(changes).filter(
        f"abs(step) >= ln({factor}D) + step_blur and abs(move) < abs(step) / 2 "
        f"and unevenness < {_LEVEL_TOLERANCE}D + step_blur + outer_blur"
    )
    return _with_listed_split_flag(
        steps, splits, "trade_date", "coalesce(next_date, date(fetched_at))"
    ).selectExpr(
        "symbol",
        "trade_date as last_old_date",
        "next_date as trade_date",
        "exp(-step) as new_per_old_share",
        "is_listed",
    )


def price_streaks(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Runs of at least ``min_bars`` rising, falling or unchanged closes."""
    direction = "case when close_price > prev_close then 'up' when close_price < prev_close then 'down' else 'flat' end"
    moves = (
        bars.withColumn("prev_close", lag("close_price").over(symbol_window()))
        .filter("prev_close is not null")
        .withColumn("direction", expr(direction))
        .withColumn(
            "turns", ~equal_null("direction", lag("direction").over(symbol_window()))
        )
        .withColumn(
            "start_date",
            expr("max(if(turns, trade_date, null))").over(expanding_window()),
        )
    )
    runs = moves.groupBy("symbol", "start_date", "direction").agg(
        expr("max(trade_date) as end_date"),
        expr("int(count(*)) as bars"),
        expr("min_by(prev_close, trade_date) as from_close"),
        expr("max_by(close_price, trade_date) as to_close"),
    )
    return runs.filter(f"bars >= {min_bars}").selectExpr(
        "symbol",
        "start_date",
        "end_date",
        "direction",
        "bars",
        "from_close",
        "to_close",
    )


def volume_spikes(bars: DataFrame, frame: int = 30, factor: int = 3) -> DataFrame:
    """Bars that traded more than ``factor`` times the median volume of the ``frame`` bars before."""
    middle = f"slice(sort_array(earlier), {(frame + 1) // 2}, {2 - frame % 2})"
    twice_median = "cast(middle[0] as decimal(20,0)) + element_at(middle, -1)"
    return (
        bars.withColumn(
            "earlier", collect_list("volume").over(trailing_window(frame, skip=1))
        )
        # The generator keeps the filter below from sorting the frame once for each use.
        .selectExpr(
            "*",
            f"explode(if(size(earlier) = {frame}, array({middle}), null)) as middle",
        )
        .withColumn("twice_median", expr(twice_median))
        .filter(f"{factor} * twice_median < 2BD * volume and twice_median > 0")
        .withColumn("median_volume", expr("double(twice_median) / 2"))
        .selectExpr(
            "symbol",
            "trade_date",
            "volume",
            "median_volume",
            "volume / median_volume as volume_ratio",
        )
    )


def detect_crossovers(bars: DataFrame) -> DataFrame:
    """The bars on which the short moving average crosses the long one, once both frames are full."""
    signals = _with_crossover_signal(bars).filter("signal is not null")
    return signals.select(
        "symbol", "trade_date", "signal", "close_price", "ma_7d", "ma_30d"
    )


def evaluate_crossovers(
    bars: DataFrame, horizons: Sequence[int] = (5, 20, 60)
) -> DataFrame:
    """Per market, year, signal and horizon in bars: how often the signalled move came, and the median move."""
    later = {
        f"later_{n}": lead("close_price", n).over(symbol_window()) for n in horizons
    }
    outlooks = ", ".join(
        f"struct({n} as horizon, later_{n} as later)" for n in horizons
    )
    group = ["market", "signal_year", "signal", "horizon"]
    scored = checkpoint_reliably(
        _with_crossover_signal(bars)
        .withColumns(later)
        .filter("signal is not null")
        .select(
            "*",
            infer_market(),
            expr("year(trade_date) as signal_year"),
            expr(f"inline(array({outlooks}))"),
        )
        .filter("close_price > 0 and later > 0")
        .selectExpr(
            *group,
            "if(signal = 'bullish', later > close_price, later < close_price) as hit",
            "double(later) / double(close_price) as ratio",
        )
    )
    tallies = scored.groupBy(*group).agg(
        expr("count(*) as signals"), expr("count_if(hit) as hits")
    )
    return tallies.join(
        compute_exact_medians(scored, group, "ratio"), group
    ).withColumnRenamed("median", "median_ratio")


def _with_listed_split_flag(
    days: DataFrame, splits: DataFrame, first: str, last: str
) -> DataFrame:
    """Add whether a split of the symbol is listed for about the days from ``first`` to ``last``."""
    ex_dates = (
        clean_splits(splits)
        .groupBy("symbol")
        .agg(expr("collect_list(ex_date) as ex_dates"))
    )
    near = f"exists(ex_dates, day -> greatest(datediff({first}, day), datediff(day, {last})) <= {_SPLIT_TOLERANCE_DAYS})"
    return days.join(ex_dates, "symbol", "left").withColumn(
        "is_listed", expr(f"coalesce({near}, false)")
    )


def _with_crossover_signal(bars: DataFrame) -> DataFrame:
    signal = f"""
        case when bar_no <= {LONG_WINDOW_BARS} then null
             when spread > 0 and spread_before <= 0 then 'bullish'
             when spread < 0 and spread_before >= 0 then 'bearish'
        end"""
    return (
        with_daily_metrics(bars)
        .withColumn("spread", expr("ma_7d - ma_30d"))
        .withColumn("spread_before", lag("spread").over(symbol_window()))
        .withColumn("signal", expr(signal))
    )
