"""Helpers for per-symbol time series.

Stored bars have one row per symbol and day, so a symbol has at most 366 rows per
year regardless of table size. This makes it safe to partition windows by symbol or
to collect a symbol's history into an array. The vendor feed has no such bound and is
deduplicated to one row per ticker and day before it reaches these helpers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, expr, lag, lit

from barmill.functions.exact import to_units

# Log returns beyond this magnitude are mostly stock splits or data errors, so models cap them.
RETURN_CAP = 0.2


def symbol_window(*partition_columns: str) -> WindowSpec:
    """Return a per-symbol window ordered by date. ``partition_columns`` names the input's existing partition keys."""
    return Window.partitionBy(*partition_columns, "symbol").orderBy("trade_date")


def trailing_window(window_size: int, skip: int = 0) -> WindowSpec:
    """Return a per-symbol window of ``window_size`` bars, ending ``skip`` bars before the current row."""
    return symbol_window().rowsBetween(1 - window_size - skip, -skip)


def expanding_window(skip: int = 0) -> WindowSpec:
    """Return a per-symbol window from the first bar to ``skip`` bars before the current row."""
    return symbol_window().rowsBetween(Window.unboundedPreceding, -skip)


def trailing_sum(value_expr: str, window_size: int, skip: int = 0) -> Column:
    """Sum a SQL expression over :func:`trailing_window`, returning 0 if there are no values.

    A sliding frame is re-aggregated for every row. This subtracts two cumulative sums
    instead, which is accurate enough for doubles of small magnitude.
    """
    total = expr(f"sum({value_expr})")
    zero = lit(0)
    return coalesce(total.over(expanding_window(skip)), zero) - coalesce(
        total.over(expanding_window(skip + window_size)), zero
    )


def with_log_return(bars: DataFrame) -> DataFrame:
    """Add ``log_return``: ln(close / previous close), null unless both are positive."""
    # Integer units are exactly representable as doubles, so equal price ratios give identical returns.
    return (
        bars.withColumn("_close", to_units("close_price"))
        .withColumn("_before", lag("_close").over(symbol_window()))
        .withColumn(
            "log_return",
            expr("if(_close > 0 and _before > 0, ln(_close / _before), null)"),
        )
        .drop("_close", "_before")
    )


def compute_log_returns(bars: DataFrame) -> DataFrame:
    """Return ``symbol``, ``trade_date`` and ``log_return`` for bars with a non-null return."""
    returns = with_log_return(bars).filter("log_return is not null")
    return returns.select("symbol", "trade_date", "log_return")


def compute_capped_returns(bars: DataFrame) -> DataFrame:
    """Clip the result of :func:`compute_log_returns` to ``[-RETURN_CAP, RETURN_CAP]``."""
    capped_expr = f"greatest(-{RETURN_CAP}D, least({RETURN_CAP}D, log_return))"
    return compute_log_returns(bars).withColumn("log_return", expr(capped_expr))


def collect_series(df: DataFrame, *columns: str) -> DataFrame:
    """Collect ``trade_date`` and ``columns`` into one ``series`` array per symbol, sorted by date ascending."""
    struct_expr = f"struct(trade_date, {', '.join(columns)})"
    return df.groupBy("symbol").agg(
        expr(f"sort_array(collect_list({struct_expr})) as series")
    )


def build_return_vectors(returns: DataFrame, min_returns: int) -> DataFrame:
    """Build ``days`` (since the Unix epoch) and ``returns`` arrays per symbol with at least ``min_returns`` returns."""
    series = collect_series(returns, "unix_date(trade_date) as day", "log_return")
    return series.filter(f"size(series) >= {min_returns}").selectExpr(
        "symbol", "series.day as days", "series.log_return as returns"
    )


def to_dense_returns(
    vectors: pa.Table | pa.RecordBatch, fill: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Convert :func:`build_return_vectors` rows within a task to their distinct days and a symbol-by-day matrix."""
    days, column_indices = np.unique(
        pc.list_flatten(vectors["days"]).to_numpy(), return_inverse=True
    )
    row_indices = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["days"]).to_numpy()
    )
    matrix = np.full((vectors.num_rows, len(days)), fill)
    matrix[row_indices, column_indices] = pc.list_flatten(vectors["returns"]).to_numpy()
    return days, matrix


def rebatch_by_symbol(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a task's rows so that no symbol is split across batches. Input must be sorted by ``symbol``."""
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        symbols = table["symbol"]
        last_symbol = batch["symbol"][-1]
        split_index = pc.index(
            (
                pc.equal(symbols, last_symbol)
                if last_symbol.is_valid
                else symbols.is_null()
            ),
            True,
        ).as_py()
        if split_index:
            yield table.slice(0, split_index)
        pending_batches = table.slice(split_index).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def slice_batches(
    batches: Iterable[pa.RecordBatch], symbols: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into slices that each fit in memory as a dense matrix."""
    for batch in batches:
        for offset in range(0, batch.num_rows, symbols):
            yield batch.slice(offset, symbols)
