"""Tests that exponential averages are computed in Arrow batches, even when a symbol's history spans batches."""

from __future__ import annotations

import pyarrow as pa
import pytest

from barmill.operators.series import rebatch_by_symbol
from barmill.operators.trends import exponential_averages
from tests.executed import executed_nodes
from tests.rows import make_bars_df, series, collect_tuples


def test_rebatch_yields_each_symbol_history_once_complete():
    symbol_batches = [[None, None], [None, "A"], [], ["A", "A"], ["B", "C"], ["C"]]
    batches = (
        pa.record_batch({"symbol": pa.array(symbols, pa.string())})
        for symbols in symbol_batches
    )
    rebatched = [batch["symbol"].to_pylist() for batch in rebatch_by_symbol(batches)]
    assert rebatched == [[None] * 3, ["A", "A", "A", "B"], ["C", "C"]]


def test_ema_continues_across_batches_without_collect_list(spark, set_setting):
    set_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    bars_df = make_bars_df(
        spark, *(series(f"S{n}", [8 + n, 16 + n, 2 + n, 24 + n]) for n in range(9))
    )
    with executed_nodes(spark) as nodes:
        rows = collect_tuples(
            exponential_averages(bars_df), "symbol", "trade_date", "ema_7"
        )
    assert [row[2] for row in rows] == pytest.approx(
        [ema + n for n in range(9) for ema in (8, 10, 8, 12)]
    )
    assert not any("collect_list" in node for node in nodes)
