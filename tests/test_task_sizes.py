"""Tests that the partition count scales with input size, keeping rows per task bounded."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from barmill.operators import tasks
from barmill.operators.feed import find_duplicate_quotes
from barmill.operators.trends import year_range
from tests.rows import make_bars_df, make_input_df, make_quote, series, collect_tuples


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)


def max_rows_per_partition(df) -> int:
    return max(Counter(collect_tuples(df, "spark_partition_id()")).values())


@pytest.mark.parametrize("count", [600, 2400])
def test_duplicate_quotes_partition_size_is_bounded(spark, count):
    quotes = [
        make_quote(n, f"T{n // 2}", "2025-03-03", 1.0, "2025-03-04")
        for n in range(count)
    ]
    assert (
        max_rows_per_partition(
            find_duplicate_quotes(make_input_df(spark, "vendor_quotes", quotes))
        )
        < 100
    )


def test_skewed_key_split_across_partitions_has_exact_distinct_counts(spark):
    closes = [0.0, -0.0, 1.5, None, float("nan"), float("inf")]
    skewed_quotes = [
        make_quote(n, "POLLED", "2025-03-03", closes[n % 6], "2025-03-04")
        for n in range(300)
    ]
    null_key_quote = make_quote(300, None, None, 2.0, "2025-03-04")
    unique_quote = make_quote(301, "ONCE", "2025-03-03", 2.0, "2025-03-04")
    quotes_df = make_input_df(
        spark,
        "vendor_quotes",
        [*skewed_quotes, *skewed_quotes, null_key_quote, null_key_quote, unique_quote],
    )
    assert collect_tuples(find_duplicate_quotes(quotes_df)) == [
        (None, None, 2, 1, 1),
        ("POLLED", date(2025, 3, 3), 600, 300, 2),
    ]


@pytest.mark.parametrize("symbols", [200, 800])
def test_rolling_high_low_partition_size_is_bounded(spark, symbols):
    bars_df = make_bars_df(spark, *(series(f"S{n}", [1, 3, 2]) for n in range(symbols)))
    assert max_rows_per_partition(year_range(bars_df)) < 200
