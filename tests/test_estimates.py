"""Tests that sketches and the similarity search stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from barmill.operators import similarity
from barmill.operators.feed import estimate_feed_cardinality
from barmill.queries.audits import approx_feed_cardinality
from barmill.queries.markets import similar_symbols
from barmill.queries.series import approx_return_quantiles
from barmill.queries.sql import load_statements
from barmill.sources.inputs import Inputs
from tests.comparing import run_sql, run_sql_as_tuples
from tests.histories import returns_to_prices, build_return_matrix
from tests.rows import make_bars_df, series, collect_tuples


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Use the largest sample instead of the default one, since sketches are exact on small inputs."""
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_feed_cardinality_is_within_five_percent(spark, data_dir):
    keys_by_day = defaultdict(list)
    for day, *bar_key in run_sql_as_tuples(
        "SELECT fetched_at::DATE, ticker, bar_time::DATE FROM vendor_quotes", data_dir
    ):
        keys_by_day[day].append(tuple(bar_key))

    actual = collect_tuples(approx_feed_cardinality(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, len(keys_by_day[day])) for day in sorted(keys_by_day)
    ]
    cumulative_keys = set()
    for day, _, *estimates in actual:
        daily_keys = {bar_key for bar_key in keys_by_day[day] if None not in bar_key}
        cumulative_keys |= daily_keys
        tickers = {ticker for ticker, _ in daily_keys}
        assert estimates == pytest.approx(
            [len(tickers), len(daily_keys), len(cumulative_keys)], rel=0.05, abs=2
        )


def test_cardinality_estimates_ignore_duplicates_and_row_order(spark, data_dir):
    feed_df = Inputs(spark, data_dir).quotes
    expected_df = estimate_feed_cardinality(feed_df.coalesce(1))
    actual_df = estimate_feed_cardinality(feed_df.union(feed_df).repartition(5))
    assert collect_tuples(expected_df.drop("deliveries")) == collect_tuples(
        actual_df.drop("deliveries")
    )


def test_return_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in (
        run_sql(load_statements()["daily_return"], data_dir)
        .drop_null()
        .sort_by("daily_return_pct")
        .to_pylist()
    ):
        for month in (None, row["trade_date"].replace(day=1)):
            groups["IN" if row["symbol"].endswith(".NS") else "US", month].append(
                row["daily_return_pct"]
            )

    actual = collect_tuples(approx_return_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for market, month, count, *estimates in actual:
        returns = groups[market, month]
        assert count == len(returns) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), estimates):
            lower_rank = bisect_left(returns, estimate)
            upper_rank = bisect_right(returns, estimate)
            assert (
                lower_rank < upper_rank
                and upper_rank >= (quantile - 0.002) * count
                and lower_rank <= (quantile + 0.002) * count
            )


def assert_finds_similar_pairs(actual, symbols: list[str], returns: np.ndarray) -> None:
    with np.errstate(invalid="ignore"):
        unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    expected = {
        (symbols[a], symbols[b]): cosines[a, b]
        for a, b in zip(*np.nonzero(np.triu(cosines >= 0.9, 1)))
    }
    actual = collect_tuples(actual)
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected) > 0
    assert [score for *_, score in actual] == pytest.approx(
        [expected[row[:2]] for row in actual]
    )


def test_similar_symbols_match_brute_force_pairs(spark, data_dir):
    symbols, _, returns = build_return_matrix(data_dir)
    assert_finds_similar_pairs(similar_symbols(spark, data_dir), symbols, returns)


def test_similarity_search_finds_borderline_pairs_and_large_duplicate_groups(spark):
    rng = np.random.default_rng(4)
    base_returns = rng.normal(0, 0.02, (151, 80))
    borderline = np.repeat(base_returns[:150], 2, axis=0) + rng.normal(
        0, 0.006, (300, 80)
    )
    near_duplicates = base_returns[150] + rng.normal(0, 0.001, (20, 80))
    closes = [
        returns_to_prices(returns)
        for returns in (*borderline, *near_duplicates, *[base_returns[150]] * 30)
    ]
    symbols = [f"S{n:03d}" for n in range(len(closes))]
    pairs_df = similarity.similar_symbols(
        make_bars_df(spark, *map(series, symbols, closes)), block_size=8
    )
    assert_finds_similar_pairs(pairs_df, symbols, np.diff(np.log(closes)))
