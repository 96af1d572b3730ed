"""Tests for the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest

from barmill.operators.joins import broadcast_if_small
from barmill.operators.landing import filter_accepted_bars, validate_lines
from barmill.queries.catalog import QUERIES
from barmill.sources.inputs import Inputs


@pytest.fixture
def plan_of(spark, sample_dir, capsys, set_setting):
    """Return a function that gets the physical plan of a named query or DataFrame, with auto-broadcast disabled."""
    set_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(query) -> str:
        (
            QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_landing_lines_are_split_once_and_not_shuffled_for_validation(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        filter_accepted_bars(
            validate_lines(Inputs(spark, sample_dir).landing_files)
        ).filter("volume > 0")
    )
    assert (count_shuffles(plan), plan.count("split(record")) == (1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "best_days",
        "bull_bear_phases",
        "exponential_averages",
        "ma_crossover",
        "max_drawdown",
        "period_bars",
        "price_streaks",
        "robust_volatility",
        "trailing_returns",
        "volume_spikes",
        "year_range",
        "yearly_risk",
    ],
)
def test_per_symbol_queries_use_one_scan_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert "ingested_at" not in plan


@pytest.mark.parametrize(
    "name", ["daily_preview", "latest_raw_sample", "symbol_date_range"]
)
def test_symbol_filter_is_pushed_down_to_scan(plan_of, name):
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(symbol,ZQINDEX\)", plan_of(name))


def test_broadcast_if_small_respects_size_limit(spark, plan_of):
    lookup_df = spark.range(1000).selectExpr("id", "repeat('x', 100) as name")
    assert "Broadcast" in plan_of(
        spark.range(10).join(broadcast_if_small(lookup_df, max_bytes=200_000), "id")
    )
    assert "Broadcast" not in plan_of(
        spark.range(10).join(broadcast_if_small(lookup_df, max_bytes=100_000), "id")
    )


@pytest.mark.parametrize("name", ["daily_top_movers", "watchlist_snapshot"])
def test_rank_limits_apply_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_totals",
        "extract_watchlist",
        "monthly_sector_ranks",
        "peer_correlations",
        "price_jumps",
        "restated_history",
        "sector_index",
        "similar_symbols",
        "split_adjusted_bars",
        "vendor_raw_reconciliation",
    ],
)
def test_large_tables_avoid_broadcast_cartesian_and_single_partition_plans(
    plan_of, name
):
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan_of(name))
