"""Tests for bucket-wise compaction and refresh of a growing table."""

from __future__ import annotations

import re

import pytest

from barmill.operators.marts import daily_mart_rows
from barmill.plans.transform import refresh_daily
from tests.comparing import assert_same_rows
from tests.executed import executed_nodes, find_exchanges
from tests.rows import RUN_TIME, make_raw_df, series


@pytest.fixture(params=[(2, 2), (480, 4)], ids=["same buckets", "more buckets"])
def grown(request, spark, warehouse, set_setting):
    """Return a warehouse with two loads in a two-bucket raw table, and the expected bucket count for its size."""
    set_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    num_symbols, expected_buckets = request.param
    warehouse.raw.append(
        make_raw_df(spark, *(series(f"A{n}", range(1, 101)) for n in range(160))),
        vetted=True,
    )
    warehouse.raw.append(
        make_raw_df(
            spark, *(series(f"S{n}", range(1, 101)) for n in range(num_symbols))
        ),
        vetted=True,
    )
    assert warehouse.raw.layout().buckets == 2
    return warehouse, expected_buckets


def test_compaction_writes_one_file_per_period_and_bucket_without_shuffling_bars(
    spark, grown
):
    warehouse, expected_buckets = grown
    raw = warehouse.raw
    before_df = warehouse.raw.read()
    with executed_nodes(spark) as nodes:
        raw.compact()
    assert not find_exchanges(nodes, "close_price")
    assert raw.layout().buckets == expected_buckets
    assert len(raw.scan(raw.head().folders).inputFiles()) == 2 * expected_buckets
    assert_same_rows(raw.read(), before_df)
    assert raw.lookup("S1").count() == 100
    assert (
        spark.conf.get("spark.sql.sources.bucketing.autoBucketedScan.enabled") == "true"
    )


def test_refresh_avoids_bar_shuffle_and_extra_sort_on_write(spark, grown):
    warehouse, expected_buckets = grown
    with executed_nodes(spark) as nodes:
        refresh_daily(warehouse.raw, warehouse.marts, RUN_TIME)
    assert not find_exchanges(nodes, "close_price")
    assert not any(
        re.match(r"Sort\b.*\n.*\nArguments: \[period#", node) for node in nodes
    )
    assert warehouse.marts.daily.layout().buckets == expected_buckets
    assert_same_rows(
        warehouse.marts.daily.read(), daily_mart_rows(warehouse.raw.read(), RUN_TIME)
    )
    assert warehouse.marts.daily.lookup("S1").count() == 100
