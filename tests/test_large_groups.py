"""Tests that splitting large or skewed groups across tasks matches the single-task result."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, desc, expr, median, rank, row_number

from barmill.operators.components import connected_components
from barmill.operators.correlation import comovement_clusters, peer_correlations
from barmill.operators.feed import (
    find_hot_tickers,
    filter_priced_quotes,
    with_stored_close,
)
from barmill.operators.joins import find_new_bar_keys, filter_to_batch_range
from barmill.operators.numbering import (
    RANGE_NO,
    generate_unique_ids,
    number_rows,
    rows_before,
)
from barmill.operators.ranking import compute_exact_medians, with_rank
from barmill.operators.revisions import build_revision_history
from barmill.operators.tiles import TILE_KEY, replicate_to_tiles
from barmill.queries.sql import load_statements
from barmill.sources.inputs import Inputs
from barmill.sources.scratch import checkpoint_reliably
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    make_bar,
    make_bars_df,
    make_input_df,
    make_quote,
    series,
    collect_tuples,
)


def test_range_partitioned_numbering_matches_global_window(spark):
    name_expr = "concat(chr(32 + id % 200), if(id % 3 = 0, '', string(id % 7)))"
    df = spark.range(3000).selectExpr(f"{name_expr} as name", "id as n")
    numbered_df = number_rows(df, ["name", "n"], rows_per_range=130)
    assert numbered_df.select(RANGE_NO).distinct().count() == 24
    expected_df = df.withColumn(
        "id", row_number().over(Window.orderBy("name", "n")).cast("bigint")
    )
    assert_same_rows(numbered_df.drop(RANGE_NO), expected_df)
    expected_offsets_df = expected_df.groupBy("name").agg(
        expr("min(id) - 1 as rows_before")
    )
    assert_same_rows(
        rows_before(df, "name", 3000, rows_per_range=130), expected_offsets_df
    )


def test_generated_ids_are_unique_and_nearly_contiguous_above_offset(spark):
    df = checkpoint_reliably(spark.range(0, 1000, 1, 7))
    ids_df = df.select(generate_unique_ids(df, above=50).alias("n"))
    assert collect_tuples(ids_df, "count(distinct n)", "min(n)", "max(n) < 1060") == [
        (1000, 51, True)
    ]


def test_filters_stored_bars_to_batch_range_and_finds_new_keys(spark):
    stored_df = make_bars_df(spark, series("AAA", range(5)), series("BBB", range(5)))
    batch_df = make_bars_df(
        spark,
        [
            make_bar("AAA", "2024-01-02", 1),
            make_bar("AAA", "2024-01-04", 1),
            make_bar("CCC", "2024-01-01", 1),
        ],
    )
    filtered_df = filter_to_batch_range(stored_df, batch_df, "symbol", buckets=2)
    assert collect_tuples(filtered_df, "symbol", "day(trade_date)") == [
        ("AAA", 2),
        ("AAA", 3),
        ("AAA", 4),
    ]
    assert collect_tuples(
        find_new_bar_keys(batch_df.union(batch_df), stored_df, "symbol"),
        "symbol",
        "day(trade_date)",
    ) == [("CCC", 1)]


@pytest.mark.parametrize("crowded_rows", [100, 10_000])
def test_banded_rank_matches_window_rank(spark, crowded_rows):
    df = spark.range(4000).selectExpr(
        "id", "id % 3 as part", "bigint(hash(id) % 300) * (id % 2) * 9973 as score"
    )
    window = Window.partitionBy("part")
    expected_df = df.select(
        "id", rank().over(window.orderBy(desc("score"))), count("*").over(window)
    )
    assert collect_tuples(
        with_rank(df, ["part"], "score", crowded_rows), "id", "rank", "group_size"
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_across_group_sizes(spark, accuracy):
    small_groups_df = spark.range(1, 70).selectExpr(
        "id as part", "explode(sequence(1, id)) as n"
    )
    large_groups_df = spark.range(0, 60_001, 1, 9).selectExpr(
        "100 + id % 2 as part", "id as n"
    )
    df = small_groups_df.union(large_groups_df).selectExpr(
        "part", "double(hash(part, n) % if(part % 3 = 0, 3, 100000)) as value"
    )
    expected_df = df.groupBy("part").agg(median("value").alias("median"))
    assert_same_rows(
        compute_exact_medians(df, ["part"], "value", accuracy), expected_df
    )


def test_tile_size_is_bounded_for_skewed_group(spark):
    members_df = spark.range(3000).selectExpr(
        "string(id) as symbol", "if(id < 1000, -1, id div 5) as team"
    )
    tile_sizes_df = (
        replicate_to_tiles(members_df, ["team"], block_size=100)
        .groupBy("team", *TILE_KEY)
        .count()
    )
    assert collect_tuples(
        tile_sizes_df, "count_if(team = -1)", "count_if(team >= 0)", "max(count) < 260"
    ) == [(55, 400, True)]


@pytest.mark.parametrize("operator", [peer_correlations, comovement_clusters])
def test_tiling_peer_groups_preserves_all_pairs(spark, data_dir, operator):
    inputs = Inputs(spark, data_dir)
    expected = run_sql(load_statements()[operator.__name__], data_dir)
    assert_same_rows(operator(inputs.bars, inputs.sectors, block_size=2), expected)


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(3).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (999, 200),
    ]
    expected = [
        *((node, 0) for node in range(1, 150)),
        *((node, 200) for node in (*range(201, 300), 999)),
    ]
    assert (
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


def test_stored_close_skew_join_matches_regular_join(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    priced_df = filter_priced_quotes(inputs.quotes)
    assert ("ZQINDEX",) in collect_tuples(find_hot_tickers(priced_df, 2000), "ticker")
    assert_same_rows(
        with_stored_close(priced_df, inputs.bars, hot_rows=2000),
        with_stored_close(priced_df, inputs.bars),
    )


def test_hot_ticker_count_is_not_capped(spark):
    assert (
        find_hot_tickers(
            spark.range(3000).selectExpr("string(id % 1000) as ticker"), 2
        ).count()
        == 1000
    )


def test_splitting_hot_ticker_preserves_revision_history(spark):
    rng = random.Random(5)
    rows = []
    close = 1.0
    volume = None
    for quote_id in range(1500):
        if rng.random() < (0.6 if quote_id % 400 < 200 else 0.02):
            close = rng.choice([1.0, 2.0])
            volume = rng.choice([None, 7])
        fetched_at = f"2025-03-03 1{quote_id // 600}:{quote_id % 600 // 10:02d}:{quote_id % 10 // 3:02d}"
        ticker = rng.choice(["HOT"] * 9 + ["COLD"])
        day = rng.choice(["2025-03-02"] + ["2025-03-03"] * 5)
        rows += [
            make_quote(quote_id, ticker, day, close, fetched_at, volume=volume)
        ] * rng.choice([1, 1, 3])
    feed_df = make_input_df(spark, "vendor_quotes", rows)
    same_timestamp_df = feed_df.withColumn(
        "fetched_at", expr("timestamp_ntz'2025-03-03 10:00:00'")
    )
    for quotes_df in (feed_df, same_timestamp_df):
        assert_same_rows(
            build_revision_history(quotes_df, hot_rows=300),
            build_revision_history(quotes_df),
        )
