"""Tests that loads, merges and lookups scan only relevant data, and that refreshes do not shuffle stored bars."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from barmill.operators.similarity import similar_symbols
from barmill.plans.load import append_files
from barmill.plans.merge import merge_daily
from barmill.plans.transform import refresh_daily, run_transform
from barmill.queries.settings import create_loadable_warehouse, create_scratch_warehouse
from barmill.sources.bucketed import BucketedTable
from barmill.sources.inputs import Inputs
from barmill.sources.layout import (
    MONTHLY_PARTITIONING_MIN_ROWS,
    TableStats,
    PartitionLayout,
    compute_bucket_count,
)
from barmill.streaming.monitors import keep_restatement_alerts
from barmill.streaming.replay import replay
from tests.comparing import assert_same_rows
from tests.executed import executed_nodes, find_table_scans, find_exchanges
from tests.rows import (
    RUN_TIME,
    make_bar,
    make_bars_df,
    make_csv_line,
    csv_text,
    make_input_df,
    make_quote,
    make_raw_df,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(set_setting):
    set_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_setting("spark.sql.maxMetadataStringLength", "1000")


@pytest.fixture
def live(spark, sample_dir):
    """Return a warehouse with the sample bars (through February 2025) in two buckets."""
    return create_loadable_warehouse(spark, sample_dir)


def get_scanned_periods(nodes: list[str]) -> set[int]:
    filters = (
        re.search("PartitionFilters: .*", scan)[0] for scan in find_table_scans(nodes)
    )
    return {
        int(period)
        for text in filters
        for period in re.findall(r"(?<![#\w-])\d{6}\b", text)
    }


def test_load_scans_only_keys_of_affected_months_without_shuffling_them(spark, live):
    lines = [
        make_csv_line(symbol, day, 5)
        for symbol in ("ZQINDEX", "NEW", "NEWER")
        for day in ("2025-02-20", "2025-02-24")
    ]
    max_id = live.raw.extent().highest_id
    with executed_nodes(spark) as nodes:
        append_files(
            make_input_df(
                spark, "landing_files", [("A_raw_1.csv", RUN_TIME, csv_text(*lines))]
            ),
            live.raw,
            RUN_TIME,
        )

    assert get_scanned_periods(nodes) == {202502}
    assert all(
        "Bucketed: true" in scan and "struct<trade_date:date,symbol:string>" in scan
        for scan in find_table_scans(nodes)
    )
    assert find_exchanges(nodes, "offered") and not find_exchanges(nodes, "known")
    assert collect_tuples(
        live.raw.read().filter(f"id > {max_id}"), "count(distinct id)"
    ) == [(5,)]


def test_refresh_and_checks_do_not_shuffle_bucketed_bars(spark, live):
    with executed_nodes(spark) as nodes:
        run_transform(live.raw, live.marts, RUN_TIME)
    assert find_exchanges(nodes, "rows_before") and not find_exchanges(
        nodes, "trade_date"
    )
    assert not any("Python" in node or "Arrow" in node for node in nodes)


def test_refresh_shuffles_unbucketed_bars_once(spark, sample_dir, set_setting):
    set_setting("spark.sql.adaptive.enabled", "false")
    warehouse = create_scratch_warehouse(spark, sample_dir)
    with executed_nodes(spark) as nodes:
        refresh_daily(warehouse.raw, warehouse.marts, RUN_TIME)
    assert len(find_exchanges(nodes, "trade_date")) == 1


def test_single_day_merge_rewrites_one_month_without_merge_on_read(spark, live):
    mart = live.marts.daily
    refresh_daily(live.raw, live.marts, RUN_TIME)
    folders_before = set(mart.head().folders)
    with executed_nodes(spark) as merge_nodes:
        merge_daily(
            mart, make_bars_df(spark, [make_bar("ZQINDEX", "2025-02-24", 5)]), RUN_TIME
        )
    assert get_scanned_periods(merge_nodes) == {202500, 202502}
    assert [
        folder.partition("/")[2] for folder in folders_before ^ set(mart.head().folders)
    ] == ["period=202502"] * 2
    assert [uri.rpartition("/")[2] for uri in mart.folder.superseded()] == [
        "period=202502"
    ]

    with executed_nodes(spark) as read_nodes:
        assert (
            len(mart.read().toArrow())
            == mart.extent().rows
            == live.raw.extent().rows + 1
        )
    assert not any(re.match(r"\w*(Join|Exchange)", node) for node in read_nodes)


def test_restatement_stream_scans_only_months_in_micro_batch(spark, live, tmp_path):
    feed_df = make_input_df(
        spark,
        "vendor_quotes",
        [make_quote(1, "ZQINDEX", "2025-02-20", 0.5, "2025-03-03")],
    )
    with executed_nodes(spark) as nodes:
        alerts = replay(
            feed_df,
            "quote_id",
            partial(keep_restatement_alerts, raw=live.raw, path=str(tmp_path)),
            batches=1,
        )
    assert get_scanned_periods(nodes) == {202502} and alerts.read().count() == 1


def test_lookups_prune_to_one_bucket_or_partition(spark, live, sample_dir):
    bars_df = Inputs(spark, sample_dir).bars
    day = date(2024, 6, 28)
    with executed_nodes(spark) as date_lookup_nodes:
        assert_same_rows(
            live.raw.lookup(first=day, last=day).drop("source_file"),
            bars_df.filter(f"trade_date = '{day}'"),
        )
    assert get_scanned_periods(date_lookup_nodes) == {202400}

    # Corrupt the other bucket's files so the lookup fails if it opens any of them.
    other_bucket = spark.sql("select 1 - pmod(hash('ZQINDEX'), 2)").first()[0]
    other_files = list(
        Path(live.raw.folder.uri.removeprefix("file:")).rglob(
            f"part-*_0000{other_bucket}.*"
        )
    )
    for path in other_files:
        path.write_text("not Parquet")
    assert other_files
    assert_same_rows(
        live.raw.lookup("ZQINDEX").drop("source_file"),
        bars_df.filter("symbol = 'ZQINDEX'"),
    )


def test_compacted_file_count_is_independent_of_load_count(
    spark, live, warehouse, sample_dir
):
    def count_files(table: BucketedTable) -> int:
        return sum(
            len(list(Path(uri.removeprefix("file:")).glob("*.parquet")))
            for uri in table.folder.current()
        )

    for load_index in range(4):
        warehouse.raw.append(live.raw.read().filter(f"id % 4 = {load_index}"))
    assert count_files(warehouse.raw) > count_files(live.raw)
    warehouse.compact()
    assert count_files(warehouse.raw) == count_files(live.raw) <= 16
    assert_same_rows(warehouse.raw.read(), live.raw.read())


def test_failed_compaction_leaves_table_readable(spark, warehouse, monkeypatch):
    for day in ("2024-01-02", "2024-01-03"):
        warehouse.raw.append(make_raw_df(spark, [make_bar("AAA", day, 1)]))
    monkeypatch.setattr(TableStats, "of", None)
    with pytest.raises(TypeError):
        warehouse.compact()
    assert warehouse.raw.read().count() == 2


def test_table_is_rebucketed_after_growth(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), "name string, day date", ["name", "day"], "day"
    )
    df = spark.range(70_000).selectExpr(
        "string(id) as name", "date_add('2024-01-01', int(id % 90)) as day"
    )
    table.append(df.filter("name = '0'"))
    assert table.layout() == PartitionLayout(1, 202401)
    table.upsert(df)
    assert (table.layout(), table.read().count(), table.lookup("0").count()) == (
        PartitionLayout(4, 202403),
        70_000,
        1,
    )


def test_layout_scales_with_table_size():
    assert [
        compute_bucket_count(row_count)
        for row_count in (0, 280_000, 28 * 10**6, 25 * 10**11)
    ] == [1, 8, 64, 65_536]
    small_layout, large_layout = (
        PartitionLayout.fitting(TableStats(Counter({202312: row_count, 202403: 1})))
        for row_count in (10, MONTHLY_PARTITIONING_MIN_ROWS)
    )
    months = [202312, 202402, 202403, 202501]
    assert list(map(small_layout.period_of, months)) == [202300, 202400, 202403, 202501]
    assert list(map(large_layout.period_of, months)) == months


def test_similarity_search_explodes_lsh_bands_once(spark, sample_dir, set_setting):
    set_setting("spark.sql.adaptive.enabled", "false")
    with executed_nodes(spark) as nodes:
        similar_symbols(Inputs(spark, sample_dir).bars).collect()
    assert (
        len([node for node in nodes if node.startswith("Generate") and "mask#" in node])
        == 1
    )
    assert not any(re.match("Broadcast|Cartesian", node) for node in nodes)
