"""Tests for mart metrics against hand-computed values, and for the jobs that write and validate the marts."""

from __future__ import annotations

import logging
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import desc, expr

from barmill.operators.marts import (
    daily_mart_rows,
    monthly_mart_rows,
    compute_monthly_metrics,
    with_daily_metrics,
)
from barmill.operators.quality import (
    run_load_checks,
    run_mart_checks,
    with_overall_check,
)
from barmill.operators.reports import best_days
from barmill.plans import transform
from barmill.plans.merge import merge_corrections, merge_daily, merge_monthly
from barmill.plans.transform import refresh_daily, run_transform, strict_refresh
from barmill.schemas import DAILY_COLUMNS, DAILY_METRICS, MONTHLY_COLUMNS
from barmill.sources.versions import VersionedFolder
from tests.comparing import assert_same_rows
from tests.rows import (
    RUN_TIME,
    make_bar,
    make_bars_df,
    make_input_df,
    make_quote,
    make_raw_df,
    series,
    collect_tuples,
)

SAMPLE_BARS = [
    *series("AAA", [100, 102, 101, 105, 104, 110, 108, 108, 112.5], date(2024, 1, 29)),
    make_bar("BBB.NS", "2024-01-31", 3200, 3_000_000_000),
    make_bar("BBB.NS", "2024-02-29", 3200.04, 3_000_000_000),
    make_bar("BBB.NS", "2024-04-01", 3000, 0),
    make_bar("CCC", "2024-02-01", 50),
]


def collect_as_strings(df, *columns: str) -> list[str]:
    column_exprs = ", ".join(f"coalesce(string({name}), '-')" for name in columns)
    return [
        text for _, text in collect_tuples(df, "id", f"concat_ws(' ', {column_exprs})")
    ]


def append_bars(spark, warehouse, *bar_groups) -> None:
    warehouse.raw.append(make_raw_df(spark, *bar_groups))


def get_failed_checks(checks_df) -> dict[str, int]:
    return dict(
        collect_tuples(checks_df.filter("not passed"), "check_name", "observed")
    )


def test_daily_metrics(spark):
    assert collect_as_strings(
        daily_mart_rows(make_bars_df(spark, SAMPLE_BARS[::-1]), RUN_TIME),
        "id",
        "symbol",
        *DAILY_METRICS,
    ) == [
        "1 AAA - 100.0000 100.0000 0.000000",
        "2 AAA 2.0000 101.0000 101.0000 1.000000",
        "3 AAA -0.9804 101.0000 101.0000 0.816497",
        "4 AAA 3.9604 102.0000 102.0000 1.870829",
        "5 AAA -0.9524 102.4000 102.4000 1.854724",
        "6 AAA 5.7692 103.6667 103.6667 3.299832",
        "7 AAA -1.8182 104.2857 104.2857 3.410668",
        "8 AAA 0.0000 105.4286 104.7500 3.110220",
        "9 AAA 4.1667 106.9286 105.6111 3.589952",
        "10 BBB.NS - 3200.0000 3200.0000 0.000000",
        "11 BBB.NS 0.0013 3200.0200 3200.0200 0.020000",
        "12 BBB.NS -6.2512 3133.3467 3133.3467 94.290334",
        "13 CCC - 50.0000 50.0000 0.000000",
    ]


def test_window_frames_slide_once_full(spark):
    metrics = collect_as_strings(
        daily_mart_rows(make_bars_df(spark, series("AAA", range(1, 36))), RUN_TIME),
        *DAILY_METRICS,
    )
    assert [metrics[n - 1] for n in (7, 8, 30, 31)] == [
        "16.6667 4.0000 4.0000 2.000000",
        "14.2857 5.0000 4.5000 2.000000",
        "3.4483 27.0000 15.5000 2.000000",
        "3.3333 28.0000 16.5000 2.000000",
    ]


def test_monthly_metrics(spark):
    columns = [
        "month_start",
        "avg_close_price",
        "monthly_return_pct",
        "total_volume",
        "trading_days",
    ]
    assert collect_as_strings(
        monthly_mart_rows(make_bars_df(spark, SAMPLE_BARS), RUN_TIME),
        "symbol",
        *columns,
    ) == [
        "AAA 2024-01-01 101.0000 1.0000 300 3",
        "AAA 2024-02-01 107.9167 7.1429 600 6",
        "BBB.NS 2024-01-01 3200.0000 0.0000 3000000000 1",
        "BBB.NS 2024-02-01 3200.0400 0.0000 3000000000 1",
        "BBB.NS 2024-04-01 3000.0000 0.0000 0 1",
        "CCC 2024-02-01 50.0000 0.0000 100 1",
    ]


def test_two_decimal_return_avoids_double_rounding(spark):
    bars_df = make_bars_df(spark, series("AAA", [200.01, 200.02]))
    assert collect_tuples(with_daily_metrics(bars_df), "string(daily_return_pct)") == [
        (None,),
        ("0.0050",),
    ]
    assert [row.daily_return_pct for row in best_days(bars_df).collect()] == [0, None]


def test_transform_reports_counts_checks_and_previews(spark, warehouse):
    append_bars(spark, warehouse, SAMPLE_BARS)
    report = run_transform(warehouse.raw, warehouse.marts, RUN_TIME)
    assert (
        report.daily_rows,
        report.monthly_rows,
        report.passed,
        report.checks.count(),
    ) == (13, 6, True, 7)
    assert [
        (row.symbol, row.trade_date.day) for row in report.daily_preview.take(2)
    ] == [("AAA", 8), ("AAA", 7)]
    assert report.monthly_preview.first().month_start == date(2024, 4, 1)


def test_failed_checks_and_company_renames_log_warnings_without_raising(
    spark, warehouse, caplog
):
    append_bars(
        spark,
        warehouse,
        series("AAA", [0, 5]),
        [make_bar("AAA", "2024-01-09", 6, company_name="Renamed")],
    )
    with caplog.at_level(logging.WARNING, "barmill"):
        report = run_transform(warehouse.raw, warehouse.marts, RUN_TIME)
    assert (report.passed, get_failed_checks(report.checks)) == (
        False,
        {"null_returns": 2, "overall": 1},
    )
    assert (
        "null_returns FAILED" in caplog.text
        and "1 symbol-months occur more than once" in caplog.text
    )


def test_all_duplicate_symbol_months_are_stored(spark, warehouse):
    symbols = [f"S{number:02d}" for number in range(50)]
    names_by_date = {"2024-01-02": "Old", "2024-01-03": "New"}
    append_bars(
        spark,
        warehouse,
        [
            make_bar(symbol, day, 1, company_name=names_by_date[day])
            for symbol in symbols
            for day in names_by_date
        ],
    )
    run_transform(warehouse.raw, warehouse.marts, RUN_TIME)
    duplicates_df = spark.read.parquet(
        *VersionedFolder(spark, f"{warehouse.marts.location}/repeated_months").current()
    )
    assert collect_tuples(duplicates_df) == [
        (symbol, date(2024, 1, 1), 2) for symbol in symbols
    ]


def test_same_day_bars_are_ordered_by_id(spark, warehouse):
    raw_df = make_raw_df(
        spark,
        [make_bar("AAA", "2024-01-02", close) for close in (4, 5, 2)]
        + [make_bar("AAA", "2024-02-01", 3)],
    )
    warehouse.raw.append(raw_df.orderBy(desc("id")), vetted=True)
    run_transform(warehouse.raw, warehouse.marts, RUN_TIME)
    assert collect_as_strings(
        warehouse.marts.daily.read(), "int(daily_return_pct)"
    ) == ["-", "25", "-60", "50"]
    assert collect_as_strings(
        warehouse.marts.monthly.read(),
        "int(month_open_price)",
        "int(month_close_price)",
    ) == ["4 2", "3 3"]


def test_each_quality_check_detects_its_violation(spark):
    raw_df = make_bars_df(spark, SAMPLE_BARS)
    daily_df = with_daily_metrics(raw_df)
    monthly_df = compute_monthly_metrics(raw_df)
    duplicate_df = daily_df.filter("id = 4")

    def with_null(column: str):
        return daily_df.withColumn(column, expr(f"if(id = 4, null, {column})"))

    cases = [
        (daily_df.filter("id != 4"), {"row_parity": 12}),
        (with_null("trade_date"), {"null_dates": 1}),
        (with_null("close_price"), {"null_closes": 1}),
        (with_null("daily_return_pct"), {"null_returns": 4}),
        (
            daily_df.union(duplicate_df).union(duplicate_df),
            {"row_parity": 15, "duplicate_keys": 1},
        ),
    ]
    for invalid_df, expected in cases:
        assert get_failed_checks(
            with_overall_check(run_mart_checks(raw_df, invalid_df, monthly_df))
        ) == {**expected, "overall": len(expected)}
    assert get_failed_checks(
        run_load_checks(with_null("symbol").union(duplicate_df).union(duplicate_df))
    ) == {"null_rows": 1, "duplicate_keys": 1}


def test_failed_refresh_preserves_existing_mart(spark, warehouse, monkeypatch):
    append_bars(spark, warehouse, SAMPLE_BARS)
    refresh_daily(warehouse.raw, warehouse.marts, RUN_TIME)
    rows_before = collect_tuples(warehouse.marts.daily.read())

    def build_mart_with_null_volume(*args):
        return daily_mart_rows(*args).withColumn(
            "volume", expr("if(id = 13, null, volume)")
        )

    monkeypatch.setattr(transform, "daily_mart_rows", build_mart_with_null_volume)
    with pytest.raises(Exception, match="volume must not be null"):
        refresh_daily(warehouse.raw, warehouse.marts, RUN_TIME + timedelta(days=1))
    assert collect_tuples(warehouse.marts.daily.read()) == rows_before


def test_strict_refresh_replaces_only_marts_without_blockers(spark, warehouse):
    def append_and_refresh(*bars):
        append_bars(spark, warehouse, bars)
        report = strict_refresh(warehouse.raw, warehouse.marts, RUN_TIME)
        row_counts = (
            warehouse.marts.daily.read().count(),
            warehouse.marts.monthly.read().count(),
        )
        return (
            report.daily_replaced,
            report.monthly_replaced,
            *row_counts,
            [r for (r,) in collect_tuples(report.blockers, "reason")],
        )

    assert append_and_refresh(*SAMPLE_BARS) == (True, True, 13, 6, [])
    renamed_bar = make_bar("CCC", "2024-02-02", 0, company_name="Renamed")
    assert append_and_refresh(renamed_bar) == (
        True,
        False,
        14,
        6,
        ["monthly_duplicate"],
    )
    assert append_and_refresh(make_bar("CCC", "2024-03-01", 5)) == (
        False,
        False,
        14,
        6,
        ["daily_zero_base", "monthly_duplicate"],
    )


@pytest.fixture
def split_history(spark):
    """Return (all, existing, new) bars. New bars cover a late arrival, a latest bar, a first bar and a new symbol."""
    closes = [n * n % 37 + 1 for n in range(120)]
    bars_df = make_bars_df(
        spark, series("AAA", closes), series("BBB", [1, 2]), series("CCC", [3])
    )
    is_new = "(id - 1) / 3 in (50, 119, 120, 122)"
    return bars_df, bars_df.filter(f"not {is_new}"), bars_df.filter(is_new)


def test_daily_merge_matches_full_refresh(warehouse, split_history):
    bars_df, existing_df, new_df = split_history
    mart = warehouse.marts.daily
    mart.replace(daily_mart_rows(existing_df, RUN_TIME))
    existing_ids = collect_tuples(mart.read(), "id", "symbol", "trade_date")

    changes_df = merge_daily(mart, new_df, RUN_TIME)
    assert collect_tuples(changes_df.groupBy("change_type").count()) == [
        ("insert", 4),
        ("update", 29 + 1),
    ]
    assert_same_rows(
        mart.read().select(*DAILY_COLUMNS),
        with_daily_metrics(bars_df).select(*DAILY_COLUMNS),
    )
    assert (
        collect_tuples(mart.read(), "id", "symbol", "trade_date")[:-4] == existing_ids
    )
    assert mart.read().select("id").distinct().count() == 123

    version = mart.head().version
    assert (
        merge_daily(mart, new_df, RUN_TIME).isEmpty() and mart.head().version == version
    )


def test_daily_merge_finds_lookback_rows_after_multi_year_halt(spark, warehouse):
    halted_bars = series("HALTED", range(1, 41), date(2019, 1, 1))
    active_bars = series("BUSY", range(1, 200))
    bars_df = make_bars_df(
        spark,
        halted_bars,
        active_bars,
        [make_bar("HALTED", active_bars[-1]["trade_date"], 7)],
    )
    is_new = f"trade_date = '{active_bars[-1]['trade_date']}'"
    mart = warehouse.marts.daily
    mart.replace(daily_mart_rows(bars_df.filter(f"not {is_new}"), RUN_TIME))
    merge_daily(mart, bars_df.filter(is_new), RUN_TIME)
    assert_same_rows(
        mart.read().select(*DAILY_COLUMNS),
        with_daily_metrics(bars_df).select(*DAILY_COLUMNS),
    )


def test_monthly_merge_matches_full_refresh(warehouse, split_history):
    bars_df, existing_df, new_df = split_history
    mart = warehouse.marts.monthly
    mart.replace(monthly_mart_rows(existing_df, RUN_TIME))

    changes_df = merge_monthly(mart, bars_df, new_df, RUN_TIME)
    assert collect_tuples(changes_df.groupBy("change_type").count()) == [
        ("insert", 1),
        ("update", 3),
    ]
    assert_same_rows(
        mart.read().select(*MONTHLY_COLUMNS), compute_monthly_metrics(bars_df)
    )

    merged_rows = collect_tuples(mart.read())
    merge_monthly(mart, bars_df, new_df, RUN_TIME + timedelta(hours=1))
    assert collect_tuples(mart.read()) == merged_rows


def test_corrections_persist_and_are_not_overwritten_by_older_download(spark, tmp_path):
    bars_df = make_bars_df(spark, series("AAA", [1, 2]))
    watchlist_df = make_input_df(spark, "watchlist", [("AAA", "Alpha")])

    def merge_quotes(*quotes):
        merged_df = merge_corrections(
            str(tmp_path),
            bars_df,
            make_input_df(spark, "vendor_quotes", quotes),
            watchlist_df,
        )
        return collect_tuples(
            merged_df, "day(trade_date)", "int(close_price)", "change_type"
        )

    newer_quotes = [
        make_quote(1, "AAA", "2024-01-02", 5.0, "2025-03-01"),
        make_quote(2, "AAA", "2024-01-03", 6.0, "2025-03-01"),
    ]
    assert merge_quotes(*newer_quotes) == [
        (1, 1, "keep"),
        (2, 5, "update"),
        (3, 6, "insert"),
    ]
    unchanged_rows = [(1, 1, "keep"), (2, 5, "keep"), (3, 6, "keep")]
    assert merge_quotes(*newer_quotes) == unchanged_rows
    assert (
        merge_quotes(make_quote(3, "AAA", "2024-01-02", 9.0, "2025-02-01"))
        == unchanged_rows
    )
