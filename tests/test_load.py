"""Tests for the load job. All input files, including the malformed ones, are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from barmill.plans.extract import run_extract
from barmill.plans.load import run_load
from barmill.queries.loading import load_landing_to_raw
from barmill.queries.sql import load_statements
from barmill.sources.inputs import Inputs
from barmill.sources.warehouse import open_load_log
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    CSV_HEADER,
    RUN_TIME,
    make_csv_line,
    csv_text,
    make_input_df,
    make_quote,
    collect_tuples,
)


def write_conflicting_files(landing) -> None:
    texts = {
        "AAA_raw_1.csv": csv_text(
            make_csv_line("AAA", "2024-01-02", 7),
            make_csv_line("AAA", "2024-01-03", ""),
        ),
        "AAA_raw_2.csv": csv_text(
            make_csv_line("AAA", "2024-01-02", 1), make_csv_line("AAA", "2024-01-02", 2)
        ),
        "AAA_raw_3.csv": csv_text(
            make_csv_line("AAA", "2024-01-02", 3), make_csv_line("BBB", "2024-01-02", 4)
        ),
        "CCC_raw_1.csv": "",
        "DDD_raw_1.csv": CSV_HEADER.replace(",volume", ""),
        "notes.csv": csv_text(make_csv_line("EEE", "2024-01-02", 5)),
    }
    for name, text in texts.items():
        (landing / name).write_text(text)


def test_keeps_first_valid_row_per_key_and_reports_every_file(warehouse, landing):
    write_conflicting_files(landing)
    report = run_load(str(landing), warehouse.raw, RUN_TIME)
    assert collect_tuples(
        warehouse.raw.read(), "symbol", "close_price", "source_file", "ingested_at"
    ) == [
        ("AAA", 1, "AAA_raw_2.csv", RUN_TIME),
        ("BBB", 4, "AAA_raw_3.csv", RUN_TIME),
    ]
    assert collect_tuples(
        report.files, "file_name", "reason", "inserted", "skipped"
    ) == [
        ("AAA_raw_1.csv", "row 2: close", 0, 0),
        ("AAA_raw_2.csv", None, 1, 1),
        ("AAA_raw_3.csv", None, 1, 1),
        ("CCC_raw_1.csv", "empty file", 0, 0),
        ("DDD_raw_1.csv", "missing columns: volume", 0, 0),
    ]
    assert (report.inserted, report.skipped, report.rejected_files) == (2, 2, 3)
    assert [tuple(check) for check in report.checks] == [
        ("total_rows", 2, None, True),
        ("null_rows", 0, 0, True),
        ("duplicate_keys", 0, 0, True),
    ]
    day = date(2024, 1, 2)
    assert collect_tuples(report.coverage) == [
        ("AAA", "Made Up Co", 1, day, day),
        ("BBB", "Made Up Co", 1, day, day),
    ]
    assert collect_tuples(report.sample, "symbol", "trade_date") == [("AAA", day)]


def test_load_is_idempotent_and_append_only(warehouse, landing):
    write_conflicting_files(landing)
    run_load(str(landing), warehouse.raw, RUN_TIME, commits=3)
    initial_rows = collect_tuples(warehouse.raw.read())
    version = warehouse.raw.head().version
    assert collect_tuples(warehouse.raw.read(), "symbol", "close_price") == [
        ("AAA", 1),
        ("BBB", 4),
    ]

    rerun_report = run_load(str(landing), warehouse.raw, RUN_TIME)
    assert (
        rerun_report.inserted,
        rerun_report.skipped,
        warehouse.raw.head().version,
    ) == (0, 4, version)

    (landing / "AAA_raw_0.csv").write_text(
        csv_text(
            make_csv_line("AAA", "2024-01-02", 8), make_csv_line("AAA", "1999-01-04", 9)
        )
    )
    run_load(str(landing), warehouse.raw, RUN_TIME)
    *existing_rows, new_row = collect_tuples(warehouse.raw.read())
    assert (existing_rows, new_row[1]) == (initial_rows, date(1999, 1, 4))
    assert open_load_log(warehouse.raw).read().count() == 5 + 5 + 6


def test_load_without_files_creates_empty_table(warehouse, tmp_path):
    report = run_load(str(tmp_path / "absent"), warehouse.raw, RUN_TIME)
    assert (report.inserted, report.files.count(), warehouse.raw.head().version) == (
        0,
        0,
        1,
    )


def test_invalid_file_does_not_affect_same_named_file_in_another_folder(
    spark, warehouse, landing
):
    quotes_df = make_input_df(
        spark, "vendor_quotes", [make_quote(1, "AAA", "2025-03-28", 2.0, "2025-03-31")]
    )
    run_extract(
        quotes_df,
        make_input_df(spark, "watchlist", [("AAA", "Alpha")]),
        str(landing),
        RUN_TIME.date(),
    )
    (landing / "AAA_raw_2025-03-31.csv").write_text(CSV_HEADER)
    report = run_load(str(landing), warehouse.raw, RUN_TIME)
    assert (report.inserted, report.rejected_files) == (1, 1)


def test_skips_loaded_extract_unless_replaced_by_rerun(spark, warehouse, landing):
    def extract(run_date: date, bar_day: str) -> None:
        quotes_df = make_input_df(
            spark, "vendor_quotes", [make_quote(1, "AAA", bar_day, 2.0, "2025-03-03")]
        )
        run_extract(
            quotes_df,
            make_input_df(spark, "watchlist", [("AAA", "Alpha")]),
            str(landing),
            run_date,
        )

    def load() -> tuple:
        report = run_load(str(landing), warehouse.raw, RUN_TIME)
        return collect_tuples(report.files, "file_name", "inserted"), [
            run.split("/")[1] for run in report.finished_runs
        ]

    extract(date(2025, 3, 3), "2025-03-03")
    assert load() == ([("AAA_raw_2025-03-03.csv", 1)], [])
    extract(date(2025, 3, 4), "2025-03-04")
    assert load() == ([("AAA_raw_2025-03-04.csv", 1)], ["2025-03-03"])
    extract(date(2025, 3, 3), "2025-02-28")
    assert load() == ([("AAA_raw_2025-03-03.csv", 1)], ["2025-03-04"])


def test_loads_inbox_and_ignores_other_subfolders(warehouse, landing):
    for folder, ticker in (
        ("inbox/one", "AAA"),
        ("inbox/two", "BBB"),
        ("archive", "CCC"),
    ):
        (landing / folder).mkdir(parents=True)
        (landing / folder / "X_raw_1.csv").write_text(
            csv_text(make_csv_line(ticker, "2024-01-02", 1))
        )
    report = run_load(str(landing), warehouse.raw, RUN_TIME)
    assert collect_tuples(report.files, "path", "inserted") == [
        ("inbox/one/X_raw_1.csv", 1),
        ("inbox/two/X_raw_1.csv", 1),
    ]


def test_end_to_end_load_preserves_existing_rows_and_appends_new_rows(spark, data_dir):
    stored_df = Inputs(spark, data_dir).bars
    max_id = stored_df.selectExpr("max(id)").first()[0]
    loaded_df = load_landing_to_raw(spark, data_dir)
    inserted_df = loaded_df.filter(f"id > {max_id}")

    assert_same_rows(loaded_df.filter(f"id <= {max_id}"), stored_df)
    expected = run_sql(load_statements()["raw_append_new"], data_dir).drop_columns(
        "source_file"
    )
    assert_same_rows(inserted_df.drop("id", "ingested_at"), expected)
    assert collect_tuples(
        inserted_df, "count(distinct id)", "min(ingested_at)", "max(ingested_at)"
    ) == [(expected.num_rows, RUN_TIME, RUN_TIME)]
