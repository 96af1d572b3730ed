"""End-to-end pipeline tests: reruns, failure recovery, retries and the CLI."""

from __future__ import annotations

import pytest

from barmill.cli import main
from barmill.plans.load import FILES_LOADED
from barmill.plans.transform import DAILY_REFRESHED
from barmill.plans.weekday import InjectedFailure, Retry, WeekdayRun, fail_once_after
from barmill.queries.catalog import QUERIES
from barmill.sources.inputs import Inputs
from tests.rows import (
    RUN_TIME,
    make_bar,
    make_csv_line,
    csv_text,
    make_input_df,
    make_quote,
    make_raw_df,
    collect_tuples,
)


def test_restarted_run_produces_same_tables_as_uninterrupted_run(warehouse, landing):
    for n in range(1, 7):
        lines = [make_csv_line("AAA", f"2024-0{month}-05", n) for month in (n, n + 1)]
        (landing / f"AAA_raw_{n}.csv").write_text(csv_text(*lines))
    failure_hook = fail_once_after(FILES_LOADED, DAILY_REFRESHED)

    def run_pipeline():
        job = WeekdayRun(
            warehouse,
            str(landing),
            RUN_TIME,
            load_commits=2,
            retry=Retry(times=0),
            on_progress=failure_hook,
        )
        job.load()
        job.transform()

    with pytest.raises(InjectedFailure):
        run_pipeline()
    assert (warehouse.raw.read().count(), warehouse.marts.daily.head().version) == (
        4,
        0,
    )

    with pytest.raises(InjectedFailure):
        run_pipeline()
    assert (
        warehouse.marts.daily.read().count(),
        warehouse.marts.monthly.read().count(),
    ) == (7, 0)
    daily_version = warehouse.marts.daily.head().version

    run_pipeline()
    assert warehouse.marts.daily.head().version == daily_version
    assert warehouse.raw.read().select("id").distinct().count() == 7
    closes = collect_tuples(
        warehouse.marts.monthly.read(), "month_start", "int(month_close_price)"
    )
    assert [close for _, close in closes] == [1, 1, 2, 3, 4, 5, 6]


def test_failed_stage_is_retried_once_and_blocks_downstream_stages(
    spark, warehouse, landing
):
    steps = []

    def always_fail(step: str) -> None:
        steps.append(step)
        raise InjectedFailure(step)

    quotes_df = make_input_df(
        spark, "vendor_quotes", [make_quote(1, "AAA", "2025-03-28", 2.0, "2025-03-31")]
    )
    job = WeekdayRun(
        warehouse,
        str(landing),
        RUN_TIME,
        retry=Retry(pause_seconds=0),
        on_progress=always_fail,
    )
    with pytest.raises(InjectedFailure):
        job.run(quotes_df, make_input_df(spark, "watchlist", [("AAA", "Alpha")]))
    assert (steps, warehouse.marts.daily.head().version) == ([FILES_LOADED] * 2, 0)


def test_restarted_run_produces_same_journal_as_uninterrupted_run(
    spark, warehouse, landing
):
    warehouse.raw.append(
        make_raw_df(
            spark, [make_bar("AAA", "2025-03-26", 1), make_bar("GONE", "2024-01-02", 9)]
        )
    )
    closes_by_ticker = {"AAA": [1.5, 2.0, 3.0], "BAD": [4.0, None], "ZZZ": [5.0]}
    rows = [
        (ticker, f"2025-03-2{6 + n}", close)
        for ticker, closes in closes_by_ticker.items()
        for n, close in enumerate(closes)
    ]
    quotes_df = make_input_df(
        spark,
        "vendor_quotes",
        [make_quote(n, *row, "2025-03-31") for n, row in enumerate(rows)],
    )
    watchlist_df = make_input_df(
        spark, "watchlist", [(ticker, "Co") for ticker in (*closes_by_ticker, "GONE")]
    )
    failure_hook = fail_once_after(FILES_LOADED)
    job = WeekdayRun(
        warehouse,
        str(landing),
        RUN_TIME,
        load_commits=2,
        retry=Retry(times=0),
        on_progress=failure_hook,
    )

    with pytest.raises(InjectedFailure):
        job.take_in(quotes_df, watchlist_df)
    assert (warehouse.raw.read().count(), warehouse.journal.read().count()) == (4, 0)
    for _ in range(2):
        job.take_in(quotes_df, watchlist_df)
        columns = [
            "ticker",
            "status",
            "reason",
            "extracted",
            "inserted",
            "skipped",
            "stored_bars",
            "last_close",
        ]
        assert collect_tuples(warehouse.journal.read(), *columns) == [
            ("AAA", "loaded", None, 3, 2, 1, 3, 3),
            ("BAD", "rejected", "row 2: open, high, low, close", 2, 0, 0, 0, None),
            ("GONE", "failed", None, 0, 0, 0, 1, 9),
            ("ZZZ", "loaded", None, 1, 1, 0, 1, 5),
        ]


def test_cli_subcommands_process_bars_from_extract_to_export(
    spark, awkward_dir, landing, tmp_path, capsys
):
    watchlist_path = tmp_path / "watchlist.csv"
    export_dir = tmp_path / "export"
    watchlist_path.write_text('ticker,company\nLINK1,"Link, ""One"""\n')
    source_args = [
        "--quotes",
        Inputs(spark, awkward_dir).path("vendor_quotes"),
        "--watchlist",
        str(watchlist_path),
    ]
    landing_args = ["--landing", str(landing)]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    for run_date in ("2025-03-03", "2025-03-04"):
        main(
            [
                "extract",
                *source_args,
                *landing_args,
                "--run-time",
                run_date,
                "--look-back-years",
                "0",
            ]
        )
        main(["ingest", *landing_args, *warehouse_args])
    main(["load", *landing_args, *warehouse_args])
    main(["compact", *warehouse_args])
    expirable = [uri.split("/")[-2] for uri in capsys.readouterr().out.splitlines()]
    assert expirable == ["stock_prices_raw"] * 2 + ["stock_prices_raw_load_log"] * 3

    main(["export", *warehouse_args, "--to", str(export_dir)])
    (exported_file,) = export_dir.rglob("*.csv")
    assert [
        line.split(",")[:3] for line in exported_file.read_text().splitlines()[1:]
    ] == [
        ["1", "LINK1", "2025-03-03"],
        ["2", "LINK1", "2025-03-04"],
    ]


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "latest_raw_sample", "--data-dir", awkward_dir])
    assert capsys.readouterr().out.count("ZQINDEX") == 3
