"""Streaming tests for restarts, crashes, late data and redelivery, using synthetic files and injected failures."""

from __future__ import annotations

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import rand

from barmill.plans.extract import run_extract
from barmill.plans.load import run_load
from barmill.queries.settings import create_loadable_warehouse
from barmill.queries.sql import load_statements
from barmill.schemas import INPUT_TABLES
from barmill.sources.inputs import Inputs
from barmill.sources.versions import VersionedFolder
from barmill.sources.warehouse import Marts, open_load_log, open_raw_table
from barmill.streaming import monitors, quotes
from barmill.streaming import warehouse as warehouse_streams
from barmill.streaming.replay import replay
from barmill.streaming.warehouse import ingest_landing, maintain_daily_mart
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    RUN_TIME,
    make_arrow_table,
    make_csv_line,
    csv_text,
    make_input_df,
    make_quote,
    collect_tuples,
)


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return create_loadable_warehouse(spark, awkward_dir).raw


@pytest.fixture
def crashing(monkeypatch):
    """Inject a crash after each data commit, before Spark checkpoints the batch, and return a job restart wrapper."""
    original_publish = VersionedFolder.publish

    def publish_and_crash(folder, after, **changes):
        original_publish(folder, after, **changes)
        if "folders" in changes:
            raise RuntimeError("simulated crash")

    monkeypatch.setattr(VersionedFolder, "publish", publish_and_crash)

    def with_restarts(job):
        def run(stream_df):
            for _ in range(2):
                try:
                    return job(stream_df)
                except StreamingQueryException as exc:
                    assert "simulated crash" in str(exc)
            return job(stream_df)

        return run

    return with_restarts


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_quote",
        "stream_monthly_summary",
        "stream_feed_health",
        "stream_fetch_sessions",
        "stream_restatement_alerts",
        "stream_daily_mart",
    ],
)
def test_result_is_independent_of_arrival_order_and_crashes(
    spark, awkward_dir, raw, tmp_path, crashing, name
):
    inputs = Inputs(spark, awkward_dir)
    path = str(tmp_path)
    job = {
        "stream_latest_quote": partial(quotes.keep_price_board, path=path),
        "stream_monthly_summary": partial(quotes.keep_monthly_statistics, path=path),
        "stream_feed_health": partial(monitors.keep_feed_health, path=path),
        "stream_fetch_sessions": partial(monitors.keep_fetch_sessions, path=path),
        "stream_restatement_alerts": partial(
            monitors.keep_restatement_alerts, raw=raw, path=path
        ),
        "stream_daily_mart": partial(
            maintain_daily_mart, mart=Marts(spark, path).daily, run_time=RUN_TIME
        ),
    }[name]
    # Randomize arrival order so that duplicate quotes, and rows from one download, span micro-batches.
    shuffled_df = (
        inputs.bars if name == "stream_daily_mart" else inputs.quotes
    ).withColumn("arrival", rand(1))

    expected = run_sql(load_statements()[name], awkward_dir)
    assert_same_rows(
        replay(shuffled_df, "arrival", crashing(job))
        .read()
        .select(*expected.column_names),
        expected,
    )


def test_first_seen_bar_is_retained_and_incomplete_quotes_are_counted_once(
    spark, tmp_path, landing, crashing
):
    batches = [
        [
            make_quote(1, "AAA", "2025-03-03", None, "2025-03-03"),
            make_quote(2, "AAA", "2025-03-04", 2.0, "2025-03-04"),
        ],
        [
            make_quote(1, "AAA", "2025-03-03", None, "2025-03-03"),
            make_quote(2, "AAA", "2025-03-04", 2.0, "2025-03-04"),
            make_quote(3, "AAA", "2025-03-04", 3.0, "2025-03-05"),
            make_quote(4, "AAA", "2025-03-03", 4.0, "2025-03-05"),
            make_quote(5, "AAA", "2001-01-02", 5.0, "2001-01-02"),
            *[make_quote(6, None, "2025-03-03", 6.0, "2025-03-05")] * 2,
        ],
    ]
    stream_df = spark.readStream.schema(INPUT_TABLES["vendor_quotes"]).parquet(
        str(landing)
    )
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table("vendor_quotes", batch), landing / f"{batch_id}.parquet"
        )
        bars_table = crashing(
            partial(quotes.keep_first_seen, path=str(tmp_path / "bars"))
        )(stream_df)
    assert collect_tuples(bars_table.read(), "quote_id") == [(2,), (4,), (5,)]
    assert bars_table.head().notes["incomplete_quotes"] == 2


def test_landing_files_are_ingested_exactly_once_in_arrival_order(warehouse, landing):
    def write_landing_file(name: str, epoch_day: int, *lines: str) -> None:
        (landing / name).write_text(csv_text(*lines))
        os.utime(landing / name, (epoch_day * 86400, epoch_day * 86400))

    def ingest() -> list[tuple]:
        ingest_landing(str(landing), warehouse.raw, RUN_TIME, files_per_batch=2)
        return collect_tuples(warehouse.raw.read(), "day(trade_date)", "source_file")

    write_landing_file("Z_raw_1.csv", 20001, make_csv_line("AAA", "2024-01-01", 1))
    write_landing_file(
        "A_raw_1 (1).csv",
        20002,
        make_csv_line("AAA", "2024-01-01", 2),
        make_csv_line("AAA", "2024-01-02", 2),
    )
    write_landing_file("B_raw_1.csv", 20003, make_csv_line("AAA", "2024-01-03", "bad"))
    assert ingest() == [(1, "Z_raw_1.csv"), (2, "A_raw_1 (1).csv")]

    write_landing_file(
        "held_up_raw_1.csv",
        19000,
        make_csv_line("AAA", "2024-01-01", 3),
        make_csv_line("AAA", "1990-01-04", 3),
    )
    assert ingest() == [
        (1, "Z_raw_1.csv"),
        (2, "A_raw_1 (1).csv"),
        (4, "held_up_raw_1.csv"),
    ]
    assert collect_tuples(
        open_load_log(warehouse.raw).read(), "file_name", "inserted", "reason"
    ) == [
        ("A_raw_1 (1).csv", 1, None),
        ("B_raw_1.csv", 0, "row 1: close"),
        ("Z_raw_1.csv", 1, None),
        ("held_up_raw_1.csv", 1, None),
    ]
    assert warehouse.raw.read().select("id").distinct().count() == 3


def test_replayed_file_batch_is_idempotent_and_logged_once(
    warehouse, landing, crashing, monkeypatch
):
    (landing / "A_raw_1.csv").write_text(
        csv_text(make_csv_line("AAA", "2024-01-01", 1))
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        ingest_landing(str(landing), warehouse.raw, RUN_TIME)
    head_after_crash = warehouse.raw.head()

    monkeypatch.undo()
    ingest_landing(str(landing), warehouse.raw, RUN_TIME)
    assert (warehouse.raw.head(), warehouse.raw.read().count()) == (head_after_crash, 1)
    assert collect_tuples(
        open_load_log(warehouse.raw).read(), "inserted", "skipped"
    ) == [(1, 0)]


@pytest.fixture
def extract(spark, landing):
    """Return a function that extracts one bar with the given close to the landing folder, using a fixed run date."""

    def run(close: float) -> None:
        quotes_df = make_input_df(
            spark,
            "vendor_quotes",
            [make_quote(1, "AAA", "2025-03-28", close, "2025-03-31")],
        )
        run_extract(
            quotes_df,
            make_input_df(spark, "watchlist", [("AAA", "Alpha")]),
            str(landing),
            RUN_TIME.date(),
        )

    return run


def fail(*_, **__) -> None:
    raise RuntimeError("simulated crash")


def test_streaming_and_batch_loads_read_only_published_attempt(
    spark, extract, landing, tmp_path, monkeypatch
):
    extract(10.0)
    extract(20.0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(VersionedFolder, "publish", fail)
        extract(30.0)
    (landing / "EMPTY_raw_1.csv").touch()
    (landing / "HUGE_raw_1.csv").write_text(
        csv_text(*[make_csv_line("HUGE", "2024-01-02", 1)] * 50)
    )

    for job in (ingest_landing, run_load):
        raw_table = open_raw_table(spark, str(tmp_path / job.__name__))
        job(str(landing), raw_table, RUN_TIME, max_file_bytes=1000)
        assert collect_tuples(raw_table.read(), "symbol", "close_price") == [
            ("AAA", 20),
            ("HUGE", 1),
        ]
        assert collect_tuples(
            open_load_log(raw_table).read(), "file_name", "reason", "inserted"
        ) == [
            ("AAA_raw_2025-03-31.csv", None, 1),
            ("EMPTY_raw_1.csv", "empty file", 0),
            ("HUGE_raw_1.csv", None, 1),
        ]


def test_attempt_superseded_during_stream_downtime_is_not_loaded(
    extract, warehouse, landing, monkeypatch
):
    extract(10.0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse_streams, "append_files", fail)
        ingest_landing(str(landing), warehouse.raw, RUN_TIME)
    extract(20.0)
    ingest_landing(str(landing), warehouse.raw, RUN_TIME)
    assert collect_tuples(warehouse.raw.read(), "close_price") == [(20,)]


def test_corrected_file_is_reingested(warehouse, landing):
    for close in ("bad", 5):
        (landing / "A_raw_1.csv").write_text(
            csv_text(make_csv_line("AAA", "2024-01-01", close))
        )
        load_log = ingest_landing(str(landing), warehouse.raw, RUN_TIME)
    assert collect_tuples(load_log.read(), "status", "inserted") == [
        ("loaded", 1),
        ("rejected", 0),
    ]


def test_state_store_partition_count_is_configurable(
    spark, awkward_dir, tmp_path, set_setting
):
    set_setting(quotes.STATE_PARTITIONS_KEY, "3")
    job = partial(quotes.keep_price_board, path=str(tmp_path))
    replay(Inputs(spark, awkward_dir).quotes, "quote_id", job, batches=1)
    assert sorted(path.name for path in tmp_path.glob("_progress/state/0/[0-9]*")) == [
        "0",
        "1",
        "2",
    ]
