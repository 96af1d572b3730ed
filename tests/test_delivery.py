"""Tests for SQL database publishing, the ordered export and the clustered layout."""

from __future__ import annotations

import csv
import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest
from barmill.plans.export import export_series
from barmill.plans.layout import ClusteredBars
from barmill.sources.database import SETTINGS_PREFIX, Database
from barmill.sources.inputs import Inputs
from tests.comparing import assert_same_rows
from tests.rows import make_bars_df, series


@pytest.fixture
def database(spark, set_setting) -> Database:
    """Return an in-memory Derby database configured through the Spark session."""
    Database.from_settings(spark)
    set_setting(
        f"{SETTINGS_PREFIX}url", f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    )
    return Database.from_settings(spark)


@pytest.fixture
def lookalikes(spark):
    """Return rows that compare equal in a database that pads strings with trailing spaces."""
    return make_bars_df(
        spark,
        series("A", [1, 2], company_name="é"),
        series("A ", [1, 2], company_name="é"),
    ).drop("id")


def test_replace_overwrites_all_rows(database, lookalikes):
    database.replace("bars", lookalikes.limit(1))
    assert database.replace("bars", lookalikes) == 4
    assert_same_rows(database.read("bars", split_by="trade_date"), lookalikes)


def test_failed_write_preserves_published_rows(spark, database, lookalikes):
    database.replace("bars", lookalikes)
    with pytest.raises(Exception, match="truncation"):
        database.replace(
            "bars",
            make_bars_df(spark, series("B", [1], company_name="x" * 5000)).drop("id"),
        )
    assert_same_rows(database.read("bars", split_by="trade_date"), lookalikes)


def test_replace_deduplicates_rows_staged_by_task_retry(
    database, lookalikes, monkeypatch
):
    original_write = database._write

    def write_twice(df, table: str, mode: str) -> None:
        original_write(df, table, mode)
        original_write(df, table, "append")

    monkeypatch.setattr(database, "_write", write_twice)
    database.replace("bars", lookalikes)
    assert_same_rows(database.read("bars", split_by="trade_date"), lookalikes)


def test_replace_rejects_sql_injection_in_table_name(database, lookalikes):
    with pytest.raises(ValueError, match="plain table name"):
        database.replace("bars; drop table other", lookalikes)


def test_export_is_globally_sorted_across_files(spark, sample_dir, tmp_path):
    bars_df = Inputs(spark, sample_dir).bars
    export_series(bars_df, str(tmp_path), rows_per_file=2000)
    files = sorted(tmp_path.rglob("*.csv"))
    lines = [
        line for path in files for line in csv.DictReader(path.read_text().splitlines())
    ]
    sort_keys = [(line["symbol"].encode(), line["date_label"]) for line in lines]
    assert len(files) > 10 and sort_keys == sorted(sort_keys)
    assert [int(line["line_no"]) for line in lines] == list(
        range(1, bars_df.count() + 1)
    )


def test_clustering_lets_lookups_skip_most_files(spark, data_root, tmp_path):
    bars_df = Inputs(spark, str(data_root / "sf0.1")).bars
    table = ClusteredBars(spark, str(tmp_path))
    total_rows = table.rewrite(bars_df, rows_per_file=8000)
    files = [
        pq.read_table(path, columns=["symbol", "trade_date"]).to_pydict()
        for path in tmp_path.rglob("*.parquet")
    ]

    def compute_scan_fraction(column: str, value) -> float:
        return (
            sum(
                len(file[column])
                for file in files
                if min(file[column]) <= value <= max(file[column])
            )
            / total_rows
        )

    assert total_rows / 8000 <= len(files) <= total_rows / 8000 + 7
    assert all(file["symbol"] == sorted(file["symbol"]) for file in files)
    assert all(
        compute_scan_fraction("symbol", file["symbol"][0]) < 0.3 for file in files
    )
    assert all(
        compute_scan_fraction("trade_date", file["trade_date"][0]) < 0.3
        for file in files
    )

    table.rewrite(make_bars_df(spark, series("AAA", [1, 2, 3])))
    assert (
        table.lookup().count(),
        table.lookup("AAA", first=date(2024, 1, 2)).count(),
    ) == (3, 2)
