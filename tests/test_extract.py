"""Tests for the extract job."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from barmill.functions.labels import landing_file_name
from barmill.operators.extract import extract_bars, normalize_columns
from barmill.plans.extract import run_extract
from barmill.sources.landing import read_landing
from barmill.sources.vendor import download_quotes
from tests.rows import csv_text, make_input_df, make_quote, collect_tuples

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def watchlist(spark):
    return make_input_df(
        spark,
        "watchlist",
        [("BBB.NS", 'Beta "B", Ltd.'), ("AAA", "Alpha"), ("SILENT", "Quiet Co")],
    )


@pytest.fixture
def quotes(spark):
    return make_input_df(
        spark,
        "vendor_quotes",
        [
            make_quote(1, "BBB.NS", "2025-03-03", 9.0, "2025-03-03 10:00"),
            make_quote(
                2,
                "BBB.NS",
                "2025-03-03 15:30",
                0.545,
                "2025-03-03 12:00",
                volume=None,
                low_px=float("nan"),
            ),
            make_quote(
                3,
                "BBB.NS",
                "2024-03-03",
                3200.0,
                "2025-03-03 12:00",
                volume=3_000_000_000,
            ),
            make_quote(4, "BBB.NS", "2020-03-02", 1.0, "2025-03-03 12:00"),
            make_quote(5, "AAA", "2024-03-02", 2.0, "2025-03-03 12:00"),
        ],
    )


def read_landed_files(spark, landing) -> dict[str, str]:
    return dict(
        collect_tuples(read_landing(spark, str(landing)), "file_name", "csv_text")
    )


def test_writes_one_date_sorted_csv_per_ticker(spark, quotes, watchlist, landing):
    report = run_extract(quotes, watchlist, str(landing), MONDAY)
    assert {path.name: path.read_text() for path in landing.rglob("*.csv")} == {
        "AAA_raw_2025-03-03.csv": csv_text("2024-03-02,AAA,Alpha,2.0,2.0,2.0,2.0,100"),
        "BBB_NS_raw_2025-03-03.csv": csv_text(
            '2024-03-03,BBB.NS,"Beta ""B"", Ltd.",3200.0,3200.0,3200.0,3200.0,3000000000',
            '2025-03-03,BBB.NS,"Beta ""B"", Ltd.",0.55,0.55,,0.55,',
        ),
    }
    assert (report.succeeded, report.watched) == (2, 3)
    assert collect_tuples(
        report.tickers.where("status = 'failed'"), "ticker", "bars"
    ) == [("SILENT", 0)]


def test_rerun_overwrites_only_its_run_date(spark, quotes, watchlist, landing):
    run_extract(quotes, watchlist, str(landing), MONDAY)
    run_extract(quotes, watchlist, str(landing), TUESDAY)
    run_extract(quotes, watchlist, str(landing), TUESDAY, look_back_years=1)
    row_counts = {
        name: text.count("\n") - 1
        for name, text in read_landed_files(spark, landing).items()
    }
    assert row_counts == {
        "AAA_raw_2025-03-03.csv": 1,
        "BBB_NS_raw_2025-03-03.csv": 2,
        "BBB_NS_raw_2025-03-04.csv": 1,
    }


def test_failed_rerun_preserves_existing_files(spark, quotes, watchlist, landing):
    run_extract(quotes, watchlist, str(landing), MONDAY)
    files_before = read_landed_files(spark, landing)
    failing_df = quotes.withColumn(
        "volume", expr("if(quote_id = 5, raise_error('vendor down'), 7)")
    )
    with pytest.raises(Exception, match="vendor down"):
        run_extract(failing_df, watchlist, str(landing), MONDAY)
    assert read_landed_files(spark, landing) == files_before


def test_accepts_download_with_capitalized_multiindex_columns(spark, watchlist):
    numeric_columns = ["Adj Close", "Close", "High", "Low", "Open", "Volume"]
    columns = ["Date", "TICKER", *(f"('{name}', 'AAA.X')" for name in numeric_columns)]
    download_df = spark.sql(
        "select '2025-03-03 00:00:00+05:30', 'AAA', 9D, 4D, 5D, 2D, 3D, 10L"
    ).toDF(*columns)
    assert collect_tuples(extract_bars(download_df, watchlist, MONDAY)) == [
        (MONDAY, "AAA", "Alpha", 3, 5, 2, 4, 10)
    ]


def test_failed_or_empty_download_does_not_block_other_tickers(
    spark, watchlist, landing
):
    def fake_download(ticker: str, years: int) -> pd.DataFrame:
        if ticker == "AAA":
            raise ConnectionError("too many requests")
        if ticker == "SILENT":
            return pd.DataFrame()
        columns = pd.MultiIndex.from_product(
            [["Close", "High", "Low", "Open", "Volume"], [ticker]]
        )
        return pd.DataFrame(
            [[4.004, years, 2, 3, 10]],
            pd.DatetimeIndex(["2025-03-03"], tz="Asia/Kolkata"),
            columns,
        )

    quotes_df = download_quotes(
        watchlist, fake_download, years=5, connections=2, pause_seconds=0
    )
    report = run_extract(quotes_df, watchlist, str(landing), MONDAY)
    assert (report.succeeded, report.watched) == (1, 3)
    assert read_landed_files(spark, landing) == {
        "BBB_NS_raw_2025-03-03.csv": csv_text(
            '2025-03-03,BBB.NS,"Beta ""B"", Ltd.",3.0,5.0,2.0,4.0,10'
        )
    }


def test_keeps_last_downloaded_bar_per_day(spark, watchlist):
    def fake_download(ticker: str, years: int) -> pd.DataFrame:
        partial_bar = [9, 9, 9, 9, 100]
        final_bar = [8, 9, 8, 8, 900]
        columns = ["Open", "High", "Low", "Close", "Volume"]
        return pd.DataFrame(
            [partial_bar, final_bar], pd.DatetimeIndex([MONDAY] * 2), columns
        )

    quotes_df = download_quotes(
        watchlist, fake_download, years=5, connections=1, pause_seconds=0
    )
    assert (
        collect_tuples(extract_bars(quotes_df, watchlist, MONDAY), "volume")
        == [(900,)] * 3
    )


def test_manifest_records_all_failed_tickers(spark, quotes, landing):
    missing_tickers = [f"S{n:02d}" for n in range(50)]
    watchlist_df = make_input_df(
        spark, "watchlist", [(ticker, "Co") for ticker in ("AAA", *missing_tickers)]
    )
    run_extract(quotes, watchlist_df, str(landing), MONDAY)
    (manifest_path,) = landing.glob("runs/2025-03-03/*/manifest")
    failed_df = spark.read.parquet(str(manifest_path)).where("status = 'failed'")
    assert [
        ticker for (ticker,) in collect_tuples(failed_df, "ticker")
    ] == missing_tickers


def test_landing_file_name_matches_written_file(spark, landing):
    tickers = ["BRK.B", "BRK_B", "L" * 65]
    watchlist_df = make_input_df(
        spark, "watchlist", [(ticker, "Co") for ticker in tickers]
    )
    rows = [
        make_quote(n, ticker, "2025-03-03", 1.0, "2025-03-03")
        for n, ticker in enumerate(tickers)
    ]
    quotes_df = make_input_df(spark, "vendor_quotes", rows)
    run_extract(quotes_df, watchlist_df, str(landing), MONDAY)
    file_names = {
        name
        for (name,) in watchlist_df.select(
            landing_file_name("ticker", MONDAY)
        ).collect()
    }
    assert file_names == {path.name for path in landing.rglob("*.csv")}
    assert len(file_names) == 3 and "BRK_B_raw_2025-03-03.csv" in file_names


def test_error_lists_missing_vendor_columns(quotes):
    with pytest.raises(ValueError, match="lack close, volume"):
        normalize_columns(quotes.drop("close_px", "volume"))
