"""Small input tables that cover many edge cases.

All data is synthetic, including the deliberately corrupted landing files.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import (
    CSV_HEADER,
    make_arrow_table,
    make_bar,
    make_csv_line,
    csv_text,
    make_quote,
    series,
    make_weekdays,
)

MAX_PRICE = "99999999999.9999"
MAX_VOLUME = 2**63 - 1
START = date(2023, 11, 1)
DAYS = make_weekdays(340, START)

# Names that differ only slightly, or that are problematic for file systems, CSV parsing or sorting.
SIMILAR_SYMBOLS = ["abc", "ABC", "ABC ", " ABC", "A.B", "A_B"]
EDGE_CASE_SYMBOLS = [
    *SIMILAR_SYMBOLS,
    ".DJI",
    "A/B",
    "X:Y*",
    "%41+",
    'Q"T,',
    "L\nF",
    "C\rR",
    "#\\",
    "Ａ",
    "\U0001f402",
]
EDGE_CASE_COMPANIES = [
    'Say "hi", Inc.',
    "  padded  ",
    "two\nlines",
    "back\\slash",
    "Żółw वेल",
    "carriage\r\nreturn",
]


def write_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {
        "stock_prices_raw": _make_bars(rng),
        "watchlist": _make_watchlist(),
        "vendor_quotes": _make_quotes(rng),
        "landing_files": _make_landing_files(rng),
        "symbol_sectors": _make_sectors(),
        "stock_splits": _make_splits(),
        "trading_calendar": _make_calendar(),
        "legacy_prices_raw": _make_legacy_bars(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_bars(rng: random.Random) -> list[dict]:
    def sample_returns(stddev: float) -> list[float]:
        return [rng.gauss(0, stddev) for _ in DAYS]

    def simulate_prices(*factors: list[float]) -> list[float]:
        log_return = 0.0
        return [
            round(100 * math.exp(log_return := log_return + sum(day_returns)), 2)
            for day_returns in zip(*factors)
        ]

    market = sample_returns(0.01)
    factor_a = sample_returns(0.02)
    factor_b = sample_returns(0.02)
    base_closes = simulate_prices(market, sample_returns(0.02))
    closes_by_symbol = {
        "ZQINDEX": simulate_prices(market),
        "LINK1": simulate_prices(factor_a),
        "LINK2": simulate_prices(factor_a, factor_b),
        "LINK3.NS": simulate_prices(factor_b),
        "TWIN1": base_closes,
        "TWIN2": [2 * close for close in base_closes],
        "TWIN3.NS": [
            round(close * (1 + rng.gauss(0, 0.003)), 2) for close in base_closes
        ],
        "FROZEN.NS": [42.5] * len(DAYS),
        "THAWS": [7] * 150 + simulate_prices(sample_returns(0.06))[150:],
        "lower.ns": simulate_prices(sample_returns(0.08)),
    }
    rows = []
    for symbol, closes in closes_by_symbol.items():
        for day, close in zip(DAYS, closes):
            if symbol.startswith("TWIN") or rng.random() > 0.04:
                delay_days = rng.choice([0] * 30 + [3, 40, 400])
                ingested_at = datetime.combine(
                    max(day, date(2024, 9, 2)), datetime.min.time()
                ) + timedelta(delay_days, hours=13)
                rows.append(
                    make_bar(
                        symbol,
                        day,
                        close,
                        int(rng.lognormvariate(9, 0.8)),
                        ingested_at=ingested_at,
                    )
                )

    extremes = [
        0,
        5,
        0.0001,
        MAX_PRICE,
        f"-{MAX_PRICE}",
        -3,
        0,
        0,
        0.01,
        200.01,
        200.02,
        100,
        130,
        100,
        80,
        96,
    ]
    rows += series("EXTREME", extremes + rng.choices(extremes, k=70))
    rows += series(
        "BIG", [rng.randrange(10**13) / 10**4 for _ in range(80)], volume=MAX_VOLUME
    )
    rows += series("CANCELS", [1] * 2, volume=MAX_VOLUME, company_name="Before")
    rows += series(
        "CANCELS", [2] * 2, date(2024, 1, 15), volume=-MAX_VOLUME, company_name="After"
    )
    rows += series(
        "DOUBLES.NS", [2**n / 10**4 for n in range(45)], company_name="Before"
    )
    rows += [
        make_bar("SPARSE", day, 9)
        for day in (
            "2019-12-31",
            "2023-02-28",
            "2024-02-29",
            "2024-03-02",
            "2024-03-31",
        )
    ]
    rows += [
        make_bar("AHEAD", "2025-02-22", 3),
        make_bar("AHEAD", "2026-01-05", 4, volume=0),
        make_bar("ONCE", "2024-06-28", -0.004),
    ]
    rows += series("HALVED", [100, 102, 101, 51, 50, 5100, 52, 53, 265, 270, 268])
    for symbol, company in zip(EDGE_CASE_SYMBOLS, cycle(EDGE_CASE_COMPANIES)):
        rows += series(
            symbol, [10.005, 10.015, 9], date(2025, 3, 3), company_name=company
        )
    return rows


def _make_legacy_bars() -> list[dict]:
    rows = [
        make_bar(symbol, "2024-01-02", close)
        for symbol in EDGE_CASE_SYMBOLS
        for close in (0, -1, MAX_PRICE)
    ]
    rows += [{**make_bar("NULLS", "2024-01-03", 1), column: None} for column in rows[0]]
    company_names = ["", "NULL", "\U0001f402" * 150, "x" * 150 + " ", "x" * 40_000]
    rows += [
        make_bar("NAMES", day, 2, MAX_VOLUME, company_name=name)
        for day, name in zip(DAYS, company_names)
    ]
    # This ingestion time falls in the hour skipped by the US daylight saving transition.
    valid_bar = make_bar(
        "NULLS", "2024-01-03", 4, ingested_at=datetime(2024, 3, 10, 2, 30)
    )
    return [*rows, make_bar("T" * 20 + " ", DAYS[0], 3), valid_bar]


def _make_watchlist() -> list[tuple]:
    edge_case_rows = zip(EDGE_CASE_SYMBOLS, cycle(EDGE_CASE_COMPANIES))
    plain_rows = [
        (symbol, "Plain Co")
        for symbol in ("ZQINDEX", "LINK1", "DIRTY", "SILENT", "", "T" * 21, "é" * 120)
    ]
    return [
        *edge_case_rows,
        *plain_rows,
        ("LONGNAME", "é" * 151),
        ("FULLNAME", "\U0001f402" * 150),
        ("NAMELESS", ""),
    ]


def _make_quotes(rng: random.Random) -> list[dict]:
    clean_prices = [
        0.125,
        0.545,
        1.005,
        1.015,
        10.005,
        10.0,
        10.0,
        -0.001,
        12345678.905,
    ]
    dirty_prices = [
        *clean_prices,
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1e10,
        1e11,
        9999999999.999,
    ]
    lookback_boundaries = [
        "2020-03-30 23:59:59",
        "2020-03-31",
        "2025-03-31 23:59",
        "2025-04-01",
    ]
    days = [*lookback_boundaries, "2025-03-03", "2025-03-03 15:30", "2025-03-04"]
    watchlist_tickers = [
        ticker for ticker, _ in _make_watchlist() if ticker != "SILENT"
    ]
    tickers = [*watchlist_tickers, *["ZQINDEX", "DIRTY"] * 12, None, "unwatched"]

    rows, quote_id = [], -150
    for _ in range(260):
        ticker = rng.choice(tickers)
        # This range includes the hour skipped by the US daylight saving transition.
        fetch_offset = timedelta(
            minutes=5 * rng.randrange(50), microseconds=rng.randrange(2)
        )
        fetched_at = datetime(2025, 3, 9, 1) + fetch_offset
        for day in rng.sample(days, 4) + [str(rng.choice(DAYS)), None]:
            quote_id += rng.choice([1, 1, 1, 70])
            rows.append(
                make_quote(
                    quote_id, ticker, day, rng.choice(clean_prices), str(fetched_at)
                )
            )
            if ticker in ("DIRTY", None):
                rows[-1][rng.choice(["open_px", "close_px"])] = rng.choice(dirty_prices)
                rows[-1]["volume"] = rng.choice([None, 100, 100, MAX_VOLUME])
    restated_closes = [250, 255, 252.5, 255, 250, 255, 260, 265, 265, 270, 268]
    for n, (day, close) in enumerate(
        zip(make_weekdays(len(restated_closes)), restated_closes), start=1
    ):
        rows.append(
            make_quote(quote_id + n, "HALVED", str(day), float(close), "2025-03-10")
        )
    return rows + rng.choices(rows, k=200)


def _make_landing_files(rng: random.Random) -> list[tuple]:
    def make_ticker_csv(
        ticker: str, close: object = 5, day: str = "2025-03-10", **overrides: object
    ) -> str:
        return csv_text(
            make_csv_line(ticker, "2025-03-07", 4),
            make_csv_line(ticker, day, close, **overrides),
        )

    file_contents = {
        "A_raw_1.csv": csv_text(
            make_csv_line("NEW", "2025-03-10", 1),
            make_csv_line("NEW", "2025-03-10", 2),
            make_csv_line("abc", "2025-03-03", 3),
        ),
        "A_raw_1 (1).csv": make_ticker_csv("NEW", "1.50")
        + make_csv_line("abc", "2025-03-03", 10.005),
        "B_raw_2.csv": make_ticker_csv("NEW", 1.5)
        + make_csv_line("abc", "2025-03-03", 4)
        + "\n"
        + make_csv_line("abc", "2025-03-03", 3),
        "0_raw_rejected_rival.csv": make_ticker_csv("NEW", 99)
        + make_csv_line("NEW", "2025-02-30", 1),
        "_raw_.csv": make_ticker_csv("HIDDEN"),
        ".a+b%20:[é]_raw_x.csv": make_ticker_csv("ESCAPED"),
        "marked_raw_1.csv": "﻿\n\n"
        + make_ticker_csv("MARKED").replace("\n", "\r\n\r\n"),
        "quoted_raw_1.csv": make_ticker_csv(
            '"QUOTED"', '" 1e2 "', company='"a, ""b""\nc"', volume="12.9"
        ),
        "numbers_raw_1.csv": make_ticker_csv(
            "NUMBERS", "-.00005", "2025-03-10T23:00:00-05:00", volume="-7.02E+04"
        ),
        "limits_raw_1.csv": make_ticker_csv(
            "T" * 20, "99999999999.99994", volume=MAX_VOLUME, company="é" * 150
        ),
        "shuffled_raw_1.csv": csv_text(
            "7,x,,2025-03-10,SHUFFLED,Co,1,2,3,8,9", header=f"close,note,,{CSV_HEADER}"
        ),
        "short_raw_1.csv": csv_text(
            make_csv_line("SHORT", "2025-03-10", 1), header=f"{CSV_HEADER},optional"
        ),
        "empty_raw_1.csv": "",
        "blank_raw_1.csv": "\n\r\n",
        "header_raw_1.csv": CSV_HEADER,
        "capital_raw_1.csv": make_ticker_csv("CAPITAL").replace("close", "Close"),
        "page_raw_1.csv": "<html>\n<body>try again later</body>\n</html>",
        "spaces_raw_1.csv": make_ticker_csv("SPACES") + " \n",
        "cut_raw_1.csv": make_ticker_csv("CUT") + '2025-03-11,CUT,"Half a na',
        "surplus_raw_1.csv": make_ticker_csv("SURPLUS", volume="100,"),
        "wide_raw_1.csv": make_ticker_csv("T" * 21, company="é" * 151),
        "other_RAW_1.csv": make_ticker_csv("IGNORED"),
        "other_raw_1.csv.tmp": make_ticker_csv("IGNORED"),
    }
    for i, price in enumerate(
        [
            "",
            "NaN",
            "inf",
            "1d",
            "0x10",
            "1_0",
            "1e11",
            "99999999999.99995",
            '"1,204.50"',
        ]
    ):
        file_contents[f"price_raw_{i}.csv"] = make_ticker_csv(f"PRICE{i}", price)
    for i, day in enumerate(
        ["", "2025-3-10", " 2025-03-10", "0000-01-01", "2025-13-01", "20250310"]
    ):
        file_contents[f"date_raw_{i}.csv"] = make_ticker_csv(f"DATE{i}", day=day)
    for i, volume in enumerate(["", "many", MAX_VOLUME + 1, "1e19"]):
        file_contents[f"volume_raw_{i}.csv"] = make_ticker_csv(
            f"VOLUME{i}", volume=volume
        )
    return [
        (name, datetime(2025, 3, rng.randrange(10, 16)), text)
        for name, text in file_contents.items()
    ]


def _make_sectors() -> list[tuple]:
    return [
        *(
            (symbol, "Chains", 1)
            for symbol in ("LINK1", "LINK2", "LINK2", "FROZEN.NS", "THAWS", "UNKNOWN")
        ),
        *(
            (symbol, "chains ", 2)
            for symbol in ("LINK2", "LINK3.NS", "THAWS", "EXTREME", "BIG", "CANCELS")
        ),
        *(
            (symbol, "Twins", group)
            for symbol in ("TWIN1", "TWIN2", "TWIN3.NS")
            for group in (3, 4)
        ),
        *((symbol, "Twins", None) for symbol in EDGE_CASE_SYMBOLS),
        ("ZQINDEX", None, 3),
        ("ONCE", "Unclassified", None),
        (None, "Twins", 3),
    ]


def _make_splits() -> list[tuple]:
    return [
        ("LINK1", date(2024, 11, 4), 2, 1),
        ("LINK1", date(2024, 11, 4), 3, 1),
        ("LINK1", date(2024, 11, 4), 3, 2),
        ("LINK1", date(2025, 3, 31), 1, 10),
        ("LINK1", date(2025, 4, 1), 5, 1),
        ("LINK2", None, 2, 1),
        ("LINK2", date(2024, 12, 2), 0, 1),
        ("LINK2", date(2024, 12, 3), 2, None),
        ("EXTREME", date(2024, 1, 24), 2, 1),
        ("EXTREME", date(2024, 1, 24), 2, 1),
        ("HALVED", date(2024, 1, 2), 2, 1),
        ("UNKNOWN", date(2024, 1, 1), 2, 1),
    ]


def _make_calendar() -> list[tuple]:
    days = make_weekdays(375, date(2023, 10, 23))
    sessions = [
        (day, market)
        for i, day in enumerate(days)
        for market, holiday_interval in (("US", 23), ("IN", 17))
        if i % holiday_interval
    ]
    return [*sessions, *sessions[:40], (date(2024, 3, 2), "XX")]
