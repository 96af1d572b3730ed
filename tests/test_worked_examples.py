"""Tests for the analytics operators on short series with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from barmill.operators.correlation import compute_rolling_beta
from barmill.operators.risk import max_drawdown
from barmill.operators.sessions import build_refetch_plan
from barmill.operators.signals import detect_implied_splits
from barmill.operators.trends import trailing_returns, year_range
from tests.rows import (
    make_bar,
    make_bars_df,
    make_input_df,
    make_quote,
    series,
    collect_tuples,
    make_weekdays,
)


def test_detects_splits_from_ratio_of_stored_to_restated_closes(spark):
    stored_and_quoted = {
        "AFTER_LOAD": ([500, 510, 505, 515], [100, 102, 101, 103]),
        "LAST_BAR": ([30, 33, 36, 12], [10, 11, 12, 12]),
        "PENNY": ([0.12, 0.13, 1.27, 1.31], [1.24, 1.26, 1.27, 1.31]),
        "UNLISTED": ([80, 82, 42, 43], [40, 41, 42, 43]),
        "ROUNDED": ([0.01, 0.01, 0.02, 0.02], [0.0149, 0.0149, 0.0151, 0.0151]),
        "GLITCH": ([10, 10, 10, 1000], [10, 10, 10, 10]),
        "CRASH": ([10, 10, 5, 5], [10, 10, 5, 5]),
    }
    bars_df = make_bars_df(
        spark,
        *(series(symbol, stored) for symbol, (stored, _) in stored_and_quoted.items()),
    )
    days = list(map(str, make_weekdays(4)))
    closes = [
        (symbol, *close)
        for symbol, (_, quoted) in stored_and_quoted.items()
        for close in zip(days, quoted)
    ]
    quotes_df = make_input_df(
        spark,
        "vendor_quotes",
        [make_quote(n, *close, "2024-03-01") for n, close in enumerate(closes)],
    )
    listed_splits = [
        ("AFTER_LOAD", date(2024, 2, 26), 5, 1),
        ("PENNY", date(2024, 1, 3), 1, 10),
        ("UNLISTED", date(2024, 2, 1), 2, 1),
    ]

    implied_splits_df = detect_implied_splits(
        bars_df, quotes_df, make_input_df(spark, "stock_splits", listed_splits)
    )
    columns = [
        "symbol",
        "day(last_old_date)",
        "day(trade_date)",
        "round(new_per_old_share, 2)",
        "is_listed",
    ]
    assert collect_tuples(implied_splits_df, *columns) == [
        ("AFTER_LOAD", 4, None, 5, True),
        ("LAST_BAR", 3, 4, 3, False),
        ("PENNY", 2, 3, 0.1, True),
        ("UNLISTED", 2, 3, 2, False),
    ]


def test_max_drawdown_reports_peak_trough_and_recovery(spark):
    histories = {"BACK": [100, 90, 120, 60, 80, 120], "DOWN": [10, 0, 8], "UP": [1, 2]}
    drawdowns_df = max_drawdown(
        make_bars_df(spark, *(series(*history) for history in histories.items()))
    )
    assert collect_tuples(
        drawdowns_df,
        "symbol",
        "drawdown_pct",
        "day(peak_date)",
        "day(trough_date)",
        "day(recovery_date)",
    ) == [
        ("BACK", 50, 3, 4, 8),
        ("DOWN", 20, 1, 3, None),
        ("UP", 0, None, None, None),
    ]


def test_trailing_returns_use_latest_close_as_of_lookback_date(spark):
    closes = {"2023-03-28": 50, "2023-12-27": 80, "2023-12-29": 100}
    closes |= {"2024-02-28": 160, "2024-02-29": 1, "2024-03-28": 200}
    returns_df = trailing_returns(
        make_bars_df(
            spark, [make_bar("AAA", day, close) for day, close in closes.items()]
        )
    )
    columns = [
        "string(trade_date)",
        *(f"return_{period}_pct" for period in ("1m", "3m", "12m", "ytd")),
    ]
    assert collect_tuples(returns_df, *columns) == [
        ("2023-03-28", None, None, None, None),
        ("2023-12-29", 100, 100, None, None),
        ("2024-02-29", -99, -98, None, -99),
        ("2024-03-28", 25, 150, 300, 100),
    ]


def test_rolling_high_low_excludes_prices_older_than_52_weeks(spark):
    closes = {
        "2023-01-02": 30,
        "2023-06-01": 10,
        "2023-12-29": 20,
        "2024-01-05": 15,
        "2024-07-01": 18,
    }
    high_low_df = year_range(
        make_bars_df(
            spark, [make_bar("AAA", day, close) for day, close in closes.items()]
        )
    )
    assert [
        row[1:]
        for row in collect_tuples(high_low_df, "trade_date", "high_52w", "low_52w")
    ] == [
        (30, 30),
        (30, 10),
        (30, 10),
        (20, 10),
        (20, 15),
    ]


def test_beta_doubles_for_squared_prices_and_flips_sign_for_inverse_prices(spark):
    index_closes = [1, 2, 4, 2, 8]
    histories = {
        "INDEX": index_closes,
        "SQUARE": [n * n for n in index_closes],
        "INVERSE": [8 / n for n in index_closes],
    }
    betas_df = compute_rolling_beta(
        make_bars_df(spark, *(series(*history) for history in histories.items())),
        "INDEX",
        days=3,
    )
    assert collect_tuples(
        betas_df, "symbol", "day(trade_date)", "beta", "correlation"
    ) == [
        (symbol, day, pytest.approx(beta), pytest.approx(correlation))
        for symbol, beta, correlation in (("INVERSE", -1, -1), ("SQUARE", 2, 1))
        for day in (4, 5)
    ]


def test_refetch_plan_starts_at_first_missing_session(spark):
    days = make_weekdays(5)
    stored_sessions = {
        "WHOLE": [0, 1, 2, 3, 4],
        "LISTED_LATE": [3, 4],
        "HOLES": [0, 2, 3],
        "BEHIND": [0, 1, 2],
    }
    bars_df = make_bars_df(
        spark,
        [
            make_bar(symbol, days[n], 1)
            for symbol, day_indices in stored_sessions.items()
            for n in day_indices
        ],
    )
    watchlist_df = make_input_df(
        spark, "watchlist", [(ticker, "Co") for ticker in (*stored_sessions, "NEW")]
    )
    plan_df = build_refetch_plan(
        watchlist_df,
        bars_df,
        make_input_df(spark, "trading_calendar", [(day, "US") for day in days]),
        days[-1],
    )
    assert collect_tuples(plan_df) == [
        ("BEHIND", "behind", days[3], 2),
        ("HOLES", "holes", days[1], 2),
        ("NEW", "never_loaded", days[0], 5),
    ]
