"""Tests that compare operators not expressible in SQL with per-symbol Python reference implementations."""

from __future__ import annotations

from decimal import Decimal
from statistics import fmean, pstdev

import pyarrow as pa

from barmill.queries.series import (
    bull_bear_phases,
    exponential_averages,
    robust_volatility,
)
from tests.comparing import assert_same_rows
from tests.histories import load_closes_by_symbol, load_returns_by_symbol


def assert_rows(actual, expected: list[tuple]) -> None:
    actual = actual.toArrow()
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))


def test_exponential_averages(spark, data_dir):
    expected = []
    for symbol, closes in load_closes_by_symbol(data_dir).items():
        short_ema = long_ema = float(closes[0][1])
        for day, close in closes:
            short_ema += (float(close) - short_ema) * 2 / 8
            long_ema += (float(close) - long_ema) * 2 / 31
            expected.append((symbol, day, close, short_ema, long_ema))
    assert_rows(exponential_averages(spark, data_dir), expected)


def test_bull_and_bear_phases(spark, data_dir):
    expected = []
    for symbol, closes in load_closes_by_symbol(data_dir).items():
        phases = []
        for day, close in (bar for bar in closes if bar[1] > 0):
            if not phases:
                phases.append({})
            elif len(phases) % 2 == 1 and close <= Decimal("0.8") * max(
                phases[-1].values()
            ):
                phases.append({})
            elif len(phases) % 2 == 0 and close >= Decimal("1.2") * min(
                phases[-1].values()
            ):
                phases.append({})
            phases[-1][day] = close
        for phase_no, phase in enumerate(phases, start=1):
            phase_type, extreme_fn = ("bull", max) if phase_no % 2 else ("bear", min)
            extreme_date = extreme_fn(phase, key=phase.get)
            expected.append(
                (
                    symbol,
                    phase_no,
                    phase_type,
                    min(phase),
                    max(phase),
                    len(phase),
                    phase[extreme_date],
                    extreme_date,
                )
            )
    assert_rows(bull_bear_phases(spark, data_dir), expected)


def test_robust_volatility(spark, data_dir):
    expected = []
    for symbol, returns in load_returns_by_symbol(data_dir).items():
        if len(returns) < 30:
            continue
        inliers, iterations = list(returns.values()), 0
        while stddev := pstdev(inliers):
            mean = fmean(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3.5 * stddev
            ]
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        expected.append(
            (
                symbol,
                len(returns),
                len(inliers),
                iterations,
                pstdev(returns.values()),
                pstdev(inliers),
            )
        )
    assert any(row[3] > 1 for row in expected)
    assert_rows(robust_volatility(spark, data_dir), expected)
