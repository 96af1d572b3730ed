"""Tests for column expressions, using Python's exact arithmetic as the reference."""

from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pyarrow as pa

from barmill.functions import exact, labels
from barmill.functions.dates import to_local_date
from barmill.functions.vendor import is_finite, round_to_cents


def evaluate(spark, expression, **columns) -> list:
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def make_price_array(*values: str) -> pa.Array:
    return pa.array(map(Decimal, values), pa.decimal128(15, 4))


def test_round_to_cents_matches_numpy_on_half_cents(spark):
    half_cents = np.arange(-2000, 20000) / 100 + 0.005
    assert (
        evaluate(spark, round_to_cents("x"), x=half_cents)
        == half_cents.round(2).tolist()
    )
    assert evaluate(spark, round_to_cents("x"), x=[0.125, 0.545, 1.005, 1.015]) == [
        0.12,
        0.55,
        1.0,
        1.01,
    ]


def test_null_nan_and_infinity_are_not_finite(spark):
    edge_cases = [None, np.nan, np.inf, -np.inf, -1.5]
    assert evaluate(spark, is_finite("x"), x=edge_cases) == [
        False,
        False,
        False,
        False,
        True,
    ]
    assert evaluate(spark, round_to_cents("x"), x=edge_cases) == [
        None,
        None,
        None,
        None,
        -1.5,
    ]


def test_pct_change_rounds_ties_away_from_zero_and_is_null_on_zero_base_or_overflow(
    spark,
):
    old = make_price_array(
        "3200", "3200", "-4", "0", "0.01", "0.01", "99999999800.0001"
    )
    new = make_price_array(
        "3200.04", "3199.96", "-5", "5", "100.0099", "100.01", "99999949800.0002"
    )
    expected = [
        text and Decimal(text)
        for text in ("0.0013", "-0.0013", "25", None, "999999", None, "0")
    ]
    assert evaluate(spark, exact.pct_change("new", "old"), new=new, old=old) == expected
    fixed_point_expr = exact.pct_change_of_units(
        "bigint(new * 10000)", "bigint(old * 10000)"
    )
    assert evaluate(spark, fixed_point_expr, new=new, old=old) == expected


def test_stddev_is_correctly_rounded_across_magnitudes(spark):
    rng = random.Random(1)
    windows = [
        [rng.randrange(-(10**digits), 10**digits) for _ in range(6)]
        for digits in list(range(1, 16)) * 200
    ]

    def compute_expected_stddev(deltas: list[int]) -> Decimal | None:
        with localcontext() as context:
            context.prec = 60
            stddev = (
                Decimal(7 * sum(d * d for d in deltas) - sum(deltas) ** 2).sqrt()
                / 70000
            )
            return (
                stddev.quantize(Decimal("0.000001"), ROUND_HALF_UP)
                if stddev < 10**9
                else None
            )

    columns = {f"gap_{i}": list(deltas) for i, deltas in enumerate(zip(*windows))}
    estimates = evaluate(spark, exact.estimate_stddev(list(columns), "7"), **columns)
    stddev_expr = exact.rounded_stddev("estimate", list(columns), "7")
    assert evaluate(spark, stddev_expr, estimate=estimates, **columns) == list(
        map(compute_expected_stddev, windows)
    )


def test_bigint_sum_overflows_only_on_final_total(spark):
    max_bigint = 2**63 - 1
    assert evaluate(
        spark, exact.bigint_sum("v"), v=[max_bigint, max_bigint, -max_bigint]
    ) == [max_bigint]
    assert evaluate(spark, exact.bigint_sum("v"), v=[max_bigint, 1]) == [None]


def test_to_local_date_ignores_utc_offset(spark):
    timestamps = ["2024-03-01 00:00:00+05:30", "2024-03-01T23:00:00-05:00", "soon"]
    assert evaluate(spark, to_local_date("t"), t=timestamps) == [
        date(2024, 3, 1),
        date(2024, 3, 1),
        None,
    ]


def test_labels(spark):
    closes = make_price_array("-0.004", "-0.005", "1234.5")
    assert evaluate(spark, labels.format_price("p"), p=closes) == [
        "0.00",
        "-0.01",
        "1234.50",
    ]
    volumes = [0, -1000, 2**63 - 1]
    assert evaluate(spark, labels.format_volume("v"), v=volumes) == [
        f"{volume:,}" for volume in volumes
    ]
    assert evaluate(spark, labels.infer_market("s"), s=["A.NS", "a.ns", "A.NS "]) == [
        "IN",
        "US",
        "US",
    ]
