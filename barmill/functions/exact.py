"""Exact fixed-point arithmetic on stored prices.

A stored price has four decimal places, so it is an integer number of *units* of 0.0001.
Window frames sum units as 64-bit integers, which is exact and about twice as fast
as summing decimals. Every result is rounded once, half away from zero, and is null
on overflow, whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DecimalType

from barmill.schemas import PRICE, RETURN_PCT_TYPE, VOLATILITY_TYPE


def to_units(price: str) -> Column:
    """Convert a four-decimal value to integer units of 0.0001."""
    return expr(f"cast({price} * 10000 as bigint)")


def from_units(units: str, result_type: DecimalType = PRICE) -> Column:
    """Convert an unscaled integer to ``result_type``, applying that type's scale."""
    unit_size = f"{10**-result_type.scale:.{result_type.scale}f}"
    return expr(
        f"try_cast(try_cast({units} as decimal(18,0)) * {unit_size} as {result_type.simpleString()})"
    )


def round_decimal(value: str, result_type: DecimalType) -> Column:
    """Round a decimal half away from zero to the scale of ``result_type``."""
    return expr(f"try_cast({value} as {result_type.simpleString()})")


def rounded_mean(
    total_units: str, count: str, result_type: DecimalType = PRICE
) -> Column:
    """Compute the rounded mean of ``count`` values that sum to ``total_units``; null if ``count`` is 0."""
    divisor = f"(nullif({count}, 0) * {10 ** (4 - result_type.scale)}L)"
    numerator = f"2 * {total_units} + if({total_units} < 0, -{divisor}, {divisor})"
    return from_units(f"({numerator}) div (2 * {divisor})", result_type)


def pct_change(
    new: str, old: str, result_type: DecimalType = RETURN_PCT_TYPE
) -> Column:
    """Compute ``(new - old) / old * 100`` for two prices; null if ``old`` is null or zero.

    Casting the numerator to scale 6 makes Spark divide to 22 decimal places, which is enough
    to distinguish an exact rounding tie from a near tie for any two stored prices.
    """
    ratio = f"try_divide(cast({new} - {old} as decimal(18,6)), {old})"
    return expr(
        f"try_cast(round({ratio}, {result_type.scale + 2}) * 100 as {result_type.simpleString()})"
    )


def pct_change_of_units(
    new: str, old: str, result_type: DecimalType = RETURN_PCT_TYPE
) -> Column:
    """Compute :func:`pct_change` for prices in units, using integer division unless it would overflow."""
    diff = f"(({new} - {old}) * if({old} < 0, -1, 1))"
    scaled = f"({diff} * {2 * 10 ** (result_type.scale + 2)} + if({diff} < 0, -1, 1) * abs({old})) div (2 * abs({old}))"
    prices = (
        f"cast({units} * 0.0001 as {PRICE.simpleString()})" for units in (new, old)
    )
    return when(
        expr(f"{old} != 0 and abs({diff}) < {10**12}"), from_units(scaled, result_type)
    ).otherwise(pct_change(*prices, result_type))


def estimate_stddev(deltas: Sequence[str], count: str) -> Column:
    """Estimate the population standard deviation of ``count`` prices in millionths, as a double.

    ``deltas`` are the differences, in units, between one of the prices and the others, with 0 for
    a missing price. Shifting the data by one of its own values avoids catastrophic cancellation.
    """
    total = f"({' + '.join(deltas)})"
    sum_sq = " + ".join(f"double({delta}) * {delta}" for delta in deltas)
    return expr(
        f"100 * sqrt({count} * ({sum_sq}) - double({total}) * {total}) / {count}"
    )


def rounded_stddev(estimate: str, deltas: Sequence[str], count: str) -> Column:
    """Round the standard deviation to six decimal places, given the result of :func:`estimate_stddev`.

    The estimate is accurate enough for nearly every row. When it is too close to a rounding tie, or too
    large, for its last digit to be reliable, it is refined with one Newton step on the exact variance.
    """

    def square(value: str) -> str:
        return f"cast({value} as decimal(18,0)) * cast({value} as decimal(18,0))"

    rounded = f"bigint(rint({estimate}))"
    sum_sq = f"aggregate(array({', '.join(deltas)}), cast(0 as decimal(38,0)), (sum, gap) -> sum + {square('gap')})"
    residual = f"10000 * ({count} * {sum_sq} - {square(' + '.join(deltas))}) - {square(f'{count} * {rounded}')}"
    newton_step = f"double({residual}) / ({count} * {count} * ({estimate} + {rounded}))"
    is_reliable = f"abs({estimate} - {rounded}) < 0.5D - {estimate} * 1e-14"
    return from_units(
        f"{rounded} + if({is_reliable}, 0, floor(0.5D + {newton_step}))",
        VOLATILITY_TYPE,
    )


def decimal_sum(column: str) -> Column:
    """Sum 64-bit integers as a 38-digit decimal, so that no partial sum overflows."""
    return expr(f"sum(cast({column} as decimal(38,0)))")


def bigint_sum(column: str) -> Column:
    """Sum integers as a bigint. Overflow gives null only if the final total does not fit in 64 bits."""
    return expr(f"try_cast(sum(cast({column} as decimal(38,0))) as bigint)")
