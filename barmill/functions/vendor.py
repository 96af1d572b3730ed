"""Expressions for the vendor's floating-point quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from barmill.schemas import VENDOR_PRICE_COLUMNS

# Closing prices within this tolerance are treated as equal, to allow for rounding to cents.
CENT_TOLERANCE = 0.00555


def is_finite(*prices: str) -> Column:
    """Check that none of the prices is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return expr(
        " and ".join(f"{p} is not null and abs({p}) < double('inf')" for p in prices)
    )


def is_complete() -> Column:
    """Check that a quote has a ticker, a timestamp, a volume and four finite prices."""
    has_required_fields = expr(
        "ticker is not null and bar_time is not null and volume is not null"
    )
    return has_required_fields & is_finite(*VENDOR_PRICE_COLUMNS)


def round_to_cents(price: str) -> Column:
    """Round a price to two decimal places, matching numpy and pandas; null if the result is not finite.

    The scaled double is rounded half to even: 0.125 gives 0.12 and 0.545 gives 0.55.
    Spark's ``round`` and ``bround`` each give different results for some half cents.
    """
    rounded = f"rint({price} * 100D) / 100D"
    return expr(f"if(abs({rounded}) < double('inf'), {rounded}, null)")
