"""Date and wall-clock time expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_local_date(timestamp: str) -> Column:
    """Extract the local date from a string or ``timestamp_ntz``; null if it cannot be parsed.

    UTC offsets are ignored: ``2024-03-01 00:00:00+05:30`` gives 1 March, the market's local date.
    """
    return expr(f"try_cast({timestamp} as date)")


def month_start(date_col: str = "trade_date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return expr(f"trunc({date_col}, 'month') as month_start")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, as used for the audit columns."""
    return expr(f"timestamp_ntz'{timestamp.replace(tzinfo=None).isoformat(' ')}'")


def time_bucket(timestamp: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide bucket containing a timestamp, counted from the Unix epoch."""
    epoch_minutes = f"unix_date(date({timestamp})) * 1440L + hour({timestamp}) * 60 + minute({timestamp})"
    return expr(f"floor(({epoch_minutes}) / {minutes})")


def time_bucket_start(bucket: str, minutes: int) -> Column:
    """Return the start timestamp of a :func:`time_bucket`."""
    return expr(
        f"timestamp_ntz'1970-01-01 00:00:00' + ({bucket}) * interval {minutes} minutes"
    )
