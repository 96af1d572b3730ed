"""Locale-independent names and labels derived from bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

MARKETS = ("IN", "US")


def infer_market(symbol: str = "symbol") -> Column:
    """Return ``IN`` for symbols with the Indian exchange suffix ``.NS`` and ``US`` for all others."""
    return expr(f"if(endswith({symbol}, '.NS'), 'IN', 'US') as market")


def landing_label(ticker: str, run_date: date) -> Column:
    """Build ``<ticker>_raw_<run date>.csv``, replacing each dot in the ticker with ``_``."""
    return expr(
        f"concat(replace({ticker}, '.', '_'), '_raw_{run_date.isoformat()}.csv')"
    )


def landing_file_name(ticker: str, run_date: date) -> Column:
    """Build a ticker's landing file name, which is usually its :func:`landing_label`.

    ``A.B`` and ``A_B`` must not collide, and names must fit file system length limits. A ticker that contains
    an underscore or exceeds 64 bytes is therefore replaced by its first 16 characters, a tilde and its MD5 hash.
    """
    needs_hash = f"contains({ticker}, '_') or octet_length({ticker}) > 64"
    return landing_label(
        f"if({needs_hash}, concat(left({ticker}, 16), '~', md5({ticker})), {ticker})",
        run_date,
    )


def date_label(date_col: str) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return expr(f"string({date_col})")


def format_month(date_col: str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return expr(f"left(string({date_col}), 7)")


def format_price(price: str) -> Column:
    """Format a price with exactly two decimal places and no thousands separators."""
    return expr(f"string(cast({price} as decimal(15,2)))")


def format_volume(volume: str) -> Column:
    """Format a volume as an integer with commas as thousands separators."""
    return expr(f"format_number({volume}, 0)")
