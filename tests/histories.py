"""Load stored bars as plain Python and NumPy values for brute-force comparisons."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq


def load_closes_by_symbol(data_dir: str) -> dict[str, list[tuple[date, Decimal]]]:
    bars = pq.read_table(
        f"{data_dir}/stock_prices_raw.parquet",
        columns=["symbol", "trade_date", "close_price"],
    )
    closes_by_symbol = defaultdict(list)
    for symbol, day, close in sorted(zip(*bars.to_pydict().values())):
        closes_by_symbol[symbol].append((day, close))
    return closes_by_symbol


def load_returns_by_symbol(data_dir: str) -> dict[str, dict[date, float]]:
    return {
        symbol: {
            day: math.log(close / prev_close)
            for (_, prev_close), (day, close) in zip(closes, closes[1:])
            if prev_close > 0 and close > 0
        }
        for symbol, closes in load_closes_by_symbol(data_dir).items()
    }


def build_return_matrix(data_dir: str) -> tuple[list[str], list[date], np.ndarray]:
    """Return the symbols with at least 60 returns, their dates, and a matrix of clipped returns with 0 where missing."""
    returns_by_symbol = {
        symbol: returns
        for symbol, returns in load_returns_by_symbol(data_dir).items()
        if len(returns) >= 60
    }
    days = sorted(set().union(*returns_by_symbol.values()))
    return (
        list(returns_by_symbol),
        days,
        np.clip(
            [
                [returns.get(day, 0.0) for day in days]
                for returns in returns_by_symbol.values()
            ],
            -0.2,
            0.2,
        ),
    )


def returns_to_prices(returns: np.ndarray) -> list[float]:
    return (1000 * np.exp(np.cumsum(returns))).round(4).tolist()
