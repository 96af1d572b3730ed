"""Download live quotes per ticker through a user-supplied vendor client."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from barmill.sources.scratch import checkpoint_reliably

# Takes a ticker and a number of years, and returns daily bars indexed by date.
VendorClient = Callable[[str, int], pd.DataFrame]

_PRICE_COLUMNS = ["open", "high", "low", "close"]
_QUOTES_SCHEMA = "date date, ticker string, open double, high double, low double, close double, volume double, quote_id bigint"


def download_quotes(
    watchlist_df: DataFrame,
    client: VendorClient,
    years: int,
    connections: int = 8,
    pause_seconds: float = 3,
) -> DataFrame:
    """Download bars for every ticker in the watchlist, in the extract job's input schema.

    ``connections`` tasks download in parallel, each pausing between requests to stay under the
    vendor's rate limit. A failed download is logged and produces no rows, which the extract
    job then reports. The result is checkpointed to avoid repeating the vendor requests.
    """

    def download_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tickers = (ticker for batch in batches for ticker in batch["ticker"])
        for request_index, ticker in enumerate(tickers):
            time.sleep(pause_seconds if request_index else 0)
            try:
                quotes_pdf = _normalize_quotes(client(ticker, years), ticker)
            except Exception as exc:
                logging.getLogger("barmill").warning(
                    "no quotes for %r: %s", ticker, exc
                )
            else:
                yield quotes_pdf

    quotes_df = (
        watchlist_df.select("ticker")
        .repartition(connections, "ticker")
        .mapInPandas(download_partition, _QUOTES_SCHEMA)
    )
    return checkpoint_reliably(
        quotes_df.selectExpr(
            "* except (volume)", "try_cast(volume as bigint) as volume"
        )
    )


def _normalize_quotes(bars_pdf: pd.DataFrame, ticker: str) -> pd.DataFrame:
    """Convert the date index to a column, preserving the local date, and flatten MultiIndex column names.

    A download may contain today's bar twice. ``quote_id`` is the row position, so deduplication keeps the later row.
    """
    renamed_pdf = bars_pdf.set_axis(
        bars_pdf.columns.get_level_values(0).str.lower(), axis="columns"
    )
    numeric_pdf = renamed_pdf[[*_PRICE_COLUMNS, "volume"]].astype(float)
    quotes_pdf = numeric_pdf.assign(
        date=pd.DatetimeIndex(bars_pdf.index).date,
        ticker=ticker,
        quote_id=range(len(bars_pdf)),
    )
    return quotes_pdf.reset_index(drop=True)
