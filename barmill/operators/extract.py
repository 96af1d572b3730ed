"""Transform vendor quotes into CSV content for landing files."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from barmill.functions.csv_cells import quoted
from barmill.functions.dates import to_local_date
from barmill.functions.labels import landing_file_name
from barmill.functions.vendor import round_to_cents
from barmill.operators.keys import last_per_key
from barmill.schemas import LANDING_COLUMNS

LOOK_BACK_YEARS = 5

_PRICES = ["open", "high", "low", "close"]
_QUOTE_COLUMNS = ["date", "ticker", *_PRICES, "volume"]
# Present in feeds with repeated downloads; used to pick the latest quote for each day.
_RECENCY_COLUMNS = ["fetched_at", "quote_id"]
_VENDOR_COLUMN_MAP = {
    "bar_time": "date",
    "open_px": "open",
    "high_px": "high",
    "low_px": "low",
    "close_px": "close",
}
_COVERAGE_AGGREGATES = [
    "count(*) as bars",
    "min(date) as first_date",
    "max(date) as last_date",
]
# Matches a pandas MultiIndex column name as stored in Parquet: ('Close', 'XYZ').
_MULTI_INDEX_PATTERN = re.compile(r"\('([^']*)', .*\)")


def normalize_columns(quotes: DataFrame) -> DataFrame:
    """Rename vendor columns to their landing names, ignoring case, and drop unrecognised columns."""
    names = [_MULTI_INDEX_PATTERN.sub(r"\1", name).lower() for name in quotes.columns]
    names = [_VENDOR_COLUMN_MAP.get(name, name) for name in names]
    if missing := [name for name in _QUOTE_COLUMNS if name not in names]:
        raise ValueError(f"the vendor's quotes lack {', '.join(missing)}")
    by_position = quotes.toDF(*(f"column_{i}" for i in range(len(names))))
    output_columns = [
        name for name in (*_QUOTE_COLUMNS, *_RECENCY_COLUMNS) if name in names
    ]
    return by_position.selectExpr(
        *(f"column_{names.index(name)} as {name}" for name in output_columns)
    )


def round_prices(bars: DataFrame) -> DataFrame:
    """Round the OHLC prices to cents. Non-finite prices become null."""
    return bars.withColumns({price: round_to_cents(price) for price in _PRICES})


def tag_instrument(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter to watchlist tickers and add the ``company`` column."""
    return bars.join(watchlist.select("ticker", "company"), "ticker")


def project_ohlcv(bars: DataFrame) -> DataFrame:
    """Select the eight landing columns in header order."""
    return bars.selectExpr(*LANDING_COLUMNS)


def get_latest_bars(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per ticker and day, even if incomplete, using the landing column names."""
    normalized = normalize_columns(quotes).withColumn("date", to_local_date("date"))
    order_columns = [name for name in _RECENCY_COLUMNS if name in normalized.columns]
    keyed_quotes = normalized.where("ticker is not null and date is not null")
    return last_per_key(keyed_quotes, ["ticker", "date"], order_columns).selectExpr(
        *_QUOTE_COLUMNS
    )


def extract_bars(
    quotes: DataFrame,
    watchlist: DataFrame,
    run_date: date,
    look_back_years: int = LOOK_BACK_YEARS,
) -> DataFrame:
    """Return cleaned, company-tagged bars for watchlist tickers over the lookback period ending on ``run_date``.

    The feed is deduplicated to one row per ticker and day before the watchlist join, so
    frequently polled tickers do not skew the join.
    """
    date_filter = f"date between add_months(date'{run_date}', {-12 * look_back_years}) and date'{run_date}'"
    return project_ohlcv(
        tag_instrument(
            round_prices(get_latest_bars(quotes).where(date_filter)), watchlist
        )
    )


def render_landing_files(bars: DataFrame, run_date: date) -> DataFrame:
    """Return each ticker's ``file_name``, date-ordered ``csv_text`` and :func:`compute_ticker_coverage` columns."""
    label_columns = ["ticker", "company"]
    value_columns = [name for name in LANDING_COLUMNS if name not in label_columns]
    # Use the inline() generator so that labels are quoted once per file instead of once per line.
    quoted_labels = f"inline(array(struct({', '.join(f'{quoted(name)} as {name}_cell' for name in label_columns)})))"
    cells = (
        f"{name}_cell" if name in label_columns else f"coalesce(string(bar.{name}), '')"
        for name in LANDING_COLUMNS
    )
    lines = f"transform(series, bar -> concat_ws(',', {', '.join(cells)}))"
    return (
        bars.groupBy("ticker", "company")
        .agg(
            sort_array(collect_list(struct(*value_columns))).alias("series"),
            *map(expr, _COVERAGE_AGGREGATES),
        )
        .selectExpr("*", quoted_labels)
        .select(
            "ticker",
            landing_file_name("ticker", run_date).alias("file_name"),
            expr(
                rf"concat('{','.join(LANDING_COLUMNS)}\n', array_join({lines}, '\n'), '\n') as csv_text"
            ),
            "bars",
            "first_date",
            "last_date",
        )
    )


def compute_ticker_coverage(bars: DataFrame) -> DataFrame:
    """Return each ticker's extracted bar count (``bars``), ``first_date`` and ``last_date``."""
    return bars.groupBy("ticker").agg(*map(expr, _COVERAGE_AGGREGATES))


def summarize_extract(coverage: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each watchlist ticker with its coverage columns and a ``status``, which is ``failed`` if it has no bars."""
    return (
        watchlist.select("ticker", "company")
        .join(coverage, "ticker", "left")
        .selectExpr(
            "ticker",
            "company",
            "if(bars is null, 'failed', 'ok') as status",
            "coalesce(bars, 0) as bars",
            *coverage.drop("ticker", "bars").columns,
        )
    )
