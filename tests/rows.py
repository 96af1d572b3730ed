"""Helpers for building small input tables from Python values. All symbols and companies are fictitious."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barmill.schemas import INPUT_TABLES

RUN_TIME = datetime(2025, 3, 31, 12, 30)
LOADED_AT = datetime(2025, 1, 15, 12, 30)
CSV_HEADER = "date,ticker,company,open,high,low,close,volume"

_TEXT = pa.string()
_DAY = pa.date32()
_MOMENT = pa.timestamp("us")
_WHOLE = pa.int64()
_PRICE_FIELDS = ("open", "high", "low", "close")
_TABLE_SCHEMAS = {
    "watchlist": {"ticker": _TEXT, "company": _TEXT},
    "vendor_quotes": {
        "quote_id": _WHOLE,
        "ticker": _TEXT,
        "bar_time": _MOMENT,
        **{f"{field}_px": pa.float64() for field in _PRICE_FIELDS},
        "volume": _WHOLE,
        "fetched_at": _MOMENT,
    },
    "landing_files": {"file_name": _TEXT, "arrived_at": _MOMENT, "csv_text": _TEXT},
    "stock_prices_raw": {
        "id": _WHOLE,
        "trade_date": _DAY,
        "symbol": _TEXT,
        "company_name": _TEXT,
        **{f"{field}_price": pa.decimal128(15, 4) for field in _PRICE_FIELDS},
        "volume": _WHOLE,
        "ingested_at": _MOMENT,
    },
    "symbol_sectors": {"symbol": _TEXT, "sector": _TEXT, "peer_group": _WHOLE},
    "stock_splits": {
        "symbol": _TEXT,
        "ex_date": _DAY,
        "new_shares": pa.int32(),
        "old_shares": pa.int32(),
    },
    "trading_calendar": {"session_date": _DAY, "market": _TEXT},
}
_TABLE_SCHEMAS["legacy_prices_raw"] = _TABLE_SCHEMAS["stock_prices_raw"]


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow input table from tuples or dicts, assigning increasing IDs to bars that have none."""
    columns = _TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [{"id": 3 * i + 1, **row} for i, row in enumerate(records)], pa.schema(columns)
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def make_bars_df(spark: SparkSession, *batches: Iterable[dict]) -> DataFrame:
    return make_input_df(
        spark, "stock_prices_raw", [row for batch in batches for row in batch]
    )


def make_raw_df(spark: SparkSession, *batches: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of bars with the full schema of the warehouse's raw table."""
    return make_bars_df(spark, *batches).selectExpr("*", "string(null) as source_file")


def make_bar(
    symbol: str, day: date | str, close: object, volume: int = 100, **changes: object
) -> dict:
    """Build a bar with open, high and low offset from the close, so tests catch reads of the wrong column."""
    close = round(Decimal(str(close)), 4)
    step = 1 if abs(close) < 10**10 else 0
    return {
        "trade_date": date.fromisoformat(str(day)),
        "symbol": symbol,
        "company_name": f"{symbol} Co",
        "open_price": close - step,
        "high_price": close + 2 * step,
        "low_price": close - 2 * step,
        "close_price": close,
        "volume": volume,
        "ingested_at": LOADED_AT,
        **changes,
    }


def make_weekdays(count: int, start: date = date(2024, 1, 1)) -> list[date]:
    days = (start + timedelta(days=n) for n in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count]


def series(
    symbol: str,
    closes: Sequence[object],
    start: date = date(2024, 1, 1),
    **changes: object,
) -> list[dict]:
    """Build one bar per closing price on consecutive weekdays."""
    return [
        make_bar(symbol, day, close, **changes)
        for day, close in zip(make_weekdays(len(closes), start), closes)
    ]


def make_quote(
    quote_id: int,
    ticker: str | None,
    day: str | None,
    close: float | None,
    fetched_at: str,
    **changes,
) -> dict:
    return {
        "quote_id": quote_id,
        "ticker": ticker,
        "bar_time": day and datetime.fromisoformat(day),
        **{f"{field}_px": close for field in _PRICE_FIELDS},
        "volume": 100,
        "fetched_at": datetime.fromisoformat(fetched_at),
        **changes,
    }


def make_csv_line(
    ticker: str,
    day: str,
    close: object,
    volume: object = 100,
    company: str = "Made Up Co",
) -> str:
    return f"{day},{ticker},{company},1,2,0.5,{close},{volume}"


def csv_text(*lines: str, header: str = CSV_HEADER) -> str:
    return "\n".join([header, *lines]) + "\n"


def collect_tuples(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting SQL expressions first."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
