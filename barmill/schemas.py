"""Column names, types and limits for the input and warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(15, 4)
RETURN_PCT_TYPE = DecimalType(10, 4)
VOLATILITY_TYPE = DecimalType(15, 6)

# Maximum symbol and company name lengths in the raw table, in characters.
MAX_SYMBOL_LENGTH = 20
MAX_COMPANY_LENGTH = 150

BAR_KEY = ["symbol", "trade_date"]
MONTH_KEY = ["symbol", "month_start", "company_name"]

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
VENDOR_PRICE_COLUMNS = ["open_px", "high_px", "low_px", "close_px"]

# Landing file header columns and the raw table columns they map to, by position.
LANDING_COLUMNS = [
    "date",
    "ticker",
    "company",
    "open",
    "high",
    "low",
    "close",
    "volume",
]
BAR_COLUMNS = ["trade_date", "symbol", "company_name", *PRICE_COLUMNS, "volume"]

DAILY_METRICS = ["daily_return_pct", "ma_7d", "ma_30d", "volatility_7d"]

_STORED_BARS_DDL = (
    "id bigint, trade_date date, symbol string, company_name string, open_price decimal(15,4), "
    "high_price decimal(15,4), low_price decimal(15,4), close_price decimal(15,4), "
    "volume bigint, ingested_at timestamp_ntz"
)
INPUT_TABLES = {
    "watchlist": "ticker string, company string",
    "vendor_quotes": (
        "quote_id bigint, ticker string, bar_time timestamp_ntz, open_px double, high_px double, "
        "low_px double, close_px double, volume bigint, fetched_at timestamp_ntz"
    ),
    "landing_files": "file_name string, arrived_at timestamp_ntz, csv_text string",
    "stock_prices_raw": _STORED_BARS_DDL,
    "legacy_prices_raw": _STORED_BARS_DDL,
    "symbol_sectors": "symbol string, sector string, peer_group bigint",
    "stock_splits": "symbol string, ex_date date, new_shares int, old_shares int",
    "trading_calendar": "session_date date, market string",
}


def _required_field(name: str, data_type: DataType, **limits: int) -> StructField:
    return StructField(name, data_type, nullable=False, metadata=limits)


RAW_BARS_SCHEMA = StructType(
    [
        _required_field("id", LongType()),
        _required_field("trade_date", DateType()),
        _required_field("symbol", StringType(), max_length=MAX_SYMBOL_LENGTH),
        _required_field("company_name", StringType(), max_length=MAX_COMPANY_LENGTH),
        *(_required_field(name, PRICE) for name in PRICE_COLUMNS),
        _required_field("volume", LongType()),
        _required_field("ingested_at", TimestampNTZType()),
        # The landing file a bar was loaded from; null for bars registered from external files.
        StructField("source_file", StringType()),
    ]
)

DAILY_MART_SCHEMA = StructType(
    [
        _required_field("id", LongType()),
        _required_field("trade_date", DateType()),
        _required_field("symbol", StringType()),
        _required_field("company_name", StringType()),
        *(_required_field(name, PRICE) for name in PRICE_COLUMNS),
        _required_field("volume", LongType()),
        StructField("daily_return_pct", RETURN_PCT_TYPE),
        StructField("ma_7d", PRICE),
        StructField("ma_30d", PRICE),
        StructField("volatility_7d", VOLATILITY_TYPE),
        _required_field("transformed_at", TimestampNTZType()),
    ]
)

MONTHLY_MART_SCHEMA = StructType(
    [
        _required_field("id", LongType()),
        _required_field("month_start", DateType()),
        _required_field("symbol", StringType()),
        _required_field("company_name", StringType()),
        _required_field("avg_close_price", PRICE),
        _required_field("min_close_price", PRICE),
        _required_field("max_close_price", PRICE),
        _required_field("month_open_price", PRICE),
        _required_field("month_close_price", PRICE),
        StructField("monthly_return_pct", RETURN_PCT_TYPE),
        StructField("total_volume", LongType()),
        _required_field("trading_days", IntegerType()),
        _required_field("transformed_at", TimestampNTZType()),
    ]
)

# Business columns of each mart, excluding the id and the audit timestamp.
DAILY_COLUMNS = DAILY_MART_SCHEMA.names[1:-1]
MONTHLY_COLUMNS = MONTHLY_MART_SCHEMA.names[1:-1]
