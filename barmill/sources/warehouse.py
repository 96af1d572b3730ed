"""The warehouse: an append-only ``raw`` namespace and a recomputable ``mart`` namespace."""

from __future__ import annotations

from pyspark.sql import SparkSession

from barmill.schemas import (
    BAR_KEY,
    DAILY_MART_SCHEMA,
    MONTH_KEY,
    MONTHLY_MART_SCHEMA,
    RAW_BARS_SCHEMA,
)
from barmill.sources.bucketed import BucketedTable
from barmill.sources.table import Table

LOAD_LOG_SCHEMA = (
    "file_name string, path string, status string, reason string, inserted bigint, skipped bigint, "
    "loaded_at timestamp_ntz"
)
RUN_JOURNAL_SCHEMA = (
    "run_date date, ticker string, status string, reason string, extracted bigint, inserted bigint, skipped bigint, "
    "stored_bars bigint, first_date date, last_date date, last_close decimal(15,4)"
)


def open_raw_table(spark: SparkSession, path: str) -> BucketedTable:
    """Open the raw table, the append-only source of truth with one bar per symbol and day."""
    return BucketedTable(
        spark, path, RAW_BARS_SCHEMA, BAR_KEY, "trade_date", unique=True
    )


def open_load_log(raw: Table) -> Table:
    """Open the load log, which is stored next to ``raw`` and records the outcome of each file in every load.

    A load stages its log entry and references it in the raw table's commit. Opening the log commits any pending
    entry, so the two tables stay consistent even if the load was interrupted between the two commits.
    """
    load_log = Table(raw.spark, f"{raw.folder.uri}_load_log", LOAD_LOG_SCHEMA)
    entry = raw.head().notes.get("log_entry")
    head = load_log.head()
    if entry and entry["after_version"] == head.version:
        load_log.append_staged(entry["folder"], head, **entry["notes"])
    return load_log


class Marts:
    """The daily and monthly marts, stored under one location alongside their data quality check results."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location)
        self.daily = BucketedTable(
            spark,
            f"{location}/stock_daily_mart",
            DAILY_MART_SCHEMA,
            BAR_KEY,
            "trade_date",
        )
        self.monthly = BucketedTable(
            spark,
            f"{location}/stock_monthly_mart",
            MONTHLY_MART_SCHEMA,
            MONTH_KEY,
            "month_start",
        )

    def create(self) -> Marts:
        """Create the marts if they do not exist."""
        self.daily.create()
        self.monthly.create()
        return self


class Warehouse:
    """The ``raw`` and ``mart`` namespaces under one root directory, plus the ``journal`` of scheduled runs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.raw = open_raw_table(spark, f"{root}/raw/stock_prices_raw")
        self.marts = Marts(spark, f"{root}/mart")
        self.journal = BucketedTable(
            spark,
            f"{root}/raw/run_journal",
            RUN_JOURNAL_SCHEMA,
            ["ticker", "run_date"],
            "run_date",
        )

    @property
    def tables(self) -> dict[str, BucketedTable]:
        return {
            "raw.stock_prices_raw": self.raw,
            "mart.stock_daily_mart": self.marts.daily,
            "mart.stock_monthly_mart": self.marts.monthly,
        }

    def create(self) -> Warehouse:
        """Create the raw table and the marts if they do not exist. Idempotent."""
        self.raw.create()
        self.marts.create()
        return self

    def compact(self) -> None:
        """Compact the files accumulated by loads. The data is unchanged, and existing readers keep their snapshot."""
        for table in self.tables.values():
            table.compact()

    def register_views(self) -> None:
        """Register views such as ``raw.stock_prices_raw`` over the current snapshots of the tables and both logs."""
        for name, table in {
            **self.tables,
            "raw.load_log": open_load_log(self.raw),
            "raw.run_journal": self.journal,
        }.items():
            namespace = name.partition(".")[0]
            location = table.folder.uri.rpartition("/")[0].replace("'", r"\'")
            self.spark.sql(
                f"create schema if not exists {namespace} location '{location}'"
            )
            self.spark.sql(f"create or replace view {name} as {table.as_sql()}")
