"""Readers for input tables stored as Parquet files or folders named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.schemas import INPUT_TABLES


class Inputs:
    """Lazy reader for the tables in a data directory, using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self._spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))

    @property
    def watchlist(self) -> DataFrame:
        return self.read("watchlist")

    @property
    def quotes(self) -> DataFrame:
        return self.read("vendor_quotes")

    @property
    def landing_files(self) -> DataFrame:
        return self.read("landing_files")

    @property
    def bars(self) -> DataFrame:
        return self.read("stock_prices_raw")

    @property
    def legacy_bars(self) -> DataFrame:
        return self.read("legacy_prices_raw")

    @property
    def sectors(self) -> DataFrame:
        return self.read("symbol_sectors")

    @property
    def splits(self) -> DataFrame:
        return self.read("stock_splits")

    @property
    def calendar(self) -> DataFrame:
        return self.read("trading_calendar")
