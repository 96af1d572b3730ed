"""A copy of the bars clustered for lookups, as a substitute for database indexes.

Sorting by symbol alone forces a full scan for date lookups, and vice versa. Instead, ``n`` files form a
square grid: about ``sqrt(n)`` date bands with similar row counts, each split into symbol ranges.
A date filter prunes all but one partition, a symbol filter skips all but one file per
partition using Parquet statistics, and the two combined read a single file.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline

from barmill.operators.numbering import MIN_ROWS_PER_RANGE, ROWS_PER_RANGE
from barmill.operators.reports import filter_by_symbol
from barmill.plans.reporting import log
from barmill.schemas import BAR_KEY, INPUT_TABLES
from barmill.sources.table import Table

_BAND_COLUMNS = ["band_start", "band_end"]
# Small tables still get a 4x4 grid, unless that would produce tiny files.
_SMALL_GRID_FILES = 16


class ClusteredBars:
    """A table of bars clustered by date band and symbol."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark,
            path,
            f"{INPUT_TABLES['stock_prices_raw']}, band_start date, band_end date",
        )

    def rewrite(self, bars: DataFrame, rows_per_file: int = ROWS_PER_RANGE) -> int:
        """Overwrite the table with ``bars`` and return the row count, which is validated before committing."""
        daily_counts = sorted(bars.groupBy("trade_date").count().collect())
        total_rows = sum(count for _, count in daily_counts)
        num_files = max(
            math.ceil(total_rows / rows_per_file),
            min(_SMALL_GRID_FILES, total_rows // MIN_ROWS_PER_RANGE),
            1,
        )

        def validate_row_count(written: DataFrame) -> None:
            if (written_rows := written.count()) != total_rows:
                raise RuntimeError(f"wrote {written_rows} rows instead of {total_rows}")

        banded = bars.select(
            "*",
            inline(array(_date_band_bounds(daily_counts, round(math.sqrt(num_files))))),
        )
        clustered = banded.repartitionByRange(
            num_files, "band_start", "symbol"
        ).sortWithinPartitions(*_BAND_COLUMNS, *BAR_KEY)
        self.table.replace(
            clustered, partition_by=_BAND_COLUMNS, validate=validate_row_count
        )
        log.info("clustered %d bars into about %d files", total_rows, num_files)
        return total_rows

    def lookup(
        self,
        symbol: str | None = None,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Return the bars filtered by symbol, by inclusive date range, or by both."""
        bars = self.table.read()
        if first is not None:
            bars = bars.filter(
                f"band_end >= date'{first}' and trade_date >= date'{first}'"
            )
        if last is not None:
            bars = bars.filter(
                f"band_start <= date'{last}' and trade_date <= date'{last}'"
            )
        return (bars if symbol is None else filter_by_symbol(bars, symbol)).drop(
            *_BAND_COLUMNS
        )


def _date_band_bounds(daily_counts: list[tuple[date, int]], num_bands: int) -> Column:
    """Return a struct column with the start and end dates of the band containing ``trade_date``."""
    row_offsets = list(accumulate((count for _, count in daily_counts), initial=0))
    cases = ["when false then struct(date(null) as band_start, date(null) as band_end)"]
    for _, indices in groupby(
        range(len(daily_counts)),
        key=lambda i: row_offsets[i] * num_bands // row_offsets[-1],
    ):
        date_literals = [f"date'{daily_counts[i][0]}'" for i in indices]
        cases.append(
            f"when trade_date <= {date_literals[-1]} then struct({date_literals[0]} as band_start, {date_literals[-1]} as band_end)"
        )
    return expr(f"case {' '.join(cases)} end")
