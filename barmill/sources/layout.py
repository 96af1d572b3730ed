"""Physical table layout: partitioned by date and bucketed by symbol within each partition.

A lookup by date reads one partition, and a lookup by symbol reads one bucket. Joins, windows and aggregations
by symbol run per bucket without a shuffle. Months are YYYYMM integers such as 202503.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

# Bucket count and bucket size grow at the same rate until each bucket holds this many rows.
MAX_ROWS_PER_BUCKET = 40_000_000
MAX_BUCKETS = 65_536
_SINGLE_BUCKET_MAX_ROWS = 4_000
# Below this row count, past months are partitioned by year to avoid a tiny file per month and bucket.
MONTHLY_PARTITIONING_MIN_ROWS = 10**10


def month_number_sql(date_expr: str) -> str:
    """Return a SQL expression for the YYYYMM month of a date or timestamp."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def compute_bucket_count(row_count: int) -> int:
    """Return a power-of-two bucket count, so that a growing table rarely needs rebucketing."""
    target_buckets = max(
        math.isqrt(row_count // _SINGLE_BUCKET_MAX_ROWS),
        2 * row_count // MAX_ROWS_PER_BUCKET,
        1,
    )
    return min(1 << target_buckets.bit_length() - 1, MAX_BUCKETS)


class TableStats(NamedTuple):
    """Row counts per month and the maximum ``id`` (0 if none). Stored with every commit to avoid table scans."""

    months: Counter
    highest_id: int = 0

    @classmethod
    def of(cls, df: DataFrame, date_column: str) -> TableStats:
        max_id_expr = F.max("id") if "id" in df.columns else lit(0)
        monthly_stats = (
            df.groupBy(expr(month_number_sql(date_column)))
            .agg(F.count("*"), max_id_expr)
            .collect()
        )
        return cls(
            Counter({month: count for month, count, _ in monthly_stats}),
            max([0, *(max_id or 0 for *_, max_id in monthly_stats)]),
        )

    @property
    def rows(self) -> int:
        return self.months.total()

    def plus(self, other: TableStats) -> TableStats:
        return TableStats(
            self.months + other.months, max(self.highest_id, other.highest_id)
        )


class PartitionLayout(NamedTuple):
    """A layout with one partition (period) per month from ``monthly_from`` onward, and one per year before that."""

    buckets: int = 1
    monthly_from: int = 0

    @classmethod
    def fitting(
        cls, stats: TableStats, row_count: int | None = None
    ) -> PartitionLayout:
        """Choose a layout from table statistics, optionally overriding their row count."""
        row_count = stats.rows if row_count is None else row_count
        return cls(
            compute_bucket_count(row_count),
            (
                max(stats.months, default=0)
                if row_count < MONTHLY_PARTITIONING_MIN_ROWS
                else 0
            ),
        )

    def period_of(self, month: int) -> int:
        return month if month >= self.monthly_from else month // 100 * 100

    def period(self, date_expr: str) -> str:
        """Return a SQL expression for the partition value of a date or timestamp."""
        return f"if({month_number_sql(date_expr)} >= {self.monthly_from}, {month_number_sql(date_expr)}, year({date_expr}) * 100)"
