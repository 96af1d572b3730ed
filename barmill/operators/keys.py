"""Deduplication by key.

Uses aggregations rather than window functions: partial aggregation runs before the
shuffle, so even a key with a third of the table's rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order_by`` columns."""
    return _deduplicate_by_key(df, key_columns, order_by, "min")


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` columns."""
    return _deduplicate_by_key(df, key_columns, order_by, "max")


def _deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in (*key_columns, *order_by)
    ]
    selected_row = expr(
        f"{agg_func}(struct({', '.join([*order_by, *value_columns])})) as chosen"
    )
    return (
        df.groupBy(*key_columns).agg(selected_row).selectExpr(*key_columns, "chosen.*")
    )
