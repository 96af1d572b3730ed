"""Helpers for joining a usually small but unbounded batch to a table that must not be shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from barmill.sources.scratch import checkpoint_reliably

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_TASK = 32 * 2**20
_ROW_OVERHEAD_BYTES = 48


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its size is at most ``max_bytes``.

    Adaptive query execution (AQE) makes the same choice, but only after shuffling the large side too.
    A DataFrame over the limit falls back to a shuffle join, where AQE handles skewed keys.
    """
    df, size_bytes = _checkpoint_with_size(df)
    return broadcast(df) if size_bytes <= max_bytes else df


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint a frequently reused DataFrame and coalesce its partitions based on its size."""
    return _checkpoint_with_size(df)[0]


def repartition_by_bucket(
    df: DataFrame, symbol_column: str, buckets: int | None
) -> DataFrame:
    """Repartition to match a table's ``buckets``, so that a join on symbol does not shuffle that table."""
    return df.repartition(buckets, symbol_column) if buckets else df


def filter_to_batch_range(
    stored: DataFrame, batch: DataFrame, symbol_column: str, buckets: int | None = None
) -> DataFrame:
    """Filter stored bars to the batch's date range for each symbol."""
    date_bounds = F.min("trade_date").alias("span_start"), F.max("trade_date").alias(
        "span_end"
    )
    ranges = repartition_by_bucket(
        batch.groupBy(col(symbol_column).alias("span_symbol")).agg(*date_bounds),
        "span_symbol",
        buckets,
    )
    in_range = expr(
        f"{symbol_column} = span_symbol and trade_date between span_start and span_end"
    )
    return stored.join(ranges.hint("shuffle_hash"), in_range, "left_semi")


def find_new_date_sets(
    batch: DataFrame, stored: DataFrame, symbol_column: str, buckets: int | None = None
) -> DataFrame:
    """Return ``new_days`` for each symbol in the batch: its trade dates that are not yet stored.

    Both sides are aggregated to one set of dates per symbol before the join. Set size is bounded by
    the number of calendar days regardless of duplicates, and each date takes four bytes to shuffle.
    """
    batch_dates = repartition_by_bucket(
        batch.groupBy(symbol_column).agg(collect_set("trade_date").alias("offered")),
        symbol_column,
        buckets,
    )
    stored_dates = stored.groupBy(symbol_column).agg(
        collect_set("trade_date").alias("known")
    )
    new_days_expr = "array_except(offered, coalesce(known, array())) as new_days"
    return batch_dates.join(
        stored_dates.hint("merge"), symbol_column, "left"
    ).selectExpr(symbol_column, new_days_expr)


def find_new_bar_keys(
    batch: DataFrame, stored: DataFrame, symbol_column: str, buckets: int | None = None
) -> DataFrame:
    """Explode :func:`find_new_date_sets` into one row per ``symbol_column`` and ``trade_date``."""
    return find_new_date_sets(batch, stored, symbol_column, buckets).selectExpr(
        symbol_column, "explode(new_days) as trade_date"
    )


def _checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame and its in-memory size in bytes, estimated in the same pass."""
    row_bytes = " + ".join(
        [
            f"{_ROW_OVERHEAD_BYTES}L",
            *(_byte_size_expr(f"`{f.name}`", f.dataType) for f in df.schema),
        ]
    )
    observed = df.observe("size", expr(f"coalesce(sum({row_bytes}), 0)"))
    df = checkpoint_reliably(observed)
    # An Observation would block forever if a busy listener queue dropped its event.
    size_bytes = (
        observed._jdf.queryExecution().observedMetrics().apply("size").getLong(0)
    )
    return (
        df.coalesce(
            max(
                size_bytes // _BYTES_PER_TASK,
                df.sparkSession.sparkContext.defaultParallelism,
            )
        ),
        size_bytes,
    )


def _byte_size_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_expr(f"{value_expr}.{f.name}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_expr}, 24L, (total, item) -> total + {_byte_size_expr('item', data_type.elementType)}), 8)"
    return "8"
