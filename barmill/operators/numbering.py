"""Generate row numbers and surrogate ids without moving all data to a single partition."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    row_number,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from barmill.operators.joins import checkpoint_and_coalesce

RANGE_NO = "range_no"
ROWS_PER_RANGE = 4_000_000
MIN_ROWS_PER_RANGE = 10_000
# Range bounds are embedded in the query plan, so past this limit ranges get larger instead.
MAX_RANGES = 99_999


def compute_key_ranges(
    df: DataFrame, key: str, num_ranges: int
) -> list[tuple[str | int, int]]:
    """Split a string or integer column into at most ``num_ranges`` ranges of (lower bound, exact row count)."""
    return _build_ranges_from_counts(df.groupBy(key).count(), key, num_ranges)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str = "id",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Assign consecutive row numbers from 1, sorted by ``order_by``, whose first column must be a string.

    A counting pass splits that column into ranges, collecting only one count per range. Rows
    are then shuffled once, into one partition per range, and numbered from the range's offset.
    The output stays sorted and includes ``range_no``, so windows over ``range_no`` and the
    first column need no further shuffle, and output files are clustered.
    ``df`` must return the same rows each time it is evaluated.
    """
    total_rows = df.count()
    min_ranges = min(
        df.sparkSession.sparkContext.defaultParallelism,
        total_rows // MIN_ROWS_PER_RANGE,
    )
    num_ranges = min(
        max(math.ceil(total_rows / rows_per_range), min_ranges), MAX_RANGES
    )
    ranges = compute_key_ranges(df, order_by[0], num_ranges) if num_ranges > 1 else []

    offsets = array_literal(
        list(accumulate((size for _, size in ranges), initial=0)), LongType()
    )
    row_no = row_number().over(Window.partitionBy(RANGE_NO).orderBy(*order_by))
    return (
        with_range_no(df, order_by[0], [lower_bound for lower_bound, _ in ranges])
        .repartitionById(max(len(ranges), 1), RANGE_NO)
        .withColumn(output_column, offsets[col(RANGE_NO)] + row_no)
    )


def rows_before(
    df: DataFrame, key: str, total_rows: int, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Return ``rows_before`` for each value of a string key: the number of rows with a smaller key.

    Only one count per key is shuffled, and the counts are accumulated per range. ``total_rows``
    may be an estimate, as it affects only the query plan, not the result.
    """
    num_ranges = min(math.ceil(total_rows / rows_per_range), MAX_RANGES)
    counts, ranges = df.groupBy(key).count(), []
    if num_ranges > 1:
        counts = checkpoint_and_coalesce(counts)
        ranges = _build_ranges_from_counts(counts, key, num_ranges)
    offsets = array_literal(
        list(accumulate((size for _, size in ranges), initial=0)), LongType()
    )
    running_count = F.sum("count").over(Window.partitionBy(RANGE_NO).orderBy(key))
    return (
        with_range_no(counts, key, [lower_bound for lower_bound, _ in ranges])
        .repartitionById(max(len(ranges), 1), RANGE_NO)
        .select(
            key,
            (offsets[col(RANGE_NO)] + running_count - col("count")).alias(
                "rows_before"
            ),
        )
    )


def generate_unique_ids(checkpointed_df: DataFrame, above: int) -> Column:
    """Generate unique ids greater than ``above``, possibly with gaps, without an extra pass or shuffle.

    Ids are interleaved across partitions. The DataFrame must come directly from a
    checkpoint, so that a retried task generates the same ids.
    """
    num_partitions = checkpointed_df.rdd.getNumPartitions()
    row_index = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    return expr(
        f"{above}L + 1 + ({row_index}) * {num_partitions} + spark_partition_id()"
    )


def with_range_no(
    df: DataFrame, key: str, lower_bounds: Sequence[str | int]
) -> DataFrame:
    """Add ``range_no``: the index of the last of the ascending ``lower_bounds`` that is <= the key, or 0.

    Uses a binary search, unrolled for code generation. Each step embeds only the bounds it can compare against.
    """
    df = df.withColumn(RANGE_NO, lit(0))
    for bit in reversed(range(max(len(lower_bounds) - 1, 0).bit_length())):
        midpoints = array_literal(
            lower_bounds[1 << bit :: 2 << bit], df.schema[key].dataType
        )
        upper_half = when(get(midpoints, col(RANGE_NO)) <= col(key), 1).otherwise(0)
        df = df.withColumn(RANGE_NO, col(RANGE_NO) * 2 + upper_half)
    return df


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array column that is a single literal in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), ArrayType(element_type))


def _build_ranges_from_counts(
    counts: DataFrame, key: str, num_ranges: int
) -> list[tuple[str | int, int]]:
    by_range = counts.repartitionByRange(num_ranges, key).groupBy(spark_partition_id())
    return [
        (lower_bound, size)
        for _, lower_bound, size in sorted(
            by_range.agg(F.min(key), F.sum("count")).collect()
        )
    ]
