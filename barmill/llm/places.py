"""Consecutive row numbering within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, shiftright, xxhash64

ROWS_PER_BUCKET = 1_000_000


def with_group_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each ``group_col`` group, ordered by a hash of the unique key ``key_cols``.

    The leading hash bits split each group into buckets. Each bucket is numbered independently and offset
    by the sizes of the preceding buckets, so no task has to process a whole group. Row numbers do not
    depend on the partitioning or the bucket count. ``df`` is scanned three times.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(df.count() // ROWS_PER_BUCKET, 2 * num_partitions).bit_length()
    bucketed = df.withColumn("draw", xxhash64(*key_cols)).withColumn(
        "band", shiftright("draw", 64 - bucket_bits)
    )

    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("band"))
    bucket_offsets = (
        bucketed.groupBy(group_col, "band")
        .count()
        .select(group_col, "band", (running_count - col("count")).alias("before"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(group_col, "band").orderBy("draw", *key_cols)
    )
    return (
        bucketed.withColumn("in_band", bucket_row_number)
        .join(bucket_offsets, [group_col, "band"])
        .select(*df.columns, expr("before + in_band - 1").alias(output_col))
    )
