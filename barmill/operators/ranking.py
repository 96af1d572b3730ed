"""Exact ranks and medians for groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, percentile_approx

from barmill.operators.joins import broadcast_if_small
from barmill.sources.scratch import checkpoint_reliably

HOT_SCORE_ROWS = 250_000

# Roughly the square root of the number of decimal(10,4) values, which bounds the size of both windows below.
_BAND_WIDTH = 1 << 17
_SKETCH_ACCURACY = 10_000


def with_rank(
    df: DataFrame,
    group_keys: Sequence[str],
    score_column: str,
    skew_threshold: int = HOT_SCORE_ROWS,
) -> DataFrame:
    """Add ``rank`` (1 + the number of rows in the group with a higher integer score) and ``group_size``.

    Tied scores are pre-aggregated before the shuffle. Distinct scores are ranked within fixed-width bands,
    then offset by cumulative band counts, so window size is bounded regardless of group size. Hot scores with
    more than ``skew_threshold`` rows, such as a return of 0, use a broadcast join. ``df`` is read more than once.
    """
    score_counts = (
        df.groupBy(*group_keys, score_column)
        .count()
        .withColumn("band", expr(f"floor({score_column} / {_BAND_WIDTH})"))
    )
    band_counts = score_counts.groupBy(*group_keys, "band").agg(
        expr("sum(count) as in_band")
    )
    group_window = Window.partitionBy(*group_keys)
    band_offsets = band_counts.select(
        *group_keys,
        "band",
        (
            F.sum("in_band").over(group_window.orderBy(desc("band"))) - col("in_band")
        ).alias("above_band"),
        F.sum("in_band").over(group_window).alias("group_size"),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_keys, "band").orderBy(desc(score_column))
    )
    ranks = checkpoint_reliably(
        score_counts.withColumn("down_to_here", cumulative_count)
        .join(band_offsets, [*group_keys, "band"])
        .selectExpr(
            *group_keys,
            score_column,
            "above_band + down_to_here - count + 1 as rank",
            "group_size",
            "count",
        )
    )
    join_keys = [*group_keys, score_column]
    hot_ranks = ranks.filter(f"count > {skew_threshold}").drop("count")
    if hot_ranks.isEmpty():
        return df.join(ranks.drop("count"), join_keys)
    hot_ranks = broadcast_if_small(hot_ranks)
    non_skewed = df.join(hot_ranks, join_keys, "left_anti").join(
        ranks.drop("count"), join_keys
    )
    return df.join(hot_ranks, join_keys).unionByName(non_skewed)


def compute_exact_medians(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the exact ``median`` of a non-null column for a bounded number of large groups.

    Spark's built-in ``median`` holds all of a group's values in one task. Instead, a quantile sketch
    first brackets the middle ranks, allowing for its error bound. A second pass counts
    the rows below the bracket and sorts only the distinct values inside it, which make up less
    than ``10 / accuracy`` of the group. ``df`` is read twice; one row per group is broadcast.
    """
    # The two middle ranks straddle 0.5, so a margin larger than the sketch error covers both.
    margin = 4 / accuracy
    bounds = df.groupBy(*group_keys).agg(
        expr("count(*) as size"),
        percentile_approx(value_column, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
    )
    value_counts = (
        df.join(broadcast(bounds), list(group_keys))
        .filter(f"{value_column} <= bracket[1]")
        .groupBy(
            *group_keys,
            "size",
            expr(f"if({value_column} < bracket[0], null, {value_column}) as level"),
        )
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy(*group_keys).orderBy("level")),
        )
    )
    lower_median = "min(if(reached >= (size + 1) div 2, level, null))"
    upper_median = "min(if(reached > size div 2, level, null))"
    return value_counts.groupBy(*group_keys).agg(
        expr(f"({lower_median} + {upper_median}) / 2 as median")
    )
