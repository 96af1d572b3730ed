"""Tiling that splits pairwise comparisons within groups of symbols into units of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

TILE_KEY = ["low_block", "high_block"]


def replicate_to_tiles(
    members: DataFrame, group_columns: Sequence[str], block_size: int
) -> DataFrame:
    """Assign each member a ``block`` and replicate it to every tile (``low_block``, ``high_block``) of that block.

    Each group is hashed by symbol into blocks of about ``block_size``. Every pair is compared in
    exactly one tile: across its two blocks, or within the block of a diagonal tile. A small
    group is a single tile, while a heavily skewed group is distributed across the cluster.
    """
    large_groups = (
        members.groupBy(*group_columns).count().filter(f"count > {block_size}")
    )
    return replicate_to_tiles_by_count(
        members.join(large_groups, list(group_columns), "left"), block_size
    )


def replicate_to_tiles_by_count(members: DataFrame, block_size: int) -> DataFrame:
    """Like :func:`replicate_to_tiles`, but read the group size from ``count`` (which may be null for small groups)."""
    return (
        members.withColumn(
            "blocks", expr(f"int(ceil(coalesce(count, 1) / {block_size}))")
        )
        .withColumn("block", expr("int(pmod(xxhash64(symbol), blocks))"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .drop("count", "blocks", "other")
    )
