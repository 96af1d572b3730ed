"""Tests for weighted shard assignment and minimal key movement when weights change."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, octet_length

from barmill.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    add_shard,
    shard_for_id,
    write_shards,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    index_texts_by_id,
    collect_by_id,
    get_executed_plan,
    table,
)

TREE = build_uniform_tree(regions=3, racks_per_region=2, shards_per_rack=3)
NUM_KEYS = 90_000


def count_shard_moves(spark, new_tree: list[Shard]) -> Counter:
    """Count keys per (old shard, new shard) pair when resharding from ``TREE`` to ``new_tree``."""
    old, new = (shard_for_id(col("id"), shards) for shards in (TREE, new_tree))
    grouped = spark.range(NUM_KEYS).groupBy(old.alias("old"), new.alias("new"))
    return Counter({(old, new): count for old, new, count in grouped.count().collect()})


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [shard._replace(weight=shard.number % 4) for shard in TREE]
    sizes = Counter(new for _, new in count_shard_moves(spark, tree).elements())
    for shard in tree:
        assert sizes[shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / sum(s.weight for s in tree), rel=0.07
        )


def test_adding_shard_moves_only_its_share_of_keys(spark):
    moved = Counter(
        new
        for old, new in count_shard_moves(spark, add_shard(TREE)).elements()
        if old != new
    )
    assert moved == {18: pytest.approx(NUM_KEYS / 19, rel=0.07)}


def test_keys_move_only_into_subtrees_that_gained_weight(spark):
    moved = [
        (TREE[old], TREE[new])
        for old, new in count_shard_moves(
            spark, [TREE[0]._replace(weight=3), *TREE[1:]]
        )
        if old != new
    ]
    assert moved
    for old, new in moved:
        level = next(
            level
            for level in ("region", "rack", "number")
            if getattr(old, level) != getattr(new, level)
        )
        assert getattr(new, level) == getattr(TREE[0], level)


def test_slots_are_contiguous_independent_of_partitioning_and_match_file_order(
    spark, set_setting, tmp_path
):
    rows = [*EDGE_CASE_ROWS, *((i, "a copy") for i in range(600))]
    assignments = collect_by_id(
        assign_shards(table(spark, rows), TREE, size=octet_length("text"))
    )
    assert {d: row.size for d, row in assignments.items()} == {
        d: len(text.encode()) for d, text in index_texts_by_id(rows).items()
    }
    set_setting("spark.sql.shuffle.partitions", "19")
    assert (
        collect_by_id(
            assign_shards(
                table(spark, rows, partitions=7), TREE, size=octet_length("text")
            )
        )
        == assignments
    )

    write_shards(table(spark, rows), TREE, str(tmp_path / "shards"))
    slots_by_shard = defaultdict(list)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    for row in written_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect():
        assert row.shard == assignments[row.doc_id].shard
        slots_by_shard[row.shard].append(assignments[row.doc_id].slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_handles_empty_input_avoids_python_udfs_and_rejects_zero_total_weight(spark):
    assert assign_shards(table(spark, []), TREE).count() == 0
    assert "Python" not in get_executed_plan(
        spark.range(3).select(shard_for_id(col("id"), TREE))
    )
    with pytest.raises(ValueError, match="some weight"):
        shard_for_id(col("id"), [TREE[0]._replace(weight=0)])
