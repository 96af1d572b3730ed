"""Shard assignment using a weighted hierarchy of regions, racks and shards, based on CRUSH (Weil et al., 2006).

Each document is routed from the root to a leaf. At each level, every child is scored as ``ln(u) / weight``,
where ``u`` comes from a hash of the ``doc_id`` and the child's name, and the highest score is selected. A
child's probability is therefore proportional to its weight, and its score is independent of its siblings:
when weights change, documents move only into or out of the changed subtrees, never between unchanged ones.

Placement does not depend on the text, even if it is null, empty or long. Ties go to the later child.
See :mod:`barmill.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType

from barmill.llm.corpus import texts
from barmill.llm.places import with_group_row_number
from barmill.operators.numbering import array_literal
from barmill.sources.scratch import checkpoint_reliably


class Shard(NamedTuple):
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    regions: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Build a tree of equally weighted shards, numbered from 0."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
        )
        for number in range(regions * shards_per_region)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree with a new shard in its own region, so that documents move only into the new shard.

    Adding it to an existing rack would raise the rack and region weights and move documents into all their shards.
    """
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def shard_for_id(doc_id: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for ``doc_id``. Shards with weight 0 receive no documents."""
    active_shards = [shard for shard in tree if shard.weight > 0]
    if not active_shards or len({shard.number for shard in tree}) < len(tree):
        raise ValueError("a tree needs distinct shard numbers and some weight")
    paths = [(shard.region, shard.rack, shard.number) for shard in active_shards]

    node, parent_ids = lit(0), {(): 0}
    for depth in (1, 2, 3):
        weights: dict[tuple, float] = defaultdict(float)
        for path, shard in zip(paths, active_shards):
            weights[path[:depth]] += shard.weight
        node_ids = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(weights)
        }
        children: list[list[dict]] = [[] for _ in parent_ids]
        for path, weight in weights.items():
            child = {
                "name": "/".join(map(str, path)),
                "weight": weight,
                "node": node_ids[path],
            }
            children[parent_ids[path[:-1]]].append(child)
        level = array_literal(
            children,
            DataType.fromDDL("array<struct<name: string, weight: double, node: int>>"),
        )
        node, parent_ids = _select_child(doc_id, level[node]), node_ids
    return node


def assign_shards(
    documents: DataFrame, tree: Sequence[Shard], **extra_columns: Column
) -> DataFrame:
    """Return each document's ``doc_id``, ``shard`` and ``slot``, plus ``extra_columns`` computed from its ``text``.

    The shard depends only on the id and the tree, so duplicate texts are distributed like any other documents.
    Slots are consecutive from 0 within each shard, in a deterministic pseudo-random order.
    """
    columns = (column.alias(name) for name, column in extra_columns.items())
    sharded = texts(documents).select(
        "doc_id", *columns, shard_for_id(col("doc_id"), tree).alias("shard")
    )
    return with_group_row_number(
        checkpoint_reliably(sharded), "shard", ["doc_id"], "slot"
    )


def write_shards(documents: DataFrame, tree: Sequence[Shard], output_dir: str) -> None:
    """Write ``doc_id`` and ``text`` as Parquet, partitioned by ``shard`` and sorted in slot order across files."""
    sharded = texts(documents).withColumn("shard", shard_for_id(col("doc_id"), tree))
    sharded.orderBy("shard", xxhash64("doc_id"), "doc_id").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _select_child(doc_id: Column, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(child["name"], doc_id.cast("long")), 11) + 1
        ) / 2.0**53
        return struct(
            (ln(uniform) / child["weight"]).alias("draw"), child["node"].alias("node")
        )

    return array_max(transform(children, score_child))["node"]
