"""Exact Jaccard similarity joins within regions, split into tiles that fit in a task's memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least, lit

from barmill.llm.arrays import (
    mix64,
    offsets_of,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from barmill.llm.shingles import Similarity, shingle_sets
from barmill.operators.joins import broadcast_if_small

_COLUMNS_PER_BATCH = 2048


def find_region_links(
    members: DataFrame, documents: DataFrame, similarity: Similarity, all_pairs: bool
) -> DataFrame:
    """Link each ``active`` member to similar members of its ``region``, as ``doc_id``, ``other_id`` and ``jaccard``.

    A member's ``load`` is the fraction of a block it occupies. Active and inactive members are hashed into
    separate blocks, and each tile compares a pair of blocks, at least one of them active. A small region is a
    single tile. If ``all_pairs`` is false, each document is linked only to the smallest id in its connected
    component within the tile.
    """
    block_counts = members.groupBy("region").agg(
        expr("int(ceil(sum(if(active, load, 0)))) as active_blocks"),
        expr("int(ceil(sum(if(active, 0, load)))) as other_blocks"),
    )
    assignments = (
        members.join(
            broadcast_if_small(block_counts.filter("active_blocks > 0")), "region"
        )
        .withColumn(
            "place",
            expr("pmod(xxhash64(doc_id), if(active, active_blocks, other_blocks))"),
        )
        .withColumn("block", expr("int(if(active, 0, active_blocks) + place)"))
        .withColumn(
            "partner",
            expr(
                "explode(sequence(0, active_blocks + if(active, other_blocks, 0) - 1))"
            ),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .selectExpr(
            "region",
            "bigint(high) * active_blocks + low as tile",
            "low",
            "high",
            "block",
            "doc_id",
        )
    )
    return _join_in_tiles(
        assignments.withColumn("leads", lit(False)), documents, similarity, all_pairs
    )


def find_centre_links(
    members: DataFrame, documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find a subset of links in linear time by comparing each block with itself and its region's ``centre``.

    A member connected to the centre, directly or transitively within its block, gets the centre as ``other_id``.
    """
    bucketed = members.withColumn(
        "block", expr("int(pmod(xxhash64(doc_id), ceil(region_load)))")
    )
    non_centres = bucketed.filter("doc_id != centre").selectExpr(
        "region", "block", "doc_id", "false as leads"
    )
    assignments = non_centres.union(
        bucketed.selectExpr("region", "block", "centre", "true").distinct()
    )
    diagonal_tiles = assignments.selectExpr(
        "*", "block as tile", "block as low", "block as high"
    )
    return _join_in_tiles(diagonal_tiles, documents, similarity, all_pairs=False)


def _join_in_tiles(
    assignments: DataFrame,
    documents: DataFrame,
    similarity: Similarity,
    all_pairs: bool,
) -> DataFrame:
    """Run the similarity join per tile, spreading a region's tiles round-robin to avoid hash partitioning skew."""
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = (
        documents.join(broadcast_if_small(assignments), "doc_id")
        .withColumn(
            "task", expr(f"int(pmod(hash(region) + bigint(tile), {num_partitions}))")
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "region", "tile")
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, similarity, all_pairs),
        "region long, doc_id long, other_id long, jaccard double",
    )


def _find_tile_links(
    tile: pa.Table, similarity: Similarity, all_pairs: bool
) -> pa.Table:
    tile = tile.sort_by([("leads", "descending"), ("doc_id", "ascending")])
    doc_ids = tile["doc_id"].to_numpy()
    block_ids = tile["block"].to_numpy()
    rows, columns = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingles, offsets = shingle_sets(tile["text"], similarity.width)
    set_sizes = np.diff(offsets)
    intersection_sizes = _count_intersections(shingles, offsets, rows, columns)
    union_sizes = set_sizes[rows, None] + set_sizes[columns] - intersection_sizes

    numerator, denominator = similarity.threshold.as_integer_ratio()
    is_unique_pair = (block_ids[rows, None] != block_ids[columns]) | (
        rows[:, None] < columns
    )
    row_idx, col_idx = np.nonzero(
        (intersection_sizes * denominator >= union_sizes * numerator) & is_unique_pair
    )
    if all_pairs:
        other_id, doc_id = np.sort(
            [doc_ids[rows[row_idx]], doc_ids[columns[col_idx]]], axis=0
        )
        jaccard = intersection_sizes[row_idx, col_idx] / union_sizes[row_idx, col_idx]
    else:
        root_ids = doc_ids[
            _label_components(np.arange(len(tile)), rows[row_idx], columns[col_idx])
        ]
        doc_id = doc_ids[root_ids != doc_ids]
        other_id = root_ids[root_ids != doc_ids]
        jaccard = pa.nulls(len(doc_id), pa.float64())
    region = pa.repeat(tile["region"][0], len(doc_id))
    return pa.table(
        {"region": region, "doc_id": doc_id, "other_id": other_id, "jaccard": jaccard}
    )


def _count_intersections(
    shingles: np.ndarray, offsets: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the shingle sets indexed by ``rows`` and ``columns``.

    Shingles that occur in the same documents, such as those of a shared passage, collapse into one weighted
    column of a matrix product. Counts are only valid for pairs of different documents.
    """
    order = np.argsort(shingles, kind="stable")
    postings = parent_indices(offsets)[order]
    posting_offsets = run_offsets(shingles[order])
    counts = np.diff(posting_offsets)
    shared_shingles = np.flatnonzero(counts > 1)
    doc_hashes = mix64(np.arange(1, len(offsets), dtype=np.uint64))
    doc_set_hashes = segment_sums(
        mix64(doc_hashes)[postings], posting_offsets, np.uint64
    )[shared_shingles]
    _, first_indices, weights = np.unique(
        doc_set_hashes, return_index=True, return_counts=True
    )

    intersection_sizes = np.zeros((len(rows), len(columns)))
    for start in range(0, len(first_indices), _COLUMNS_PER_BATCH):
        batch = shared_shingles[first_indices[start : start + _COLUMNS_PER_BATCH]]
        incidence = np.zeros((len(offsets) - 1, len(batch)))
        incidence[
            postings[concat_ranges(posting_offsets[batch], counts[batch])],
            parent_indices(offsets_of(counts[batch])),
        ] = 1
        intersection_sizes += (
            incidence[rows] * weights[start : start + _COLUMNS_PER_BATCH]
        ) @ incidence[columns].T
    return intersection_sizes.astype(np.int64)


def _label_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return labels
