"""An exact metric-space self-join of documents on the Jaccard similarity of their shingles.

Based on Quickjoin (Jacox and Samet, 2008) and ClusterJoin (Das Sarma, He and Chaudhuri, 2014):

1. Pivots partition the corpus into Voronoi regions, and documents near a boundary are replicated into the
   adjacent region (:mod:`barmill.llm.voronoi`). Identical shingle sets are represented by their smallest id.
2. A region that fits in one task is joined locally (:mod:`barmill.llm.region_join`).
3. Larger regions are partitioned recursively with new pivots, as long as they shrink substantially.
4. A region that cannot be split is a dense cluster of near-duplicates and is joined in tiles. When grouping,
   members connected to its centre within their own block are linked to the centre and skip pairwise comparison.

No step loses a link. A text without words has an empty shingle set and matches nothing.

The threshold is inclusive, and long texts are not truncated.
See :mod:`barmill.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from barmill.llm.corpus import deduplicate_by_id, texts, exclude_documents
from barmill.llm.region_join import find_centre_links, find_region_links
from barmill.llm.shingles import Similarity
from barmill.llm.voronoi import HOT_CELL_THRESHOLD, assign_regions, measure_overlaps
from barmill.operators.components import connected_components
from barmill.operators.joins import broadcast_if_small, checkpoint_and_coalesce

_MAX_SHRINK_RATIO = 0.75


class TaskLimits(NamedTuple):
    """Size limits for a task, which processes at most two blocks. They affect the plan but never the result."""

    block_documents: int = 128
    block_shingles: int = 2**20
    hot_holders: int = HOT_CELL_THRESHOLD


class SimilarPairs(NamedTuple):
    """``classes`` maps each ``doc_id`` to ``n_shingles`` and ``class_id``, the smallest id with the same shingle set.

    ``pairs`` has one row per link between two classes: ``doc_id``, the smaller ``other_id``, and their ``jaccard``.
    """

    classes: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    limits: TaskLimits = TaskLimits(),
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets. Output is quadratic in the size of a near-duplicate group."""
    classes, links = _similarity_join(
        texts(documents), similarity, limits, all_pairs=True
    )
    return SimilarPairs(classes, links.drop("region").distinct())


def find_similarity_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest connected id) and ``class_id``."""
    classes, links = _similarity_join(
        texts(documents), similarity, limits, all_pairs=False
    )
    components = broadcast_if_small(
        connected_components(links.select("doc_id", "other_id")).toDF(
            "class_id", "least"
        )
    )
    return classes.join(components, "class_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(least, class_id) as component_id", "class_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep only the document with the smallest id in each group from :func:`find_similarity_groups`."""
    return exclude_documents(
        deduplicate_by_id(documents),
        find_similarity_groups(documents, similarity).filter("doc_id != component_id"),
    )


def _similarity_join(
    documents: DataFrame, similarity: Similarity, limits: TaskLimits, all_pairs: bool
) -> tuple[DataFrame, DataFrame]:
    if not 0 < similarity.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    all_members = documents.selectExpr("doc_id as member", "0L as region", "text")
    overlaps = checkpoint_and_coalesce(
        _measure_members(all_members, similarity, limits)
    )
    digest_counts = (
        overlaps.filter("size > 0")
        .groupBy("digest")
        .agg(expr("min(member) first"), expr("count(*) copies"))
    )
    classified = overlaps.join(
        broadcast_if_small(digest_counts.filter("copies > 1")), "digest", "left"
    ).selectExpr("*", "member as doc_id", "coalesce(first, member) as class_id")
    root = classified.filter("doc_id = class_id").selectExpr(
        "*", "0L region", "double(null) region_load", "0L visits"
    )
    members = _filter_candidate_members(
        assign_regions(root, similarity), similarity, limits
    )

    # Most documents are in no region. Checkpoint the texts of the rest to avoid rescanning the corpus.
    candidates = checkpoint_and_coalesce(
        documents.join(
            broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
        )
    )
    links = _find_links(
        _partition_recursively(members, candidates, similarity, limits),
        candidates,
        similarity,
        all_pairs,
    )
    return classified.selectExpr("doc_id", "size as n_shingles", "class_id"), links


def _measure_members(
    members: DataFrame, similarity: Similarity, limits: TaskLimits
) -> DataFrame:
    return measure_overlaps(
        members, similarity.width, limits.block_documents // 4, limits.hot_holders
    )


def _filter_candidate_members(
    members: DataFrame, similarity: Similarity, limits: TaskLimits
) -> DataFrame:
    """Keep the members that may have a link in their region, adding ``load`` and ``region_load``.

    Two members that are both replicas at any one level are compared in another region. A member is also pruned
    if all its shared shingles together would miss the threshold, even against the region's smallest set.
    """
    load = greatest(
        col("size") / limits.block_shingles, lit(1 / limits.block_documents)
    )
    members = checkpoint_and_coalesce(members.withColumn("load", least(load, lit(1))))
    regions = (
        members.groupBy("region")
        .agg(
            F.sum("load").alias("region_load"),
            count("*").alias("members"),
            bit_and("visits").alias("visits"),
            F.min("size").alias("smallest"),
        )
        .filter("members > 1 and visits = 0")
        .select("region", "region_load", "smallest")
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    is_candidate = f"shared * {denominator} >= (size + smallest - shared) * {numerator}"
    return (
        members.join(broadcast_if_small(regions), "region")
        .filter(is_candidate)
        .drop("smallest")
    )


def _partition_recursively(
    members: DataFrame, documents: DataFrame, similarity: Similarity, limits: TaskLimits
) -> DataFrame:
    """Recursively split oversized regions and return the members of the leaf regions."""
    should_split = expr(
        f"region_load > 1 and coalesce(region_load <= {_MAX_SHRINK_RATIO} * parent_load, true)"
    )
    if members.filter(should_split).isEmpty():
        return members
    parents = broadcast_if_small(
        members.filter(should_split).withColumn("member", monotonically_increasing_id())
    )
    overlaps = _measure_members(
        documents.join(parents, "doc_id").select("member", "region", "text"),
        similarity,
        limits,
    )
    children = assign_regions(
        overlaps.join(parents.drop("size", "shared"), "member"), similarity
    )
    leaf_members = _partition_recursively(
        _filter_candidate_members(children, similarity, limits),
        documents,
        similarity,
        limits,
    )
    return members.filter(~should_split).unionByName(leaf_members)


def _find_links(
    members: DataFrame, documents: DataFrame, similarity: Similarity, all_pairs: bool
) -> DataFrame:
    members = checkpoint_and_coalesce(members)
    small = members.filter("region_load <= 1").selectExpr(
        "region", "doc_id", "load", "true as active"
    )
    dense = members.filter("region_load > 1").withColumn(
        "at_home", expr("visits & 1 = 0")
    )
    if all_pairs or dense.isEmpty():
        flagged_dense = dense.selectExpr(
            "region", "doc_id", "load", "at_home as active"
        )
        return find_region_links(
            small.union(flagged_dense), documents, similarity, all_pairs
        )

    centre_expr = expr("max(struct(typical, size, doc_id)).doc_id as centre")
    dense = dense.join(
        broadcast_if_small(dense.groupBy("region").agg(centre_expr)), "region"
    )
    centre_links = checkpoint_and_coalesce(
        find_centre_links(dense, documents, similarity)
    )
    is_outside_core = expr("doc_id != centre and not other_id <=> centre")
    dense = dense.join(
        broadcast_if_small(centre_links), ["region", "doc_id"], "left"
    ).withColumn("outside", is_outside_core)

    # Each remaining pair has a non-replica member and one outside the core. The side with less load is active.
    active_sides = dense.groupBy("region").agg(
        expr("sum(load * (int(outside) - int(at_home))) < 0 as few_outside")
    )
    remaining = dense.join(broadcast_if_small(active_sides), "region").selectExpr(
        "region", "doc_id", "load", "if(few_outside, outside, at_home) as active"
    )
    return centre_links.union(
        find_region_links(
            checkpoint_and_coalesce(small.union(remaining)),
            documents,
            similarity,
            all_pairs,
        )
    )
