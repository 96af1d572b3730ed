"""Merkle trees over the sections and paragraphs of texts, using built-in Spark functions.

Paragraphs are delimited by line feeds and have their sentences as leaves, so most of a long paragraph
still matches after a small edit. Sections use content-defined chunking: a section ends after a blank
paragraph or one whose hash starts with 0 or 1. Boundaries are thus independent of position, and inserting
a paragraph changes only its own section. Each hash input is prefixed with a letter for its tree level
(domain separation), so two texts have the same root only if they are equal.

A null text is treated as empty, and each text produces one tree regardless of length.
See :mod:`barmill.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    flatten,
    length,
    lit,
    posexplode,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from barmill.llm.corpus import texts

_HASH_HEX_DIGITS = 64


def merkle_tree(text: Column) -> Column:
    """Build a struct of ``root`` and ``sections``, each with a ``hash`` and ``paragraphs``. Null is treated as empty.

    A paragraph has a ``hash``, a ``length`` in code points, and ``leaves``. Hashes are SHA-256 in hex. A leaf is
    a sentence's hash followed by its weight, which is its length plus one.
    """

    def build_root(sections: Column) -> Column:
        return struct(
            _hash_node("d", sections["hash"]).alias("root"), sections.alias("sections")
        )

    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return _let(_let(paragraphs, _build_section_nodes), build_root)


def fingerprint(documents: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its :func:`merkle_tree` as ``tree``. An empty text has a single blank paragraph."""
    return texts(documents).select("doc_id", merkle_tree(col("text")).alias("tree"))


def dice_similarity(left: Column, right: Column) -> Column:
    """Return the weighted Dice coefficient of two trees' distinct leaves: 1 for equal roots, 0 for no overlap."""

    def compute_dice(leaf_sets: Column) -> Column:
        return (
            2
            * _total_weight(array_intersect(leaf_sets[0], leaf_sets[1]))
            / (_total_weight(leaf_sets[0]) + _total_weight(leaf_sets[1]))
        )

    paragraphs = (flatten(tree["sections"]["paragraphs"]) for tree in (left, right))
    leaves = (array_distinct(flatten(nodes["leaves"])) for nodes in paragraphs)
    return when(left["root"] == right["root"], 1.0).otherwise(
        _let(array(*leaves), compute_dice)
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute a paragraph-level diff of two :func:`fingerprint` results, for the ids present in both.

    Only trees with different roots are expanded, and within them only the sections missing from the other tree.
    Returns ``doc_id``, ``change`` (``removed`` or ``added``), the zero-based ``section``, ``paragraph`` and ``start``
    in the paragraph's own text, and ``length``. Offsets and lengths are in code points. Moved paragraphs are not
    edits; if a paragraph occurs more often on one side, only the extra occurrences are reported.
    """
    pairs = before.selectExpr("doc_id", "tree as old").join(
        after.selectExpr("doc_id", "tree as new"), "doc_id"
    )
    changed_trees = pairs.filter("old.root != new.root").selectExpr(
        "doc_id",
        "stack(2, 'removed', old.sections, 'added', new.sections) as (change, sections)",
    )
    document_window = Window.partitionBy("doc_id", "change").orderBy("section")
    section_length = expr(
        "aggregate(node.paragraphs, 0L, (total, paragraph) -> total + paragraph.length + 1)"
    )
    sections = changed_trees.selectExpr(
        "doc_id", "change", "posexplode(sections) as (section, node)"
    ).select(
        "doc_id",
        "change",
        "section",
        "node.*",
        _exclusive_prefix_sum(size("node.paragraphs"), document_window).alias(
            "first_paragraph"
        ),
        _exclusive_prefix_sum(section_length, document_window).alias("section_start"),
    )

    exploded = _find_unmatched_nodes(sections, "section").select(
        "*", posexplode("paragraphs").alias("place", "node")
    )
    section_window = Window.partitionBy("doc_id", "change", "section").orderBy("place")
    paragraphs = exploded.select(
        "doc_id",
        "change",
        "section",
        (col("first_paragraph") + col("place")).alias("paragraph"),
        (
            col("section_start")
            + _exclusive_prefix_sum(col("node.length") + 1, section_window)
        ).alias("start"),
        "node.length",
        "node.hash",
    )
    return _find_unmatched_nodes(paragraphs, "paragraph").drop("hash")


def _build_paragraph_node(text: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return concat(_hash_node("l", sentence), (length(sentence) + 1).cast("string"))

    def build_node(leaves: Column) -> Column:
        return struct(
            _hash_node("p", leaves).alias("hash"),
            length(text).alias("length"),
            leaves.alias("leaves"),
        )

    # Paragraphs contain no line feeds, and Spark splits on a single character much faster than on a regex.
    return _let(
        transform(split(replace(text, lit(". "), lit(".\n")), "\n"), build_leaf),
        build_node,
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        paragraph = element_at(paragraphs, position)
        return (
            (position == size(paragraphs))
            | (paragraph["hash"] < "2")
            | (paragraph["length"] == 0)
        )

    def build_node(children: Column) -> Column:
        return struct(
            _hash_node("s", children["hash"]).alias("hash"),
            children.alias("paragraphs"),
        )

    def split_sections(ends: Column) -> Column:
        starts = F.slice(array_prepend(ends, 0), 1, size(ends))
        groups = zip_with(
            starts, ends, lambda start, end: F.slice(paragraphs, start + 1, end - start)
        )
        return transform(groups, build_node)

    return _let(
        F.filter(sequence(lit(1), size(paragraphs)), is_section_end), split_sections
    )


def _find_unmatched_nodes(nodes: DataFrame, order_col: str) -> DataFrame:
    """Return the occurrences of each ``hash`` in excess of its count on the other side of the diff."""
    hash_window = Window.partitionBy("doc_id", "hash")
    side_window = Window.partitionBy("doc_id", "hash", "change")
    other_side_count = count("*").over(hash_window) - count("*").over(side_window)
    is_unmatched = row_number().over(side_window.orderBy(order_col)) > other_side_count
    return nodes.withColumn("surplus", is_unmatched).filter("surplus").drop("surplus")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), body)[0]


def _hash_node(level: str, content: Column) -> Column:
    return sha2(concat_ws(" ", lit(level), content), 256)


def _total_weight(leaves: Column) -> Column:
    def add_weight(total: Column, leaf: Column) -> Column:
        return total + substr(leaf.cast("binary"), lit(_HASH_HEX_DIGITS + 1)).cast(
            "string"
        ).cast("long")

    return aggregate(leaves, lit(0).cast("long"), add_weight)


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value
