"""Tests for Merkle tree fingerprints: root hash equality, Dice similarity and edit locations."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from barmill.llm.fingerprints import (
    fingerprint,
    dice_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    index_texts_by_id,
    collect_by_id,
    get_executed_plan,
    prose,
    table,
)

PARAGRAPHS = [f"{prose(i, 6)}. {prose(-i, 4)}." for i in range(1, 80)]


def reference_root_hash(text: str) -> str:
    def hash_node(level: str, parts: list[str]) -> str:
        return sha256(" ".join([level, *parts]).encode()).hexdigest()

    sections, section = [], []
    for paragraph in text.split("\n"):
        sentences = paragraph.replace(". ", ".\n").split("\n")
        section.append(
            hash_node(
                "p",
                [
                    f"{hash_node('l', [sentence])}{len(sentence) + 1}"
                    for sentence in sentences
                ],
            )
        )
        if section[-1][0] in "01" or not paragraph:
            sections = [*sections, hash_node("s", section)]
            section = []
    return hash_node("d", sections + [hash_node("s", section)] * bool(section))


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    texts = [
        "a. b",
        "a.\nb",
        "a.  b",
        "a. b\n",
        "b\na.",
        "\n".join(PARAGRAPHS),
        "x\n" * 20_000,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    roots = {
        doc_id: row.tree.root
        for doc_id, row in collect_by_id(fingerprint(table(spark, rows))).items()
    }
    assert roots == {
        doc_id: reference_root_hash(text)
        for doc_id, text in index_texts_by_id(rows).items()
    }
    assert len(set(roots.values())) == len(set(index_texts_by_id(rows).values()))


@pytest.mark.parametrize(
    ("text", "other", "expected"),
    [
        (None, "", 1),
        ("ab. cd", "ab. cd", 1),
        ("ab", "cd", 0),
        ("", "a", 0),
        ("ab. cde", "ab.\nx", 2 * 4 / (8 + 6)),
    ],
)
def test_dice_similarity_measures_weighted_overlap(spark, text, other, expected):
    trees = (merkle_tree(lit(value).cast("string")) for value in (text, other))
    assert spark.range(1).select(dice_similarity(*trees)).first()[0] == pytest.approx(
        expected
    )


def test_locate_edits_reports_only_changed_paragraphs(spark):
    edited_paragraphs = [
        *PARAGRAPHS[:3],
        "né new",
        *PARAGRAPHS[3:60],
        "rewritten",
        *PARAGRAPHS[61:],
    ]
    before = [
        (1, "\n".join(PARAGRAPHS)),
        (2, "same"),
        (3, "x\ny"),
        (4, None),
        (5, "only before"),
    ]
    after = [
        (1, "\n".join(edited_paragraphs)),
        (2, "same"),
        (3, "y\nx\nx"),
        (4, "filled"),
    ]
    edits = locate_edits(
        fingerprint(table(spark, before)), fingerprint(table(spark, after))
    ).collect()

    texts = {"removed": index_texts_by_id(before), "added": index_texts_by_id(after)}
    actual = {
        (
            e.doc_id,
            e.change,
            e.paragraph,
            texts[e.change][e.doc_id][e.start : e.start + e.length],
        )
        for e in edits
    }
    assert {edit for edit in actual if edit[0] != 3} == {
        (1, "added", 3, "né new"),
        (1, "removed", 60, PARAGRAPHS[60]),
        (1, "added", 61, "rewritten"),
        (4, "removed", 0, ""),
        (4, "added", 0, "filled"),
    }
    assert [(edit[1], edit[3]) for edit in actual if edit[0] == 3] == [("added", "x")]


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    trees_df = fingerprint(table(spark, []))
    assert locate_edits(trees_df, trees_df).count() == trees_df.count() == 0
    plan = get_executed_plan(
        fingerprint(spark.range(3).selectExpr("id as doc_id", "string(id) as text"))
    )
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
