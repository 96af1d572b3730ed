"""Tests for the metric-space Jaccard similarity join against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import collect_list, sort_array

from barmill.llm.jaccard_join import (
    TaskLimits,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from barmill.llm.shingles import Similarity
from barmill.llm.voronoi import assign_regions, measure_overlaps
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    index_texts_by_id,
    collect_by_id,
    prose,
    table,
)

TIGHT_LIMITS = TaskLimits(block_documents=12, block_shingles=4000, hot_holders=32)


def make_edge_case_corpus() -> list[tuple]:
    """Build a shuffled corpus of deduplication edge cases.

    Includes borderline near-duplicates, a chain of overlapping texts, combinations of shared
    passages, templated texts, exact duplicates and unrelated texts.
    """
    rng = random.Random(1)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice("abc")
        return " ".join(words)

    texts = [replace_random_words(prose(0, 120), rng.randrange(7)) for _ in range(70)]
    texts += [
        " ".join(prose(1, 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    passages = [prose(10 + i, 30) for i in range(9)]
    texts += [
        " ".join(sorted(rng.sample(passages, rng.randint(2, 8)))) for _ in range(50)
    ]
    texts += [
        replace_random_words(
            f"{prose(2, 80)} {prose(100 + i // 2, 20 + i // 2 * 3)}", 1
        )
        for i in range(50)
    ]
    texts += [prose(3, 40).upper().replace("É", "é")] * 20 + [prose(3, 40)] * 40
    texts += ["a b", "A  b", "a b c", "x " * 9, "x " * 5]
    texts += [prose(200 + i, 60) for i in range(20)]
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate([*passages, *texts])]


ROWS = make_edge_case_corpus()


def reference_shingle_sets(rows: list[tuple], width: int) -> dict[int, frozenset]:
    shingle_sets = {}
    for doc_id, text in sorted(index_texts_by_id(rows).items()):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = frozenset(
            tuple(words[start : start + width]) for start in starts
        )
    return shingle_sets


def reference_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    pairs = {}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and (jaccard := Fraction(overlap, len(left) + len(right) - overlap))
            >= threshold
        ):
            pairs[right_id, left_id] = float(jaccard)
    return pairs


def reference_components(
    shingle_sets: dict[int, frozenset], threshold: Fraction
) -> dict[int, int]:
    components = {doc_id: doc_id for doc_id in shingle_sets}
    edges = reference_similar_pairs(shingle_sets, threshold)
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


@pytest.mark.parametrize(
    "limits", [TaskLimits(), TIGHT_LIMITS], ids=["one level", "recursion and tiles"]
)
def test_similarity_groups_match_reference(spark, limits):
    shingle_sets = reference_shingle_sets(ROWS, 5)
    groups = collect_by_id(find_similarity_groups(table(spark, ROWS), limits=limits))
    assert {doc_id: row.n_shingles for doc_id, row in groups.items()} == {
        d: len(s) for d, s in shingle_sets.items()
    }
    assert {
        doc_id: row.component_id for doc_id, row in groups.items()
    } == reference_components(shingle_sets, Fraction(3, 4))


@pytest.mark.parametrize(
    ("similarity", "limits"),
    [(Similarity(), TIGHT_LIMITS), (Similarity(3, Fraction(2, 5)), TaskLimits())],
    ids=["usual", "loose"],
)
def test_finds_each_similar_pair_of_distinct_shingle_sets_once(
    spark, similarity, limits
):
    shingle_sets = reference_shingle_sets(ROWS, similarity.width)
    class_ids = {
        doc_id: min(d for d in shingle_sets if shingle_sets[d] == s) if s else doc_id
        for doc_id, s in shingle_sets.items()
    }
    result = find_similar_pairs(table(spark, ROWS), similarity, limits)
    assert {
        doc_id: row.class_id for doc_id, row in collect_by_id(result.classes).items()
    } == class_ids

    expected = reference_similar_pairs(
        {d: s for d, s in shingle_sets.items() if class_ids[d] == d},
        similarity.threshold,
    )
    pairs = [
        ((row.doc_id, row.other_id), row.jaccard) for row in result.pairs.collect()
    ]
    assert sorted(pairs) == sorted(expected.items())


def test_similarity_threshold_is_inclusive(spark):
    words = prose(5, 12).split()
    documents_df = table(
        spark,
        list(enumerate(map(" ".join, [words, words[:10], words[3:], [], []]), start=1)),
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(collect_by_id(deduplicated_df)) == [1, 3, 4, 5]


def test_unrelated_documents_are_assigned_to_separate_regions(spark):
    rows = [(i, f"{prose(i // 2, 200)} {i}") for i in range(100)]
    overlaps_df = measure_overlaps(
        table(spark, rows).selectExpr("doc_id as member", "0L as region", "text"),
        5,
        crowd=256,
    )
    root_df = overlaps_df.selectExpr(
        "*", "member as doc_id", "0L as region", "1D as region_load", "0L as visits"
    )
    regions_df = (
        assign_regions(root_df, Similarity())
        .groupBy("region")
        .agg(sort_array(collect_list("doc_id")))
    )
    assert sorted(members for _, members in regions_df.collect()) == [
        [n, n + 1] for n in range(0, 100, 2)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_blank_corpus_has_no_similar_pairs(spark, rows):
    assert sorted(map(tuple, find_similarity_groups(table(spark, rows)).collect())) == [
        (d, 0, d, d) for d, _ in rows
    ]
