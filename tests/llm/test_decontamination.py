"""Tests that compare the positional index with a brute-force sliding-window search."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from barmill.llm.decontamination import (
    audit_contamination,
    measure_contamination,
    drop_contaminated,
)
from barmill.llm.phrase_index import build_index, find_phrases
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    index_texts_by_id,
    collect_by_id,
    prose,
    table,
)

ROWS = [
    *EDGE_CASE_ROWS[:5],
    *EDGE_CASE_ROWS[6:],
    *((doc_id, prose(doc_id, doc_id, vocabulary=4)) for doc_id in range(50)),
]
BENCHMARK_ITEMS = [
    *(
        (item_id, prose(-item_id, 8, vocabulary=4).replace(" ", ", "))
        for item_id in range(1, 6)
    ),
    (5, "THE SAME"),
    (5, "THE SAME"),
    (6, "one"),
    (7, "ka ka ka ka ka ka"),
    (8, "?!"),
    (9, None),
    (10, "学校"),
]


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "1 as doc_id", "2 as start"
    )


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_matches(window: int, slop: int) -> dict[tuple[int, int], set[int]]:
    """Return the matched word positions for each ``(doc_id, item_id)`` pair."""
    matches = defaultdict(set)
    for item_id, item_words in (
        (item_id, words(text)) for item_id, text in BENCHMARK_ITEMS if words(text)
    ):
        for phrase in (
            item_words[start : start + window]
            for start in range(max(len(item_words) - window + 1, 1))
        ):
            for doc_id, doc_words in (
                (doc_id, words(text))
                for doc_id, text in index_texts_by_id(ROWS).items()
            ):
                for anchor in (
                    position
                    for position, word in enumerate(doc_words)
                    if word == phrase[0]
                ):
                    positions = [anchor]
                    for expected_position, word in enumerate(phrase[1:], anchor + 1):
                        slop_range = range(
                            max(expected_position - slop, 0),
                            min(expected_position + slop + 1, len(doc_words)),
                        )
                        positions.append(
                            next(
                                (
                                    position
                                    for position in slop_range
                                    if doc_words[position] == word
                                ),
                                None,
                            )
                        )
                    if None not in positions:
                        matches[doc_id, item_id].update(
                            range(min(positions), max(positions) + 1)
                        )
    return matches


@pytest.mark.parametrize(
    ("window", "slop", "segment_bytes"),
    [(4, 0, 200), (4, 0, 10**6), (6, 1, 200), (7, 2, 10**6)],
)
def test_phrase_search_matches_reference_across_segments_and_blocks(
    spark, window, slop, segment_bytes
):
    index = build_index(table(spark, ROWS), segment_bytes)
    matches = defaultdict(set)
    for match in find_phrases(
        index, items(spark, BENCHMARK_ITEMS), window, slop, block_bytes=100
    ).collect():
        matches[match.doc_id, match.item_id].update(range(match.start, match.end))
    assert matches == reference_matches(window, slop)


def test_overlapping_matches_count_each_word_once(spark):
    report = collect_by_id(
        measure_contamination(
            build_index(table(spark, ROWS)), items(spark, BENCHMARK_ITEMS), window=3
        )
    )
    matches = reference_matches(3, 0)
    for doc_id, text in index_texts_by_id(ROWS).items():
        doc_matches = {
            item_id: positions
            for (match_doc_id, item_id), positions in matches.items()
            if match_doc_id == doc_id
        }
        assert tuple(report[doc_id]) == (
            doc_id,
            len(words(text)),
            len(set().union(*doc_matches.values())),
            sorted(doc_matches),
        )


def test_detects_match_at_end_of_long_text_and_keeps_clean_rows(spark):
    suffix = " ".join(index_texts_by_id(EDGE_CASE_ROWS)[-3].split()[-10:])
    documents = table(spark, [*EDGE_CASE_ROWS, (1, suffix.rpartition(" ")[0])])
    clean_documents = drop_contaminated(
        documents, items(spark, [(None, f"Question: {suffix}?")])
    )
    assert clean_documents.columns == documents.columns
    assert collect_by_id(clean_documents).keys() == index_texts_by_id(
        EDGE_CASE_ROWS
    ).keys() - {-3} | {1}


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        audit_contamination(table(spark, []), items(spark, BENCHMARK_ITEMS)).count()
        == 0
    )
    assert [
        tuple(row)
        for row in audit_contamination(
            table(spark, [(1, "a b")]), items(spark, [])
        ).collect()
    ] == [(1, 2, 0, [])]
