"""Tests for line deduplication across range partition and Arrow batch boundaries."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from barmill.llm.line_dedup import drop_duplicate_lines, compute_keep_bitmaps
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    index_texts_by_id,
    collect_by_id,
    prose,
    table,
)

HOT = "A line that a great many of the documents hold."


def reference_line_dedup(texts: dict[int, str]) -> dict[int, str]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    postings = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            postings[normalize(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        return (
            len(normalize(line)) < 40
            or len(postings[normalize(line)]) < 5
            or doc_id == max(postings[normalize(line)])
        )

    return {
        d: "\n".join(line for line in text.split("\n") if should_keep(d, line))
        for d, text in texts.items()
    }


@pytest.mark.parametrize(("ranges", "batch"), [(1, 10_000), (2, 3), (37, 2)])
def test_line_dedup_matches_reference(spark, set_setting, ranges, batch):
    set_setting("spark.sql.shuffle.partitions", str(ranges))
    set_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    rng = random.Random(0)
    lines = [HOT, f"\t{HOT.upper()} \r"] * 10 + ["é" * 39, "é" * 40, "É" * 40, ""] * 3
    lines += [prose(n, 9) for n in range(90)]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(100)),
    ]

    documents_df = table(spark, rows)
    deduplicated_df = drop_duplicate_lines(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert {
        doc_id: row.text or "" for doc_id, row in collect_by_id(deduplicated_df).items()
    } == reference_line_dedup(index_texts_by_id(rows))


def test_keep_bitmaps_store_run_boundaries(spark):
    texts = [
        f"{HOT}\na\nb\n{HOT}\n{HOT}\nc",
        HOT,
        f"a\n{HOT}",
        f"{HOT}\n" * 50_000,
        f"{HOT}\n{HOT}",
    ]
    rows = list(enumerate(texts, start=1))
    bitmaps = sorted(map(tuple, compute_keep_bitmaps(table(spark, rows)).collect()))
    assert bitmaps == [
        (1, 3, [0, 1, 3, 5]),
        (2, 1, [0, 1]),
        (3, 1, [1, 2]),
        (4, 50_000, [0, 50_000]),
    ]


def test_counts_distinct_documents_and_handles_empty_input(spark):
    assert (
        compute_keep_bitmaps(table(spark, [(n % 4, HOT) for n in range(12)])).count()
        == 0
    )
    assert drop_duplicate_lines(table(spark, [])).count() == 0
