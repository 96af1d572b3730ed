"""Helpers for building small test corpora. All words and passages are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "count",
    "size",
    "keep",
    "score",
    "length",
    "region",
    "chosen",
    "document",
    "shard",
    "position",
]


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(words))


def _make_word(word_id: int) -> str:
    return "".join(
        ["ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "we", "zu"][int(digit)]
        for digit in str(word_id)
    )


# Nulls, blanks, one very long line, duplicate texts, a duplicate row, an id with conflicting texts, and a null id.
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\n"),
    (-5, "One"),
    (-4, "ÉCOLE École 学校 \U0001f600 x\x00y"),
    (-3, prose(-3, 120_000)),
    (-2, "Twice the same text, in two documents."),
    (-1, "Twice the same text, in two documents."),
    (-1, "Twice the same text, in two documents."),
    (2**63 - 1, "a lesser text"),
    (2**63 - 1, "the greater text"),
    (2**63 - 1, None),
    (None, "a row without an id"),
]


def table(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, with null metadata and conflicting column names."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    documents = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts})
    ).repartition(partitions)
    metadata = [
        "string(null) as lang",
        "string(null) as source",
        "bigint(null) as n_chars",
    ]
    return documents.selectExpr(
        "*", *metadata, *(f"'mine' as `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def index_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null document id to its lexicographically greatest text, treating null text as empty."""
    texts: dict[int, str] = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
