"""Tests for exact nearest-neighbour search and k-NN toxicity scoring."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barmill.llm.arrays import offsets_of
from barmill.llm.block_max import BlockMaxIndex, SparseVectors
from barmill.llm.corpus import read_table
from barmill.llm.queries import toxicity_scores
from barmill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    index_texts_by_id,
    collect_by_id,
    prose,
    table,
)

# Made-up words that stand in for real insults.
INSULTS = ["blork", "snargle", "fumph", "grobnik", "dweezle"]


def insulting(seed: int, words: int) -> str:
    return f"{prose(seed, words)} {' '.join(random.Random(seed).choices(INSULTS, k=3 + words // 50))}!"


ROWS = [(i, (insulting if i % 4 == 0 else prose)(i, 40 + i)) for i in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id, _ in ROWS),
        (0, 1),
        (1, None),
        (None, 1),
        (-7, 0),
        (999, 1),
    ]
    return fit_toxicity(
        table(spark, [*ROWS, *EDGE_CASE_ROWS]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors(
        np.nonzero(matrix)[1], matrix[matrix > 0], offsets_of((matrix > 0).sum(axis=1))
    )


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_index_finds_exact_neighbours_and_breaks_ties_by_row(block_size):
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.integers(1, 5, (n, 30)) / 4 * (rng.random((n, 30)) < 0.08)
        for n in (300, 100)
    )
    neighbours, scores = BlockMaxIndex(
        to_sparse_vectors(vectors), 30, block_size
    ).nearest(to_sparse_vectors(queries), 7)

    dot_products = queries @ vectors.T
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :7]
    assert (scores == np.take_along_axis(dot_products, top_k, axis=1)).all()
    assert (neighbours == np.where(scores > 0, top_k, -1)).all()


def test_scores_unseen_texts_without_truncation_and_returns_evidence(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, insulting(1000, 90).upper()),
        (2, prose(1001, 90)),
        (3, insulting(1002, 50_000)),
    ]
    predictions = collect_by_id(score_toxicity(table(spark, rows), model))
    assert predictions.keys() == index_texts_by_id(rows).keys()
    assert {doc_id for doc_id, row in predictions.items() if row.score >= 0.5} == {1, 3}
    assert all(0 <= row.score <= 1 for row in predictions.values())

    evidence = predictions[1].evidence
    assert evidence and all(
        example.example_id % 4 == 0 and example.toxic_share == 1 for example in evidence
    )
    assert [example.cosine for example in evidence] == sorted(
        (example.cosine for example in evidence), reverse=True
    )
    assert predictions[-7].evidence == []


def test_drop_toxic_preserves_clean_rows(spark, model):
    documents_df = table(spark, [*EDGE_CASE_ROWS, (1, insulting(1000, 90))])
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert collect_by_id(filtered_df).keys() == index_texts_by_id(EDGE_CASE_ROWS).keys()
    assert drop_toxic(table(spark, []), model).count() == 0


def test_fit_respects_max_examples_and_handles_empty_input(spark):
    labels_df = spark.range(200).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic")
    assert (
        fit_toxicity(table(spark, ROWS), labels_df, max_examples=50).examples.sum()
        == 50
    )
    empty_model = fit_toxicity(table(spark, []), labels_df)
    assert all(
        row.score < 0.5
        for row in score_toxicity(table(spark, ROWS[:5]), empty_model).collect()
    )


def test_toxic_near_duplicates_do_not_inflate_vocabulary_with_benign_words(
    spark, model
):
    near_duplicates = [(1000 + 4 * i, f"{insulting(7, 300)} {i}") for i in range(60)]
    labels_df = spark.range(2000).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic")
    skewed_model = fit_toxicity(table(spark, [*ROWS, *near_duplicates]), labels_df)
    assert skewed_model.vocabulary.words.size <= model.vocabulary.words.size + 30
    assert (
        score_toxicity(table(spark, [(1, prose(7, 300))]), skewed_model).first().score
        < 0.5
    )


def test_recall_is_preserved_when_one_third_of_examples_are_near_duplicates(spark):
    # More made-up insults. Each appears in six examples, which is statistically significant
    # unless every near-duplicate is counted as a separate example.
    rare_insults = ["quibbex", "jarnok", "hoxpel", "yemdrak"]
    rows = [
        *ROWS,
        *(
            (200 + 4 * i, f"{prose(200 + i, 60)} {rare_insults[i % 4]}")
            for i in range(24)
        ),
    ]
    near_duplicates = [
        (1000 + 4 * i, f"{insulting(7, 300)} {i}") for i in range(len(rows) // 2)
    ]
    labels_df = spark.range(2000).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic")
    skewed_model = fit_toxicity(table(spark, [*rows, *near_duplicates]), labels_df)

    held_out = [
        (i, f"{prose(3000 + i, 60)} {word}")
        for i, word in enumerate([*rare_insults, "", "", "", ""])
    ]
    assert collect_by_id(drop_toxic(table(spark, held_out), skewed_model)).keys() == {
        4,
        5,
        6,
        7,
    }


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).where("held_out")
    results = held_out_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert results.predicted[results.toxic == 1].mean() > 0.85
    assert results.predicted[results.toxic == 0].mean() < 0.01
    assert results.score.mean() == pytest.approx(results.toxic.mean(), abs=0.02)
