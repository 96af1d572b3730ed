"""Tests for the GRU against reference formulas, and for scoring with the language model trained on Spark."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from barmill.llm import gru
from barmill.llm.language_model import score_documents, train_language_model
from barmill.llm.queries import language_model_scores
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    index_texts_by_id,
    collect_by_id,
    prose,
    table,
)


def make_random_network() -> gru.Network:
    network = gru.Network.initial(np.ones(gru.SYMBOLS))
    return network.like(np.random.default_rng(0).normal(0, 0.5, len(network.flat())))


def reference_log_likelihood(network: gru.Network, symbols: np.ndarray) -> float:
    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (1 + abs(values))

    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(gru.HIDDEN), 0.0
    for previous, symbol in zip([gru.END_SYMBOL, *symbols], symbols):
        input_proj = np.split(
            network.driving @ np.append(network.embedding[previous], 1), 3
        )
        hidden_proj = np.split(network.recurrent @ state, 3)
        update, reset = (
            (1 + softsign(input_proj[gate] + hidden_proj[gate])) / 2 for gate in (0, 1)
        )
        state = (1 - update) * state + update * softsign(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(symbol, gru.CLASS_SIZE)
        total += log_softmax(np.append(state, 1) @ network.to_class)[class_id]
        total += log_softmax(np.append(state, 1) @ network.to_symbol[class_id])[
            index_in_class
        ]
    return total


def test_batched_log_likelihoods_match_per_document_reference():
    rng = np.random.default_rng(1)
    network = make_random_network()
    lengths = 0, 100, 15, 16, 0, 70, 33, 90, 5
    documents = [
        np.append(rng.integers(1, gru.SYMBOLS, length), gru.END_SYMBOL)
        for length in lengths
    ]
    actual = gru.log_likelihoods(
        network, np.concatenate(documents), np.array([len(doc) for doc in documents])
    )
    assert np.allclose(
        actual, [reference_log_likelihood(network, doc) for doc in documents]
    )


@pytest.mark.parametrize("part", gru.Network._fields)
def test_backpropagation_matches_finite_differences(part):
    rng = np.random.default_rng(2)
    network = make_random_network()
    symbols = rng.integers(0, gru.SYMBOLS, (9, 4)) * (rng.random((9, 4)) > 0.15)
    state = rng.uniform(-1, 1, (gru.HIDDEN, 4))
    direction = network.like(np.zeros(len(network.flat())))
    getattr(direction, part)[:] = rng.normal(size=getattr(network, part).shape)

    def compute_loss(step: float) -> float:
        perturbed = network.like(network.flat() + step * direction.flat())
        return (
            -gru.Window(perturbed, symbols[:-1], symbols[1:], state).log_chances().sum()
        )

    derivative = (
        gru.Window(network, symbols[:-1], symbols[1:], state).gradient().flat()
        @ direction.flat()
    )
    assert derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-4
    )


def tokens(text: str) -> list:
    return [*text.encode().lower().split(), "end"]


@pytest.mark.parametrize(
    "training",
    [
        [
            *EDGE_CASE_ROWS[:5],
            *EDGE_CASE_ROWS[6:],
            *((n, prose(n, 80, 900)) for n in range(40)),
        ],
        [],
    ],
)
def test_counts_are_exact_when_vocabulary_exceeds_broadcast_limit(spark, training):
    eval_rows = [*EDGE_CASE_ROWS, (1, prose(1, 80, 900).upper())]
    model = train_language_model(
        table(spark, training), max_broadcast_words=500, warm_up_tokens=1000
    )
    scores = collect_by_id(score_documents(table(spark, eval_rows), model))

    counts = Counter(
        token for text in index_texts_by_id(training).values() for token in tokens(text)
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert model.rare_words.count() > 0 or not training
    assert scores.keys() == index_texts_by_id(eval_rows).keys()
    for doc_id, text in index_texts_by_id(eval_rows).items():
        freqs = [counts[token] for token in tokens(text)]
        row = scores[doc_id]
        assert (row.n_tokens, row.n_known) == (len(freqs), np.count_nonzero(freqs))
        assert row.unigram_score == pytest.approx(
            np.log10(np.add(freqs, 1) / (counts.total() + len(counts) + 1)).sum()
        )
        assert -math.inf < row.score < 0
    assert score_documents(table(spark, []), model).count() == 0


def test_model_learns_word_order(spark):
    phrase = prose(0, 30, 10**6)
    model = train_language_model(
        table(spark, [(n, f"{phrase} " * 20) for n in range(600)]),
        warm_up_tokens=100_000,
    )
    scores = collect_by_id(
        score_documents(
            table(spark, [(1, phrase), (2, " ".join(reversed(phrase.split())))]), model
        )
    )
    assert scores[1].unigram_score == pytest.approx(scores[2].unigram_score)
    assert scores[1].score > scores[1].unigram_score / 2 > scores[2].score


def test_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    metric_exprs = (
        "sum(score - base_score) / sum(n_tokens)",
        "avg(int(score > base_score))",
    )
    gain_per_token, win_rate = held_out_df.selectExpr(*metric_exprs).first()
    assert gain_per_token > 0.1 and win_rate > 0.9
