"""Tests for PII detection with the CRF tagger and regex patterns. All names, numbers and addresses are fictitious."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm.arrays import offsets_of
from barmill.llm.crf import PADDING_SYMBOL, CONTEXT_RADIUS, Crf, Lattice
from barmill.llm.personal_data import find_personal_data, fit_tagger
from barmill.llm.personal_examples import SCHEMA, generate_synthetic_examples
from barmill.llm.personal_patterns import find_pattern_spans
from barmill.llm.queries import personal_data_report
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    index_texts_by_id,
    collect_by_id,
    prose,
    table,
)


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = Crf(
        rng.normal(size=(2 * CONTEXT_RADIUS + 1, 5, 3)),
        rng.normal(size=(3, 3)),
        rng.normal(size=3),
    )
    sequences = [rng.integers(1, 5, length) for length in (3, 0, 6, 1, 6, 2)]
    lattice = Lattice(
        np.concatenate(sequences), offsets_of([len(symbols) for symbols in sequences])
    )

    best_labels, marginals = [], []
    for symbols in filter(len, sequences):
        padded = [
            *[PADDING_SYMBOL] * CONTEXT_RADIUS,
            *symbols,
            *[PADDING_SYMBOL] * CONTEXT_RADIUS,
        ]
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        scores = crf.opening[paths[:, 0]] + crf.transition[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        for position, offset in product(
            range(len(symbols)), range(2 * CONTEXT_RADIUS + 1)
        ):
            scores += crf.emission[
                offset, padded[position + offset], paths[:, position]
            ]
        best_labels += paths[scores.argmax()].tolist()
        marginals += list(
            np.einsum(
                "p,ptl->tl", np.exp(scores) / np.exp(scores).sum(), np.eye(3)[paths]
            )
        )
    assert crf.viterbi(lattice).tolist() == best_labels
    assert np.allclose(crf.marginals(lattice)[0], np.array(marginals)[lattice.tokens])


def reference_spans(text: str) -> list[tuple]:
    def reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def passes_luhn(value: str) -> bool:
        return (
            sum(reversed_digits(value)[::2])
            + sum(2 * d - 9 * (d > 4) for d in reversed_digits(value)[1::2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(reversed_digits(value)) <= 19
            and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in rules.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


FRAGMENTS = [*"a@.+- (é1", "@b.c", "0.25.", "256", "0000", "4111 1111"]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_patterns_avoid_catastrophic_backtracking():
    assert (
        find_pattern_spans(
            "1" * 300_000 + ".1.1.1 " + "a" * 300_000 + "@ " + "é@a.b " * 50_000
        )
        == []
    )


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    held_out = generate_synthetic_examples(spark, lines=500, seed=1).toArrow()
    expected = {
        (row, *span.values())
        for row, spans in enumerate(held_out["spans"].to_pylist())
        for span in spans
    }
    predicted = {
        (row, *span)
        for row, spans in tagger.tag(held_out["text"].combine_chunks()).items()
        for span in spans
    }
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_redaction_combines_tagger_and_pattern_spans(spark, tagger):
    redactions = {
        "été \U0001f600 write to ann.lee@example.org, soon": "été \U0001f600 write to [EMAIL], soon",
        "écrire to Dr. Ann Lee, or call (555) 010-4477 today": "écrire to Dr. [NAME], or call [PHONE] today",
        "mail ann [at] example [dot] org\nfrom 192.0.2.7 now": "mail [EMAIL]\nfrom [IP] now",
        "paid by card 3782 822463 10005 and 4111 1111 1111 1111.": "paid by card [CARD] and [CARD].",
        f"{prose(1, 30_000)} lives in 12 Maple Street now": f"{prose(1, 30_000)} lives in [ADDRESS] now",
    }
    clean_texts = [
        "Version 2.0.1 of 2024-05-17 costs $19.99",
        "not 999.1.2.3 or 4111 1111 1111 1112",
    ]
    clean_texts.append("A Title In Capitals " * 9)
    rows = [*EDGE_CASE_ROWS, *enumerate([*redactions, *clean_texts])]
    actual = collect_by_id(find_personal_data(table(spark, rows), tagger, redact=True))
    assert {d: row.text for d, row in actual.items()} == {
        d: redactions.get(text, text) for d, text in index_texts_by_id(rows).items()
    }
    assert [tuple(span) for span in actual[3].spans] == [
        ("card", 13, 30, False),
        ("card", 35, 54, True),
    ]


def test_tagger_learns_new_entity_types_from_custom_examples(spark):
    rows = [
        (f"{prose(n, n % 4)} badge ZX-{n:05d} {prose(-n, 3)}", n) for n in range(40)
    ]
    labelled = [
        (text, [("badge", text.index("ZX"), text.index("ZX") + 8)]) for text, _ in rows
    ]
    invalid_spans = [(None, 0, 2), ("badge", 3, None), ("badge", 50, 60)]
    edge_cases = [(None, None), ("", []), ("no spans", None), ("broken", invalid_spans)]
    tagger = fit_tagger(
        spark.createDataFrame([*labelled, *labelled, *edge_cases], SCHEMA)
    )
    redacted_df = find_personal_data(
        table(spark, [(1, "my QA-77123 is lost")]), tagger, redact=True
    )
    assert redacted_df.first().text == "my [BADGE] is lost"


def test_untrained_tagger_falls_back_to_patterns_and_handles_empty_input(spark):
    untrained = fit_tagger(spark.createDataFrame([], SCHEMA))
    assert (
        find_personal_data(table(spark, [(1, "a@example.org b")]), untrained, True)
        .first()
        .text
        == "[EMAIL] b"
    )
    assert find_personal_data(table(spark, []), untrained).count() == 0


def test_false_positive_rate_is_low_on_ordinary_prose(spark, data_root):
    report_df = personal_data_report(spark, str(data_root / "sf0.1"))
    unmatched_df = report_df.filter("n_email + n_ip + n_card + n_phone = 0")
    num_flagged, num_clean = unmatched_df.selectExpr(
        "count_if(spans != '')", "count(*)"
    ).first()
    assert num_flagged <= num_clean / 1000
