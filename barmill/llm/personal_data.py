"""Detect personal data (PII) in text with a conditional random field (CRF) over word shapes.

Regexes match standard formats of email addresses, IP addresses, card numbers and phone numbers. The CRF
runs on every line of every text and adds what the regexes miss: any kinds and formats in its training
data, such as national phone numbers, spelled-out addresses or names following a title.

Null or empty text has no spans. Lines are decoded without truncation, and Viterbi ties go to the lower label.
See :mod:`barmill.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from barmill.llm.corpus import texts
from barmill.llm.crf import Crf, Lattice, fit_crf
from barmill.llm.personal_patterns import (
    PATTERN_KINDS,
    Span,
    is_plausible,
    find_pattern_spans,
)
from barmill.llm.tasks import Batches, CachedBroadcast, split_batches
from barmill.llm.word_shapes import SYMBOL_COUNT, extract_word_shapes

MAX_EXAMPLES = 5_000

_OUTSIDE_LABEL = 0
_TAGGING_BATCH_BYTES = 2 * 2**20
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


class Tagger(NamedTuple):
    """A CRF tagger with BIO labels: ``1 + 2k`` begins a span of ``kinds[k]`` and ``2 + 2k`` continues it."""

    kinds: tuple[str, ...]
    crf: Crf

    def tag(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return Viterbi-decoded spans, in code points, for each row that has any. Spans never cross a newline."""
        shapes = extract_word_shapes(texts)
        labels = self.crf.viterbi(Lattice(shapes.symbols, shapes.lines))
        is_continuation = np.append(
            (labels > _OUTSIDE_LABEL) & (labels % 2 == 0), False
        )
        first_tokens = np.flatnonzero(labels % 2)
        last_tokens = np.flatnonzero((labels > _OUTSIDE_LABEL) & ~is_continuation[1:])

        token_ranges_by_row = defaultdict(list)
        for first, last in zip(first_tokens, last_tokens):
            token_ranges_by_row[int(shapes.rows[first])].append((first, last))
        spans = {}
        for row, token_ranges in token_ranges_by_row.items():
            char_offsets = _code_point_offsets(texts[row])
            spans[row] = [
                (
                    self.kinds[labels[first] // 2],
                    int(char_offsets[shapes.starts[first]]),
                    int(char_offsets[shapes.ends[last]]),
                )
                for first, last in token_ranges
            ]
        return spans


def fit_tagger(training_data: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on up to ``max_examples`` distinct rows of ``text`` and ``spans``, sampled by hash.

    Each span has a ``kind`` and ``start`` and ``end`` code point offsets, and labels every token it overlaps.
    A null ``spans`` array is treated as empty. Rows with null text and spans with a null field are ignored.
    """
    valid_spans_sql = "filter(coalesce(spans, array()), span -> span.kind is not null and span.start < span.end)"
    distinct_rows = (
        training_data.filter("text is not null")
        .selectExpr("text", f"{valid_spans_sql} as spans")
        .distinct()
    )
    examples = (
        distinct_rows.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
    )
    all_spans = examples["spans"].to_pylist()
    extra_kinds = sorted(
        {span["kind"] for spans in all_spans for span in spans} - set(PATTERN_KINDS)
    )
    kinds = (*PATTERN_KINDS, *extra_kinds)

    shapes = extract_word_shapes(examples["text"])
    row_offsets = np.searchsorted(shapes.rows, np.arange(len(examples) + 1))
    kind_idx = np.full(len(shapes.symbols), -1)
    is_span_start = np.zeros(len(shapes.symbols), bool)
    for text, spans, row_start, row_end in zip(
        examples["text"], all_spans, row_offsets, row_offsets[1:]
    ):
        starts, ends = _code_point_offsets(text)[
            [shapes.starts[row_start:row_end], shapes.ends[row_start:row_end]]
        ]
        for span in spans:
            span_tokens = row_start + np.flatnonzero(
                (starts < span["end"]) & (ends > span["start"])
            )
            kind_idx[span_tokens], is_span_start[span_tokens[:1]] = (
                kinds.index(span["kind"]),
                True,
            )
    is_span_start |= kind_idx != np.roll(kind_idx, 1)
    is_span_start[shapes.lines[:-1]] = True
    labels = np.where(kind_idx < 0, _OUTSIDE_LABEL, 2 * kind_idx + 2 - is_span_start)

    label_ids = np.arange(2 * len(kinds) + 1)
    allowed_transitions = (
        (label_ids % 2 == 1)
        | (label_ids == _OUTSIDE_LABEL)
        | ((label_ids[:, None] + 1) // 2 == label_ids // 2)
    )
    return Tagger(
        kinds,
        fit_crf(
            Lattice(shapes.symbols, shapes.lines),
            labels,
            SYMBOL_COUNT,
            allowed_transitions,
        ),
    )


def find_personal_data(
    documents: DataFrame, tagger: Tagger, redact: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per document. With ``redact``, add ``text`` with each span replaced by ``[KIND]``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern`` flag for regex
    matches. Spans are sorted by the tagger's kind order, then by start. All regex matches are kept. A CRF span
    is added only if it overlaps none of them and its value is plausible. Null or empty text has no spans.
    """
    broadcast_tagger = CachedBroadcast(documents.sparkSession, tagger)

    def tag_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _TAGGING_BATCH_BYTES):
            spans = _detect_spans(batch["text"], broadcast_tagger.value)
            columns = {
                "doc_id": batch["doc_id"],
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
            }
            if redact:
                columns["text"] = pa.array(
                    map(_redact_spans, batch["text"].to_pylist(), spans), pa.string()
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    return texts(documents).mapInArrow(tag_batches, schema + ", text string" * redact)


def _detect_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple]]:
    crf_spans = tagger.tag(texts)
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False)
    )
    spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in {*candidate_rows.tolist(), *crf_spans}:
        text = texts[row].as_py()
        pattern_mask = np.zeros(len(text), bool)
        for kind, start, end in find_pattern_spans(text):
            pattern_mask[start:end] = True
            spans_by_row[row].append((kind, start, end, True))
        for kind, start, end in crf_spans.get(row, []):
            if not pattern_mask[start:end].any() and is_plausible(
                kind, text[start:end]
            ):
                spans_by_row[row].append((kind, start, end, False))
        spans_by_row[row].sort(key=lambda span: (tagger.kinds.index(span[0]), span[1]))
    return spans_by_row


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _code_point_offsets(text: pa.StringScalar) -> np.ndarray:
    """Map each UTF-8 byte offset in the text to the number of code points that start before it."""
    return np.append(
        0, np.cumsum(np.frombuffer(text.as_buffer(), np.uint8) & 0xC0 != 0x80)
    )
