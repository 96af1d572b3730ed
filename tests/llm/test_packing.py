"""Tests for best-two-fit bin packing against a naive reference, and for rebuilding documents from packed sequences."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from barmill.llm.queries import packed_sequences, packing_plan
from barmill.llm.tokenizing import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, index_texts_by_id, prose, table


def pack_into_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    patterns = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def reference_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths), []
    while remaining:
        packed = []
        for length in remaining[::-1]:
            if sum(packed) + length <= capacity:
                packed.append(remaining.pop(remaining.index(length)))
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= capacity - sum(packed[:-1])
        ]
        if pairs and len(packed) > 1:
            remaining = sorted([*remaining, packed.pop()])
            packed += [
                remaining.pop(remaining.index(length))
                for length in max(pairs, key=lambda pair: (sum(pair), pair))
            ]
        bins.append(sorted(packed))
    return bins


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@given(st.lists(st.integers(1, 30), max_size=60))
def test_packing_patterns_match_bin_by_bin_reference(lengths):
    assert pack_into_bins(lengths, 30) == reference_bins(lengths, 30)


def test_sequence_ids_are_contiguous_and_documents_round_trip(spark):
    rows = [*EDGE_CASE_ROWS, *((i, prose(i % 90, i % 90)) for i in range(300))]
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    chunks_df = assign_chunks_to_sequences(
        split_into_chunks(table(spark, rows), path, end_id=0, capacity=128), 128
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(chunks_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 128

    rebuilt = defaultdict(list)
    for chunk in chunks_df.orderBy("doc_id", "piece").collect():
        assert chunk.start == len(rebuilt[chunk.doc_id]) and (
            chunk.piece == 0 or chunk.length == 128
        )
        rebuilt[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    assert rebuilt == {
        d: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for d, text in index_texts_by_id(rows).items()
    }
    assert (
        chunks_df.select("sequence_id", "offset").distinct().count()
        == chunks_df.count()
    )


def test_sample_packing_is_near_optimal(spark, sample_dir):
    chunks_df = packed_sequences(spark, sample_dir)
    num_sequences, num_tokens = chunks_df.selectExpr(
        "count(distinct sequence_id)", "sum(length)"
    ).first()
    assert num_sequences <= 1.005 * num_tokens / 2048 + 1


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert packing_plan(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="length from 1 to 8"):
        assign_chunks_to_sequences(
            spark.sql("select 1L as doc_id, 0 as piece, 9L as length"), 8
        )
