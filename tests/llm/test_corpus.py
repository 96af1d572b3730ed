"""Tests for edge-case row handling and the array helpers shared by all operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from barmill.llm.arrays import HashIndex, mix64, pack, unpack
from barmill.llm.corpus import deduplicate_by_id, texts
from barmill.llm.tasks import split_batches
from barmill.llm.words import NOT_SPACE, split_words
from tests.llm.samples import EDGE_CASE_ROWS, index_texts_by_id, table


def test_keeps_max_text_per_doc_id(spark):
    assert sorted(map(tuple, texts(table(spark, EDGE_CASE_ROWS)).collect())) == sorted(
        index_texts_by_id(EDGE_CASE_ROWS).items()
    )


def test_deduplication_preserves_columns(spark):
    documents = table(spark, EDGE_CASE_ROWS)
    documents = documents.select(*reversed(documents.columns))
    assert deduplicate_by_id(documents).columns == documents.columns


@given(st.lists(st.text("ab\x00é\U0001f600 \n", max_size=40)))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], NOT_SPACE)
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert np.diff(words.offsets).tolist() == [len(doc_words) for doc_words in expected]
    assert words.spellings(np.arange(len(all_words))).to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    long_words = [
        "x" * position + "y" + "x" * (99 - position) for position in range(100)
    ]
    assert len(set(split_words(pa.array(long_words), NOT_SPACE).hashes())) == 100


def test_hash_index_finds_added_keys_despite_collisions():
    keys = np.concatenate(
        (mix64(np.arange(1, 900, dtype=np.uint64)), ~np.arange(100, dtype=np.uint64))
    )
    index = HashIndex(len(keys))
    index.add(keys[:500])
    assert (index.find(keys[500:]) == -1).all()
    index.add(keys[500:])
    assert index.find(keys).tolist() == list(range(len(keys)))


def test_pack_unpack_round_trip():
    values, offsets = unpack(
        pack(np.arange(9, dtype="<u4"), [0, 2, 2, 5, 9])[1:], "<u4"
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5, 6, 7, 8], [0, 0, 3, 7])


def test_splits_batches_by_byte_size_at_row_boundaries():
    batch = pa.record_batch({"text": ["aa", "", "bb", "c" * 9, "d"]})
    assert [part["text"].to_pylist() for part in split_batches([batch], 4)] == [
        ["aa", "", "bb"],
        ["c" * 9],
        ["d"],
    ]
