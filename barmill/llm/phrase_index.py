"""A positional inverted index for exact and sloppy phrase search over a corpus.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
As in a search engine, the index is a table of segments, each holding the postings for a few thousand
documents. Even the most frequent term's posting list is therefore spread across all tasks, and neither
indexing nor searching shuffles postings. A search starts from the postings of a phrase's rarest term,
shifted by its offset in the phrase, and intersects them with those of the next rarest, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from barmill.llm.arrays import (
    offsets_of,
    parent_indices,
    pack,
    concat_ranges,
    run_starts,
    chunk_bounds,
    stable_argsort,
    unpack,
)
from barmill.llm.corpus import texts
from barmill.llm.tasks import Batches, CachedBroadcast, split_batches
from barmill.llm.words import LETTER_OR_DIGIT, split_words

SEGMENT_BYTES = 8 * 2**20
QUERY_BLOCK_BYTES = 8 * 2**20

# Each segment column is a packed array of the given dtype. Positions are word offsets from the segment start.
_SEGMENT_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<u4",
    "terms": "<u8",
    "frequencies": "<u4",
    "positions": "<u4",
}
_SCHEMA = ", ".join(f"{name} binary" for name in _SEGMENT_DTYPES)
_PHRASES_PER_BATCH = 2**16
_CANDIDATES_PER_BATCH = 2**19


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build index segments that each cover about ``segment_bytes`` of text. Documents never span segments."""

    def build_segments(batches: Batches) -> Batches:
        for batch in split_batches(batches, segment_bytes):
            hashes, lengths = _hash_words(batch)
            term_idx, terms = pd.factorize(hashes, sort=True)
            arrays = (
                batch["doc_id"].to_numpy(),
                lengths,
                terms,
                np.bincount(term_idx),
                stable_argsort(term_idx),
            )
            packed = [
                pack(array.astype(dtype), [0, len(array)])
                for array, dtype in zip(arrays, _SEGMENT_DTYPES.values())
            ]
            yield pa.record_batch(packed, list(_SEGMENT_DTYPES))

    return texts(documents).mapInArrow(build_segments, _SCHEMA)


def write_index(index: DataFrame, path: str) -> None:
    """Write the index as Parquet, with only a few segments per row group to limit reader memory."""
    parquet_options = {
        "parquet.block.size": SEGMENT_BYTES,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
        "parquet.enable.dictionary": False,
    }
    index.write.options(**parquet_options).parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


def list_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every indexed document, including those with no words. Reads no postings."""

    def unpack_documents(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids, lengths = (
                unpack(batch[name], _SEGMENT_DTYPES[name])[0]
                for name in ("doc_ids", "lengths")
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_words": lengths.astype(np.int64)}
            )

    return index.select("doc_ids", "lengths").mapInArrow(
        unpack_documents, "doc_id long, n_words long"
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    ngram_size: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find matches for any ``ngram_size`` consecutive words of an item (``item_id``, ``text``), or all of a shorter item.

    Returns ``doc_id``, ``item_id`` and the word range from ``start`` to ``end`` (exclusive). Overlapping or
    adjacent matches of an item may be merged. Each word after the first may be up to ``slop`` positions from
    its expected offset relative to the first. Items with no words match nothing. The total item size is computed
    eagerly, and items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
    """
    items = items.where("text != ''").select("item_id", "text").distinct()
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_id_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    schema = f"doc_id long, item_id {items.schema['item_id'].dataType.simpleString()}, start long, end long"

    def search_block(block_id: int) -> DataFrame:
        phrases = CachedBroadcast(
            index.sparkSession,
            _Phrases.of(items.where(block_id_col == block_id).toArrow(), ngram_size),
        )

        def search_segments(batches: Batches) -> Batches:
            for batch in batches:
                for row in range(len(batch)):
                    yield from _Segment(batch.slice(row, 1)).search(phrases.value, slop)

        return index.mapInArrow(search_segments, schema)

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def _hash_words(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in the ``text`` column, and the word count of each row."""
    hashes = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    for batch in split_batches(pa.table(rows).to_batches()):
        words = split_words(pc.ascii_lower(batch["text"]), LETTER_OR_DIGIT)
        hashes.append(words.hashes())
        lengths.append(np.diff(words.offsets))
    return np.concatenate(hashes), np.concatenate(lengths)


class _Phrases(NamedTuple):
    """Query phrases: phrase ``n`` is ``terms[words[starts[n]:][:lengths[n]]]`` and belongs to ``item_ids[items[n]]``."""

    item_ids: pa.Array
    terms: np.ndarray
    words: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> _Phrases:
        hashes, lengths = _hash_words(items)
        terms, words = np.unique(hashes, return_inverse=True)
        phrase_counts = np.maximum(lengths - ngram_size + 1, lengths > 0)
        item_idx = parent_indices(offsets_of(phrase_counts))
        starts = concat_ranges(offsets_of(lengths)[:-1], phrase_counts)
        return cls(
            items["item_id"].combine_chunks(),
            terms,
            words,
            item_idx,
            starts,
            np.minimum(lengths, ngram_size)[item_idx],
        )


class _Segment:
    def __init__(self, row: pa.RecordBatch) -> None:
        self._doc_ids, lengths, self._terms, frequencies, self._positions = (
            unpack(row[name], dtype)[0] for name, dtype in _SEGMENT_DTYPES.items()
        )
        self._documents = offsets_of(lengths)
        self._lists = offsets_of(frequencies)
        # Pack every (term, position) pair into one sorted array so a single binary search covers all posting lists.
        term_prefixes = np.repeat(np.arange(len(frequencies)) << 32, frequencies)
        self._postings = np.append(
            term_prefixes + self._positions, np.iinfo(np.int64).max
        )

    def search(self, phrases: _Phrases, slop: int) -> Iterator[pa.RecordBatch]:
        if len(self._terms) == 0:
            return
        term_idx = np.searchsorted(self._terms, phrases.terms).clip(
            max=len(self._terms) - 1
        )
        frequency = np.where(
            self._terms[term_idx] == phrases.terms, np.diff(self._lists)[term_idx], 0
        )
        term_idx = term_idx[phrases.words]
        frequency = frequency[phrases.words]
        missing_cumsum = offsets_of(frequency == 0)
        candidates = np.flatnonzero(
            missing_cumsum[phrases.starts + phrases.lengths]
            == missing_cumsum[phrases.starts]
        )

        for length in np.unique(phrases.lengths[candidates]):
            length_group = candidates[phrases.lengths[candidates] == length]
            for phrase_batch in np.array_split(
                length_group, len(length_group) // _PHRASES_PER_BATCH + 1
            ):
                starts = phrases.starts[phrase_batch, None]
                term_offsets = np.argsort(
                    frequency[starts + np.arange(length)], axis=1, kind="stable"
                )
                word_idx = starts + term_offsets
                for start, end in chunk_bounds(
                    offsets_of(frequency[word_idx[:, 0]] * (2 * slop + 1)),
                    _CANDIDATES_PER_BATCH,
                ):
                    phrase_idx, *span = self._intersect(
                        term_idx[word_idx[start:end]], term_offsets[start:end], slop
                    )
                    if len(phrase_idx):
                        yield self._merged(
                            phrases.item_ids,
                            phrases.items[phrase_batch[start + phrase_idx]],
                            *span,
                        )

    def _intersect(
        self, terms: np.ndarray, term_offsets: np.ndarray, slop: int
    ) -> list[np.ndarray]:
        """Return each match's phrase, document, start and end. Input rows hold a phrase's terms and offsets, rarest first."""
        posting_counts = self._lists[terms[:, 0] + 1] - self._lists[terms[:, 0]]
        phrase_idx = parent_indices(offsets_of(posting_counts))
        position = self._positions[
            concat_ranges(self._lists[terms[:, 0]], posting_counts)
        ].astype(np.int64)
        doc_idx = np.searchsorted(self._documents, position, "right") - 1
        anchor = (
            (position - term_offsets[phrase_idx, 0])[:, None]
            + np.arange(-slop, slop + 1)
        ).ravel()
        phrase_idx, doc_idx = np.repeat(phrase_idx, 2 * slop + 1), np.repeat(
            doc_idx, 2 * slop + 1
        )

        start = end = anchor
        # Check the rarest term last: it generated the anchors, so it is the least likely to eliminate any.
        for rank in [*range(1, terms.shape[1]), 0]:
            offset = term_offsets[phrase_idx, rank]
            term_prefix = terms[phrase_idx, rank] << 32
            tolerance = np.where(offset > 0, slop, 0)
            min_position = np.maximum(
                anchor + offset - tolerance, self._documents[doc_idx]
            )
            max_position = np.minimum(
                anchor + offset + tolerance, self._documents[doc_idx + 1] - 1
            )
            position = (
                self._postings[
                    np.searchsorted(self._postings, term_prefix + min_position)
                ]
                - term_prefix
            )
            start, end = np.minimum(start, position), np.maximum(end, position)
            is_match = position <= max_position
            phrase_idx, doc_idx, anchor, start, end = (
                array[is_match] for array in (phrase_idx, doc_idx, anchor, start, end)
            )
        return [phrase_idx, doc_idx, start, end + 1]

    def _merged(
        self,
        item_ids: pa.Array,
        item_idx: np.ndarray,
        doc_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> pa.RecordBatch:
        """Merge overlapping or adjacent matches for each item and document, and return them as a record batch."""
        order = np.lexsort((start, item_idx))
        item_idx = item_idx[order]
        doc_idx = doc_idx[order]
        start = start[order]
        end = end[order]
        running_max_end = np.maximum.accumulate((item_idx << 32) + end) - (
            item_idx << 32
        )
        group_starts = np.flatnonzero(
            run_starts(item_idx, doc_idx) | (start > np.roll(running_max_end, 1))
        )
        item_idx = item_idx[group_starts]
        doc_idx = doc_idx[group_starts]
        return pa.record_batch(
            {
                "doc_id": self._doc_ids[doc_idx],
                "item_id": item_ids.take(item_idx),
                "start": start[group_starts] - self._documents[doc_idx],
                "end": np.maximum.reduceat(end, group_starts)
                - self._documents[doc_idx],
            }
        )
