"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so the algorithm runs on the corpus's exact length histogram
and produces patterns with repeat counts. The plan is global rather than per partition, and its size
depends only on the capacity. Spark then assigns the chunks to the slots in those patterns.

Null or empty text becomes one token, and long text is split. Chunks of equal length are ordered by hash.
See :mod:`barmill.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmill.llm.arrays import pack, concat_ranges
from barmill.llm.corpus import texts
from barmill.llm.places import with_group_row_number
from barmill.llm.tasks import Batches, CachedBroadcast, split_batches
from barmill.llm.tokenizing import Encoder
from barmill.operators.joins import broadcast_if_small
from barmill.sources.scratch import checkpoint_reliably

_RUN_SCHEMA = "run_length long, first_turn long, end_turn long, first_sequence long, per_sequence long, first_offset long"


def split_into_chunks(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents into chunks: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document's token ids end with ``end_id``, so null or empty text yields one chunk of length 1. Only
    documents longer than ``capacity`` are split. The first chunk holds the remainder and the rest are full.
    """
    encoder = CachedBroadcast(documents.sparkSession, Encoder(tokenizer_path, end_id))

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            token_ids, offsets = encoder.value.encode(batch["text"])
            lengths = np.diff(offsets)
            chunk_counts = -(-lengths // capacity)
            row_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            end = lengths[row_idx] - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": pack(
                        token_ids.astype("<u4"),
                        np.append(offsets[row_idx] + start, len(token_ids)),
                    ),
                }
            )

    return texts(documents).mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks, which must be keyed by ``doc_id`` and ``piece`` and have a ``length``.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal length are ordered by a hash of
    their key, which also shuffles the corpus. Raises ``ValueError`` for a length outside 1 to ``capacity``.
    """
    chunks = checkpoint_reliably(chunks)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        chunks.groupBy(expr(f"if(length between 1 and {capacity}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )

    column_names = [field.split()[0] for field in _RUN_SCHEMA.split(",")]
    run_rows = np.array(list(_iter_placement_runs(histogram)), np.int64).reshape(
        -1, len(column_names)
    )
    runs = chunks.sparkSession.createDataFrame(
        pa.table(list(run_rows.T.copy()), column_names), _RUN_SCHEMA
    )
    join_condition = expr(
        "length = run_length and turn >= first_turn and turn < end_turn"
    )
    return (
        with_group_row_number(chunks, "length", ["doc_id", "piece"], "turn")
        .join(broadcast_if_small(runs), join_condition)
        .selectExpr(
            *chunks.columns,
            "first_sequence + (turn - first_turn) div per_sequence as sequence_id",
            "first_offset + (turn - first_turn) % per_sequence * length as offset",
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    grouped_chunks = assigned_chunks.groupBy("sequence_id").agg(
        expr("array_sort(collect_list(struct(offset, doc_id, ids))) as parts")
    )
    return grouped_chunks.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) as ids",
        "parts.doc_id as doc_ids",
        "parts.offset as offsets",
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack ``histogram[length]`` chunks of each length into bins of capacity ``len(histogram) - 1``.

    Yields each pattern (chunk counts by length) with the number of consecutive bins that use it.
    """
    remaining = histogram.copy()
    while remaining.any():
        pattern = _fill_bin(remaining.copy())
        repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= repeats * count
        yield pattern, repeats


def _fill_bin(remaining: np.ndarray) -> Counter:
    """Fill a bin greedily, longest chunks first, then swap the shortest for the best pair if that wastes less space."""
    pattern: Counter = Counter()
    free_space = len(remaining) - 1
    while (candidate_lengths := np.flatnonzero(remaining[: free_space + 1])).size:
        shortest = int(candidate_lengths[-1])
        pattern[shortest] = min(int(remaining[shortest]), free_space // shortest)
        remaining[shortest] -= pattern[shortest]
        free_space -= pattern[shortest] * shortest

    # Never swap out a bin's only chunk: it is the longest remaining, and no later bin could pack it better.
    if free_space and pattern.total() > 1:
        pair = _find_best_pair(remaining, free_space + shortest)
        if sum(pair) > shortest:
            return pattern - Counter([shortest]) + Counter(pair)
    return pattern


def _find_best_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths that best fill ``free_space``. Ties go to the most balanced pair, to conserve short chunks."""
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    is_feasible = (longer > shorter) | (remaining[shorter] > 1)
    pairs = zip(shorter[is_feasible].tolist(), longer[is_feasible].tolist())
    return max(pairs, key=lambda pair: (sum(pair), pair), default=())


def _iter_placement_runs(histogram: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield one ``_RUN_SCHEMA`` row per pattern and length, mapping a range of chunks to sequences and offsets."""
    assigned_counts: Counter = Counter()
    sequence_id = 0
    for pattern, repeats in best_two_fit(histogram):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + repeats * count, sequence_id, count, offset
            assigned_counts[length] += repeats * count
            offset += length * count
        sequence_id += repeats
