"""Line-level deduplication: remove lines shared by many documents from all but one of them.

A line's dedup key is the line trimmed of ASCII whitespace, with A-Z lowercased. Only 128-bit key hashes
are shuffled. They are range-partitioned by hash and document to avoid skew (a line found in a third of
the corpus is spread over many tasks), then sorted by hash, document and position. Each task streams
through its partition, and the first document for each key keeps its lines. The few rows at partition
boundaries, whose key may span adjacent partitions, are resolved in a second pass.

Null or empty text is treated as one empty line. A line repeated within a document counts once for it.
See :mod:`barmill.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    flatten,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from barmill.llm.arrays import parent_indices, concat_ranges, run_offsets, run_starts
from barmill.llm.corpus import select_id_and_text, deduplicate_by_id
from barmill.llm.tasks import Batches, split_batches
from barmill.operators.joins import broadcast_if_small
from barmill.sources.scratch import checkpoint_reliably

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

_WHITE_SPACE = " \t\n\v\f\r"
_HASH_BATCH_BYTES = 4 * 2**20
_LINE_SCHEMA = "high long, low long, doc_id long, position int"


def compute_keep_bitmaps(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_dropped`` and a ``keep`` bitmap for each document with lines to drop, omitting the rest.

    A key of at least ``min_length`` code points that appears in at least ``min_documents`` documents is kept
    only in the document with the highest id, which retains every occurrence. The bitmap has one bit per line
    and is run-length encoded: it starts at 1 and lists the zero-based line indices where the bit flips.
    """
    return _build_bitmaps(deduplicate_by_id(documents), min_length, min_documents)


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Return the lines the bitmap keeps, joined by newlines. A null bitmap leaves the text unchanged."""

    def select_kept_lines(lines: Column) -> Column:
        def slice_run(flip_idx: Column) -> Column:
            start = coalesce(get(bitmap, flip_idx - 1), lit(0))
            return F.slice(
                lines, start + 1, coalesce(get(bitmap, flip_idx), size(lines)) - start
            )

        return flatten(transform(sequence(lit(0), size(bitmap), lit(2)), slice_run))

    return when(bitmap.isNull(), text).otherwise(
        array_join(transform(array(split(text, "\n")), select_kept_lines)[0], "\n")
    )


def drop_duplicate_lines(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove the duplicate lines found by :func:`compute_keep_bitmaps`. A document with no lines left gets empty text."""
    documents = deduplicate_by_id(documents)
    bitmaps = broadcast_if_small(
        _build_bitmaps(documents, min_length, min_documents).select("doc_id", "keep")
    )
    deduped_text = apply_keep_bitmap(col("document.text"), col("bitmap.keep")).alias(
        "text"
    )
    columns = (
        deduped_text if name == "text" else col(f"document.`{name}`")
        for name in documents.columns
    )
    return (
        documents.alias("document")
        .join(bitmaps.alias("bitmap"), "doc_id", "left")
        .select(*columns)
    )


def _build_bitmaps(
    unique_documents: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    partition_cols = ["high", "low", desc("doc_id")]
    lines = checkpoint_reliably(
        _hash_lines(select_id_and_text(unique_documents), min_length)
    )
    sorted_lines = lines.repartitionByRange(*partition_cols).sortWithinPartitions(
        *partition_cols, "position"
    )
    candidates = checkpoint_reliably(
        sorted_lines.mapInArrow(
            lambda batches: _scan_duplicate_lines(batches, min_documents),
            f"{_LINE_SCHEMA}, open boolean",
        )
    )

    key_window = Window.partitionBy("high", "low")
    boundary_duplicates = (
        candidates.filter("open")
        .withColumn("turn", dense_rank().over(key_window.orderBy(desc("doc_id"))))
        .withColumn("holders", F.max("turn").over(key_window))
        .filter(f"turn > 1 and holders >= {min_documents}")
    )
    dropped_lines = (
        candidates.filter("not open")
        .select("doc_id", "position")
        .union(boundary_duplicates.select("doc_id", "position"))
    )

    # The bitmap flips at the start of each run of dropped lines and again just after its end.
    next_positions_sql = "transform(dropped, position -> position + 1)"
    return (
        dropped_lines.groupBy("doc_id")
        .agg(count("*").alias("n_dropped"), collect_list("position").alias("dropped"))
        .selectExpr(
            "doc_id",
            "n_dropped",
            f"sort_array(concat(array_except(dropped, {next_positions_sql}), array_except({next_positions_sql}, dropped))) as keep",
        )
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    def hash_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _HASH_BATCH_BYTES):
            lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
            keys = pc.ascii_trim(lines.flatten(), _WHITE_SPACE)
            eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    keys.take(eligible_idx).cast(pa.binary()).to_pylist(),
                )
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            offsets = lines.offsets.to_numpy()
            yield pa.record_batch(
                {
                    "high": high,
                    "low": low,
                    "doc_id": batch["doc_id"].take(
                        parent_indices(offsets)[eligible_idx]
                    ),
                    "position": concat_ranges(0, np.diff(offsets))[eligible_idx].astype(
                        np.int32
                    ),
                }
            )

    return documents.mapInArrow(hash_batches, _LINE_SCHEMA)


def _scan_duplicate_lines(batches: Batches, min_documents: int) -> Batches:
    """Yield a sorted partition's confirmed duplicates, plus rows flagged ``open`` that depend on adjacent partitions.

    Lines beyond a key's first ``min_documents`` documents are always dropped, so they are never buffered.
    """
    buffered = None
    at_first_key = True
    for batch in filter(len, batches):
        lines = pa.concat_batches([buffered, batch]) if buffered else batch
        high, low, doc_ids = (
            lines[name].to_numpy() for name in ("high", "low", "doc_id")
        )
        offsets = run_offsets(high, low)
        key_idx = parent_indices(offsets)
        running_doc_count = np.cumsum(run_starts(key_idx, doc_ids))
        doc_rank = running_doc_count - running_doc_count[offsets[:-1]][key_idx]
        is_frequent = doc_rank[offsets[1:] - 1][key_idx] + 1 >= min_documents

        is_leading = doc_rank < min_documents
        should_buffer = is_leading & (key_idx == key_idx[-1])
        is_unresolved = is_leading & (key_idx == 0) & at_first_key
        yield lines.append_column("open", pa.array(is_unresolved)).filter(
            ~should_buffer & (is_unresolved | is_frequent & (doc_rank > 0))
        )
        buffered = lines.filter(should_buffer)
        at_first_key &= key_idx[-1] == 0
    if buffered:
        yield buffered.append_column("open", pa.repeat(True, len(buffered)))
