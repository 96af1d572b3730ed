"""Read and write a corpus as binary files of token ids, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus-wide frequency rank, so that most encode to zero or one data byte in
:mod:`barmill.llm.stream_vbyte`. Each file can be decoded independently and has this little-endian layout:

=============  =========================================================================
header         ``TOKSVB01``; global token offset; document count; rank count (int64)
ranking        the token id for each rank (uint32)
index          per document: ``doc_id``, token count, data size in bytes (int64)
control, data  the control bytes of all documents, followed by their data bytes
=============  =========================================================================

The Parquet table ``manifest`` lists the files. Every task attempt uses unique file names and Spark
commits the manifest last, so orphaned files from a lost executor are never read.

A null or empty text is encoded as just the end id. Frequency ties are broken by token id.
See :mod:`barmill.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.llm import stream_vbyte
from barmill.llm.arrays import offsets_of, pack, chunk_bounds, unpack
from barmill.llm.corpus import texts
from barmill.llm.tasks import Batches, CachedBroadcast, split_batches
from barmill.llm.tokenizing import Encoder
from barmill.operators.numbering import (
    MAX_RANGES,
    RANGE_NO,
    compute_key_ranges,
    with_range_no,
)
from barmill.sources.scratch import temporary_dir
from barmill.sources.storage import HadoopFolder, resolve_arrow_path

TOKENS_PER_FILE = 2**24

_MAGIC = b"TOKSVB01"
_HEADER_FORMAT = "<8sqqq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_documents long, start long, n_tokens long"
_DECODE_BATCH_SIZE = 2**18


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text once, append ``end_id``, and write the token files and their manifest.

    A null or empty text is encoded as just the end id. Documents are never split, so one that exceeds
    ``tokens_per_file`` gets its own file. Raises ``FileExistsError`` if ``output_dir`` already has a manifest.
    """
    spark = documents.sparkSession
    target = HadoopFolder(spark, output_dir)
    if target.exists("manifest"):
        raise FileExistsError(target.path("manifest"))
    target.make()
    encoder = Encoder(tokenizer_path, end_id)

    with temporary_dir(spark, "tokens") as tmp_dir:
        _tokenize_documents(
            texts(documents), CachedBroadcast(spark, encoder)
        ).write.parquet(f"{tmp_dir}/ids", compression="zstd")
        tokenized = spark.read.parquet(f"{tmp_dir}/ids")
        frequencies = _count_token_frequencies(
            tokenized, encoder.dtype, encoder.id_count
        )
        ranking = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ].astype("<u4")

        # Ranges are balanced by document count, so leave headroom for ranges with longer documents.
        num_ranges = max(
            int(1.25 * frequencies.sum() / tokens_per_file),
            spark.sparkContext.defaultParallelism,
        )
        lower_bounds = [
            lower
            for lower, _ in compute_key_ranges(
                tokenized, "doc_id", min(num_ranges, MAX_RANGES)
            )
        ]
        bucketed = with_range_no(tokenized, "doc_id", lower_bounds)
        range_totals = sorted(bucketed.groupBy(RANGE_NO).sum("n_tokens").collect())
        range_offsets = list(
            accumulate((total for _, total in range_totals), initial=0)
        )

        encoded = _compress_tokens(bucketed, encoder.dtype, ranking).repartitionById(
            max(len(lower_bounds), 1), RANGE_NO
        )
        manifest = _writing(
            encoded.sortWithinPartitions("doc_id"),
            target.uri,
            ranking,
            range_offsets,
            tokens_per_file,
        )
        manifest.write.parquet(target.path("manifest"))


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file's name, id range, document count, ``start`` (global token offset) and ``n_tokens``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        HadoopFolder(spark, input_dir).path("manifest")
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    uri = HadoopFolder(spark, input_dir).uri

    def read_partition(batches: Batches) -> Batches:
        filesystem, path = resolve_arrow_path(uri)
        for batch in batches:
            for file_name in batch["file"].to_pylist():
                with filesystem.open_input_file(f"{path}/{file_name}") as source:
                    yield from decode_file(source.read())

    files = read_manifest(spark, input_dir).select("file")
    num_partitions = min(max(files.count(), 1), MAX_RANGES)
    return files.repartition(num_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_file(content: bytes) -> Iterator[pa.RecordBatch]:
    """Decode one file into the rows of :func:`read_token_files`. Training data loaders can call this without Spark."""
    magic, global_offset, n_documents, n_ranks = struct.unpack_from(
        _HEADER_FORMAT, content
    )
    if magic != _MAGIC:
        raise ValueError("not a token file")
    ranking = np.frombuffer(content, "<u4", n_ranks, _HEADER_BYTES)
    index = np.frombuffer(
        content, "<i8", 3 * n_documents, _HEADER_BYTES + ranking.nbytes
    )
    doc_ids, lengths, data_sizes = index.reshape(-1, 3).T.copy()
    offsets, control_offsets, data_offsets = map(
        offsets_of, (lengths, stream_vbyte.count_control_bytes(lengths), data_sizes)
    )
    streams = np.frombuffer(
        content, np.uint8, offset=_HEADER_BYTES + ranking.nbytes + index.nbytes
    )
    if len(streams) != control_offsets[-1] + data_offsets[-1]:
        raise ValueError("the token file is not as long as its index says")
    control, data = np.split(streams, [control_offsets[-1]])

    for start, end in chunk_bounds(offsets, _DECODE_BATCH_SIZE):
        ranks = stream_vbyte.decode(
            control[control_offsets[start] : control_offsets[end]],
            data[data_offsets[start] : data_offsets[end]],
            lengths[start:end],
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": global_offset + offsets[start:end],
                "n_tokens": lengths[start:end],
                "ids": pack(
                    ranking.take(ranks), offsets[start : end + 1] - offsets[start]
                ),
            }
        )


def _tokenize_documents(
    documents: DataFrame, encoder: CachedBroadcast[Encoder]
) -> DataFrame:
    def tokenize_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            ids, offsets = encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": pack(ids, offsets),
                }
            )

    return documents.mapInArrow(
        tokenize_partition, "doc_id long, n_tokens long, ids binary"
    )


def _count_token_frequencies(
    tokenized: DataFrame, dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, column="ids"):
            counts += np.bincount(unpack(batch["ids"], dtype)[0], minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "times": counts[seen_ids]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "id long, times long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["times"].to_numpy()
    return frequencies


def _compress_tokens(
    tokenized: DataFrame, dtype: np.dtype, ranking: np.ndarray
) -> DataFrame:
    rank_by_id = np.zeros(int(ranking.max(initial=0)) + 1, np.uint32)
    rank_by_id[ranking] = np.arange(len(ranking))

    def compress_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, column="ids"):
            ids, offsets = unpack(batch["ids"], dtype)
            control, data = stream_vbyte.encode(rank_by_id.take(ids), offsets)
            yield batch.drop_columns("ids").append_column(
                "control", control
            ).append_column("data", data)

    return tokenized.mapInArrow(
        compress_partition,
        f"doc_id long, n_tokens long, {RANGE_NO} int, control binary, data binary",
    )


def _writing(
    encoded: DataFrame,
    uri: str,
    ranking: np.ndarray,
    range_offsets: list[int],
    tokens_per_file: int,
) -> DataFrame:
    """Return a lazy manifest that writes the token files when evaluated.

    Each partition must contain exactly one complete range, sorted by ``doc_id``.
    """

    def write_partition(batches: Batches) -> Batches:
        filesystem, path = resolve_arrow_path(uri)
        tokens_written = 0
        for table in _iter_file_tables(batches, tokens_per_file):
            global_offset = range_offsets[table[RANGE_NO][0].as_py()] + tokens_written
            doc_ids = table["doc_id"].to_numpy()
            lengths = table["n_tokens"].to_numpy()
            data, data_offsets = unpack(table["data"])
            file_name = f"tokens-{global_offset:020d}-{uuid.uuid4().hex}.svb"
            with filesystem.open_output_stream(f"{path}/{file_name}") as out:
                out.write(
                    struct.pack(
                        _HEADER_FORMAT, _MAGIC, global_offset, len(table), len(ranking)
                    )
                )
                out.write(ranking)
                out.write(
                    np.column_stack((doc_ids, lengths, np.diff(data_offsets)))
                    .astype("<i8")
                    .tobytes()
                )
                out.write(unpack(table["control"])[0])
                out.write(data)
            tokens_written += int(lengths.sum())
            entry = (
                file_name,
                doc_ids[0],
                doc_ids[-1],
                len(table),
                global_offset,
                lengths.sum(),
            )
            yield pa.record_batch(
                {
                    field.split()[0]: [value]
                    for field, value in zip(_MANIFEST_SCHEMA.split(","), entry)
                }
            )

    return encoded.mapInArrow(write_partition, _MANIFEST_SCHEMA)


def _iter_file_tables(batches: Batches, tokens_per_file: int) -> Iterator[pa.Table]:
    """Regroup batches into one table per output file, preserving row order."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        for start, end in chunk_bounds(
            offsets_of(table["n_tokens"].to_numpy()), tokens_per_file
        ):
            pending = table.slice(start, end - start)
            if end < len(table):
                yield pending
    if pending:
        yield pending
