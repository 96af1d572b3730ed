"""Read and write the landing zone as a DataFrame with one row per file.

Each file holds a few years of daily bars for one ticker, so it is small and is loaded atomically.
Data volume grows with the number of files, so listing, reading and writing all run on the executors.

External tools drop files into the landing root or, for large numbers of files, into subdirectories of ``inbox``,
each of which is listed by one task. The extract job publishes its files under ``runs/<date>`` along with a
manifest. An attempt is never read before it is published or after a rerun has superseded it.
"""

from __future__ import annotations

import re
import time
import uuid
import zlib
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, substring_index
from pyspark.sql.types import StructType

from barmill.functions.csv_cells import RECORD
from barmill.sources.scratch import checkpoint_reliably
from barmill.sources.storage import HadoopFolder, resolve_arrow_path
from barmill.sources.versions import VersionedFolder

# The path is relative to the landing root and distinguishes files with the same name.
FILE_LISTING_SCHEMA = (
    "file_name string, path string, size bigint, arrived_at timestamp_ntz"
)
# A file's content is a single value, copied several times in task memory. Larger files are read in chunks.
MAX_FILE_BYTES = 256 * 2**20

_TARGET_TASK_BYTES = 128 * 2**20
_TARGET_BATCH_BYTES = 8 * 2**20
# Python 3.10 has no possessive quantifiers. Greedy ones are equivalent here, as a match cannot fail once started.
_CSV_RECORD_PATTERN = re.compile(re.sub(r"(?<=[+*?])\+", "", RECORD).encode())


class LandingZone(HadoopFolder):
    """A landing directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._spark = spark
        self._cores = spark.sparkContext.defaultParallelism

    def publish(
        self,
        run_id: str,
        files_df: DataFrame,
        enrich_manifest: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write ``file_name`` and ``csv_text`` rows as a run's files, superseding its previous attempt.

        Returns the stored manifest: the file listing, the other columns of ``files_df`` and any columns added by
        ``enrich_manifest``. ``arrived_at`` defaults to the write time unless ``files_df`` provides it.
        """
        run_folder = VersionedFolder(self._spark, self.path(f"runs/{run_id}"))
        base_commit = run_folder.head()
        attempt = run_folder.new_name(base_commit)
        written_df = self._writing(files_df, f"runs/{run_id}/{attempt}/files")
        manifest_df = enrich_manifest(written_df) if enrich_manifest else written_df
        manifest_df.write.parquet(run_folder.path(f"{attempt}/manifest"))
        run_folder.publish(base_commit, folders=[attempt])
        return self._spark.read.schema(manifest_df.schema).parquet(
            run_folder.path(f"{attempt}/manifest")
        )

    def drop(self, files_df: DataFrame) -> int:
        """Write ``file_name`` and ``csv_text`` rows to the inbox like an external tool, and return the file count."""
        return self._writing(files_df.select("file_name", "csv_text"), "inbox").count()

    def published(self) -> list[str]:
        """Return the directory of each run's current attempt."""
        runs = (f"runs/{name}" for name in self.matching("runs/*"))
        return [
            f"{run}/{name}"
            for run in runs
            for name in VersionedFolder(self._spark, self.path(run)).head().folders
        ]

    def listing(self, attempts: Sequence[str] | None = None) -> DataFrame:
        """Snapshot the listing of externally delivered files and of ``attempts`` (default: all :meth:`published`)."""
        files_df = self._dropped_files()
        manifest_paths = [
            self.path(f"{name}/manifest")
            for name in (self.published() if attempts is None else attempts)
        ]
        if manifest_paths:
            files_df = files_df.union(
                self._spark.read.schema(FILE_LISTING_SCHEMA)
                .parquet(*manifest_paths)
                .filter("path is not null")
            )
        return checkpoint_reliably(files_df)

    def not_withdrawn(self, listing_df: DataFrame) -> DataFrame:
        """Filter out files whose attempt has been superseded since the listing was taken."""
        attempt_dir = substring_index("path", "/", 3)
        return listing_df.filter(
            ~col("path").startswith("runs/") | attempt_dir.isin(self.published())
        )

    def texts(
        self, listing_df: DataFrame, max_file_bytes: int = MAX_FILE_BYTES
    ) -> DataFrame:
        """Read the listed files into ``csv_text``, which is null if a file is missing or access is denied.

        A file larger than ``max_file_bytes`` is split into chunks, one per row. Each chunk holds the header and
        the data rows starting at offset ``rows_before``. That column is null for files that are read whole.
        """
        uri = self.uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_arrow_path(uri)
            for batch in batches:
                chunks = (
                    (row_index, *chunk)
                    for row_index, path in enumerate(batch["path"].to_pylist())
                    for chunk in _read_file_chunks(fs, f"{root}/{path}", max_file_bytes)
                )
                for chunk_batch in _batch_by_size(
                    chunks, _TARGET_BATCH_BYTES, lambda chunk: len(chunk[-1] or b"")
                ):
                    row_indices, row_offsets, contents = zip(*chunk_batch)
                    listing_batch = batch.take(list(row_indices)).append_column(
                        "rows_before", pa.array(row_offsets, pa.int64())
                    )
                    yield listing_batch.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

        total_bytes = listing_df.agg(F.sum("size")).first()[0] or 0
        files_df = listing_df.drop("size").repartition(
            max(total_bytes // _TARGET_TASK_BYTES, self._cores), "path"
        )
        schema = (
            StructType([*files_df.schema])
            .add("rows_before", "long")
            .add("content", "binary")
        )
        content_df = files_df.mapInArrow(read_files, schema)
        return content_df.selectExpr(
            *files_df.columns,
            "rows_before",
            "make_valid_utf8(string(content)) as csv_text",
        )

    def _dropped_files(self) -> DataFrame:
        uri = self.uri
        folders = ["", *(f"inbox/{name}/" for name in self.matching("inbox/*"))]

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_arrow_path(uri)
            for folder in (
                folders[index] for batch in batches for index in batch["id"].to_pylist()
            ):
                entries = fs.get_file_info(
                    arrow_fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
                )
                landing_files = [
                    entry
                    for entry in entries
                    if entry.is_file and _is_landing_file(entry.base_name)
                ]
                columns = {
                    "file_name": pa.array(
                        [unquote(entry.base_name) for entry in landing_files],
                        pa.string(),
                    ),
                    "path": pa.array(
                        [folder + entry.base_name for entry in landing_files],
                        pa.string(),
                    ),
                    "size": pa.array(
                        [entry.size for entry in landing_files], pa.int64()
                    ),
                    "arrived_at": pa.array(
                        [entry.mtime_ns // 1000 for entry in landing_files],
                        pa.timestamp("us"),
                    ),
                }
                yield pa.record_batch(columns)

        return self._spark.range(
            0, len(folders), 1, min(len(folders), self._cores)
        ).mapInArrow(list_folders, FILE_LISTING_SCHEMA)

    def _writing(self, files_df: DataFrame, folder: str) -> DataFrame:
        """Return a lazy listing that writes the files when evaluated, hashed by name into one subdirectory per core.

        Spark's writers cannot set file names, and a directory per ticker is ten times slower
        to write and list, so tasks write through Arrow file systems. Each file is written to a
        temporary path and renamed, which makes task retries and speculative execution safe.
        """
        uri, num_subdirs = self.uri, self._cores

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (fs, root), created_dirs = resolve_arrow_path(uri), set()
            for batch in batches:
                paths, timestamps = [], []
                for name, text in zip(
                    batch["file_name"].to_pylist(), batch["csv_text"]
                ):
                    parent = f"{folder}/{zlib.crc32(name.encode()) % num_subdirs}"
                    if parent not in created_dirs:
                        fs.create_dir(f"{root}/{parent}")
                        created_dirs.add(parent)
                    temp_path = f"{root}/{parent}/.{uuid.uuid4().hex}.draft"
                    with fs.open_output_stream(temp_path) as out:
                        out.write(text.as_buffer())
                    paths.append(f"{parent}/{_encode_file_name(name)}")
                    fs.move(temp_path, f"{root}/{paths[-1]}")
                    timestamps.append(time.time_ns() // 1000)
                listing_batch = batch.drop_columns("csv_text").append_column(
                    "path", pa.array(paths, pa.string())
                )
                yield listing_batch.append_column(
                    "written_at", pa.array(timestamps, pa.timestamp("us"))
                )

        sized_df = files_df.withColumn("size", octet_length("csv_text").cast("bigint"))
        schema = (
            StructType([*sized_df.drop("csv_text").schema])
            .add("path", "string")
            .add("written_at", "timestamp_ntz")
        )
        arrived_at = col(
            "arrived_at" if "arrived_at" in files_df.columns else "written_at"
        )
        return (
            sized_df.mapInArrow(write_files, schema)
            .withColumn("arrived_at", arrived_at)
            .drop("written_at")
        )


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return ``file_name``, ``path`` and :meth:`LandingZone.texts` for all externally delivered and published files."""
    landing = LandingZone(spark, landing_dir)
    return landing.texts(landing.listing().drop("arrived_at"))


def _encode_file_name(name: str) -> str:
    """Percent-encode characters that file systems reject, and a leading ``.`` or ``_`` that would hide the file."""
    return re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=" &^(),")
    )


def _is_landing_file(encoded_name: str) -> bool:
    return not encoded_name.startswith(".") and fnmatchcase(
        unquote(encoded_name), "*_raw_*.csv"
    )


def _read_file_chunks(
    fs: arrow_fs.FileSystem, path: str, max_bytes: int
) -> Iterator[tuple[int | None, bytes | None]]:
    """Yield ``(row_offset, content)`` for each chunk of a file. The offset is ``None`` if the file is read whole."""
    try:
        with fs.open_input_file(path) as source:
            if source.size() <= max_bytes:
                yield None, source.read()
                return
            chunk_bytes = min(max(max_bytes, 1), _TARGET_BATCH_BYTES)
            records = _read_records(source, chunk_bytes)
            header, row_offset = next(records, b""), 0
            batches = _batch_by_size(records, chunk_bytes, len)
            for batch in chain([next(batches, [])], batches):
                # The leading blank line keeps the start of the header from being mistaken for the file's BOM.
                yield row_offset, b"\n".join([b"", header, *batch])
                row_offset += len(batch)
    except (FileNotFoundError, PermissionError):
        # Report the failure as a chunk so that any chunks already read are rejected too.
        yield 0, None


def _read_records(source: pa.NativeFile, block_bytes: int) -> Iterator[bytes]:
    """Yield non-empty CSV records. Reads sequentially, as that is the only way to detect quoted line breaks."""
    start = 0
    while source.read(len(BOM_UTF8)) == BOM_UTF8:
        start += len(BOM_UTF8)
    source.seek(start)

    partial_record = b""
    while block := source.read(max(block_bytes, len(partial_record))):
        buffer = partial_record + block
        partial_record = b""
        for match in _CSV_RECORD_PATTERN.finditer(buffer):
            if match.end() < len(buffer):
                yield match[0]
            else:
                partial_record = match[0]
    if partial_record:
        yield partial_record


def _batch_by_size(
    items: Iterator, target_bytes: int, get_size: Callable[..., int]
) -> Iterator[list]:
    """Group consecutive items into batches, flushing each as soon as it reaches ``target_bytes``."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += get_size(item)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
