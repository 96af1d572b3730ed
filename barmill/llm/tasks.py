"""Helpers for bounding task memory: size-limited batches and broadcast models cached per worker."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Iterable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from barmill.llm.arrays import offsets_of, chunk_bounds

Batches = Iterable[pa.RecordBatch]
Value = TypeVar("Value")

# Small enough that the arrays derived from a batch fit in the CPU cache.
BATCH_BYTES = 2**19

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 7 * 2**19


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    The default is 64 MB, and every task holds several copies of a batch, off-heap and in its Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _ARROW_BATCH_BYTES)


def split_batches(
    batches: Batches, max_bytes: int = BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in ``column``. An oversized row gets its own batch."""
    for batch in batches:
        for start, end in chunk_bounds(
            offsets_of(pc.binary_length(batch[column]).to_numpy()), max_bytes
        ):
            yield batch.slice(start, end - start)


class CachedBroadcast(Generic[Value]):
    """A broadcast value that each Python worker deserializes once and reuses across tasks.

    Its class is serialized with it, so executors do not need this package installed.
    """

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            _release_memory()
            cache["value"] = pickle.loads(cache["packed"])
            del cache["packed"]
        return cache["value"]


def _release_memory() -> None:
    """Return memory freed by earlier operators to the OS. Otherwise each allocator stays at its peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
