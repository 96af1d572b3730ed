"""Vectorized array helpers for code that runs on executors.

Ragged arrays use the Arrow list layout: one flat array of values and the ``offsets`` at which each list starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = offsets_of(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each list, returning 0 for empty lists."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of keys below 2**32. Several times faster than numpy's stable argsort."""
    packed = keys.astype(np.uint64) << np.uint64(32)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed.astype(np.uint32)


def chunk_bounds(offsets: np.ndarray, max_elements: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` ranges of lists totalling at most ``max_elements``. A longer list gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into flat values of ``dtype`` and row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list's bytes into one row of a binary column. The inverse of :func:`unpack`."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


class HashIndex:
    """Linear-probing hash table that maps up to ``capacity`` 64-bit hashes to 0-based ids in insertion order."""

    def __init__(self, capacity: int) -> None:
        bits = (3 * capacity + 1).bit_length()
        self.size = 0
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._slots = np.full(1 << bits, -1, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray) -> HashIndex:
        table = cls(len(keys))
        table.add(keys)
        return table

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct and not already in the index."""
        ids = np.arange(self.size, self.size + len(keys))
        self._keys[ids] = keys
        self.size += len(keys)
        slots = (keys >> self._shift).view(np.int64)
        while len(ids):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = ids[is_free]
            pending = self._slots[slots] != ids
            ids = ids[pending]
            slots = (slots[pending] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is not found."""
        slots = (keys >> self._shift).view(np.int64)
        ids = self._slots.take(slots).astype(np.int64)
        pending = np.flatnonzero((self._keys.take(ids) != keys) & (ids >= 0))
        while len(pending):
            slots[pending] += 1
            ids[pending] = probed_ids = self._slots.take(slots[pending], mode="wrap")
            pending = pending[
                (self._keys[probed_ids] != keys[pending]) & (probed_ids >= 0)
            ]
        return ids
