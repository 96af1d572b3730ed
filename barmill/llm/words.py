"""Vectorised tokenisation and 64-bit word hashing over a batch's UTF-8 bytes, without per-word Python objects."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barmill.llm.arrays import (
    mix64,
    offsets_of,
    pack,
    concat_ranges,
    segment_sums,
    unpack,
)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the bytes that match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


def in_class(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return ``lookup_table[data]`` for a table of 256 one-byte values, faster than NumPy indexing."""
    return np.frombuffer(
        data.tobytes().translate(lookup_table.tobytes()), lookup_table.dtype
    )


# Byte classes that define a word. Both include all non-ASCII bytes, so multi-byte characters are never split.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """A batch of tokenised texts: each word is ``data[start:end]``, and ``offsets`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_MASKS.take(lengths, mode="clip")
        )
        hashes += lengths.view(np.uint64)

        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        byte_offsets = concat_ranges(1, extra_chunk_counts) << 3
        chunks = uint64_view[self.starts[word_idx] + byte_offsets] & _PREFIX_MASKS.take(
            lengths[word_idx] - byte_offsets, mode="clip"
        )
        hashes[long_word_idx] += segment_sums(
            mix64(mix64(chunks) + byte_offsets.view(np.uint64)),
            offsets_of(extra_chunk_counts),
            np.uint64,
        )
        return mix64(hashes)

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        lengths = self.ends[indices] - self.starts[indices]
        return pack(
            self.data[concat_ranges(self.starts[indices], lengths)], offsets_of(lengths)
        ).cast(pa.string())


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split each text into maximal runs of ``word_bytes``."""
    data, text_offsets = unpack(texts)
    # Insert a space before every text and after the last, so that words never span text boundaries.
    data = np.insert(data, text_offsets, ord(" "))
    is_word_byte = in_class(data, word_bytes)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
    )
