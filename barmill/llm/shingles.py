"""Word n-gram (shingle) sets for near-duplicate detection."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmill.llm.arrays import (
    mix64,
    offsets_of,
    concat_ranges,
    run_starts,
    segment_sums,
)
from barmill.llm.words import NOT_SPACE, split_words

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Similarity(NamedTuple):
    """Two texts are linked if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(3, 4)

    @property
    def radius(self) -> Fraction:
        """The maximum Jaccard distance between linked texts."""
        return 1 - self.threshold


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in a flat array, with per-text offsets.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``width`` words
    produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    word_counts = np.diff(words.offsets)
    pad_lengths = np.maximum(width - word_counts, 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], pad_lengths), 0
    )

    rolling_hashes = padded_hashes[: len(padded_hashes) - width + 1].copy()
    for shift in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(
        rolling_hashes.take(
            concat_ranges(offsets_of(word_counts + pad_lengths)[:-1], shingle_counts)
        )
    )

    offsets = offsets_of(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_mask = run_starts(shingles)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return shingles[distinct_mask], offsets_of(segment_sums(distinct_mask, offsets))
