"""Encode texts as sequences of word shapes, the only features used by the PII tagger.

A token is an alphanumeric run or a single ASCII punctuation mark. Its shape is the punctuation mark, its
cue word class, or a combination of its character classes, initial capitalisation and bucketed length.
Each shape maps to one of two symbols, depending on whether the token follows whitespace.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barmill.llm.arrays import HashIndex, unpack
from barmill.llm.words import (
    LETTER_OR_DIGIT,
    NOT_SPACE,
    Words,
    byte_class,
    in_class,
    split_words,
)

# Cue words, one string per class: words that introduce or are part of PII, and words that introduce non-PII numbers.
_CUES = (
    "mr mrs ms miss dr prof herr frau mme mlle sra",
    "name named dear regards sincerely signed",
    "phone tel telephone mobile fax call cell",
    "card visa amex mastercard",
    "ssn",
    "street avenue road lane drive boulevard ave blvd rd",
    "at",
    "dot",
    "com org net edu gov io",
    "version order invoice isbn ref page id token",
)
_CUE_WORDS = split_words(pa.array(_CUES), NOT_SPACE)
_CUE_TABLE = HashIndex.of(_CUE_WORDS.hashes())
_CUE_CLASS = np.repeat(np.arange(len(_CUES)), np.diff(_CUE_WORDS.offsets))

_SMALL, _CAPITAL, _DIGIT = 1, 2, 4
_CHAR_CLASS = (
    _SMALL * byte_class(rb"[a-z\x80-\xFF]")
    + _CAPITAL * byte_class(rb"[A-Z]")
    + _DIGIT * byte_class(rb"[0-9]")
).astype(np.uint8)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_PUNCTUATION_INDEX = np.array(
    [string.punctuation.find(chr(byte)) for byte in range(256)], np.int8
)

# Numeric tokens use their exact length, up to the maximum; other tokens are bucketed as 1, 2, 3-19 or 20+.
_MAX_TOKEN_LENGTH = 20
_LENGTH_BUCKET = np.array([0, 1, 2, *[3] * (_MAX_TOKEN_LENGTH - 3), _MAX_TOKEN_LENGTH])
_FIRST_CUE_SYMBOL = len(string.punctuation)
_FIRST_RUN_SYMBOL = _FIRST_CUE_SYMBOL + len(_CUES)
SYMBOL_COUNT = 1 + 2 * (_FIRST_RUN_SYMBOL + 16 * (_MAX_TOKEN_LENGTH + 1))


class Shapes(NamedTuple):
    """Each token's symbol (starting at 1), row index and byte span in its text; ``lines`` groups tokens by line."""

    symbols: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray


def extract_word_shapes(texts: pa.Array) -> Shapes:
    data, text_offsets = unpack(texts)
    data = np.insert(data, text_offsets, ord("\n"))
    text_offsets = text_offsets + np.arange(1, len(text_offsets) + 1)

    is_alnum = in_class(data, LETTER_OR_DIGIT)
    is_punct = in_class(data, _PUNCTUATION_INDEX >= 0)
    starts = np.flatnonzero(is_punct[1:] | is_alnum[1:] & ~is_alnum[:-1]) + 1
    ends = np.flatnonzero(is_punct[:-1] | is_alnum[:-1] & ~is_alnum[1:]) + 1

    char_classes = in_class(data, _CHAR_CLASS)
    class_masks = np.bitwise_or.reduceat(char_classes, starts).astype(np.int64)
    lengths = np.minimum(ends - starts, _MAX_TOKEN_LENGTH)
    lengths = np.where(class_masks == _DIGIT, lengths, _LENGTH_BUCKET.take(lengths))
    shapes = (
        _FIRST_RUN_SYMBOL
        + (2 * class_masks + (char_classes.take(starts) == _CAPITAL))
        * (_MAX_TOKEN_LENGTH + 1)
        + lengths
    )

    cue_idx = _CUE_TABLE.find(
        Words(in_class(data, _LOWER_CASE), starts, ends, text_offsets).hashes()
    )
    shapes = np.where(
        cue_idx >= 0, _FIRST_CUE_SYMBOL + _CUE_CLASS.take(cue_idx), shapes
    )
    shapes = np.where(
        is_punct.take(starts), _PUNCTUATION_INDEX.take(data.take(starts)), shapes
    )
    symbols = (1 + 2 * shapes + (starts == np.roll(ends, 1))).astype(np.int16)

    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    line_offsets = np.unique(np.searchsorted(starts, np.flatnonzero(data == ord("\n"))))
    return Shapes(
        symbols,
        rows,
        starts - text_offsets[rows],
        ends - text_offsets[rows],
        line_offsets,
    )
