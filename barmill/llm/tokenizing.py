"""Tokenize text with a ``tokenizers`` file, caching token ids so that each distinct word is encoded only once."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barmill.llm.arrays import HashIndex, offsets_of, concat_ranges, unpack
from barmill.llm.words import Words, byte_class, in_class

MAX_CACHED_WORDS = 2**21
_IDS_PER_CACHED_WORD = 6
_WORDS_PER_CALL = 64

_SEPARATOR = byte_class(rb"[ \n]")
# Bytes that cannot start whitespace. The four non-ASCII exclusions are the UTF-8 lead bytes of Unicode spaces.
_VISIBLE = byte_class(rb"[^\x00-\x20\xC2\xE1\xE2\xE3]")
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[,.]")
# The representation of a space in a byte-level vocabulary.
_SPACE = "Ġ"
_PROBE_TEXT = "It's one,  two.\nThree...\n\n4 5 six.) \n x\t y,z. été, ́a  b 's O.K.\r\nend of it. "


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` with ``end_id`` appended.

    BPE tokenizers never merge across the start of a word, or between a letter and a comma or period. Texts
    are split at these boundaries and the token ids of up to ``cached_words`` pieces are cached.
    If splitting changes the encoding of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(
        self, path: str, end_id: int, cached_words: int = MAX_CACHED_WORDS
    ) -> None:
        self._definition = Path(path).read_text("utf-8")
        self._end_id = end_id
        self._cached_words = cached_words
        self._tokenizer: Tokenizer | None = None
        self._cache: _TokenCache | None = None

        tokenizer = self._library()
        vocabulary = tokenizer.get_vocab()
        self.id_count = max(max(vocabulary.values()), end_id) + 1
        self.dtype = np.min_scalar_type(self.id_count - 1)

        # Each word has one boundary token: its last if the model has an end-of-word suffix, otherwise its first.
        self._word_end = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._marked = np.zeros(self.id_count, bool)
        for token, token_id in vocabulary.items():
            self._marked[token_id] = (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_SPACE)
            )

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = _VISIBLE.copy()
        self._opens_word[[token.encode()[0] for token in added_tokens]] = False

        probe = "\n\n".join([_PROBE_TEXT, *(f"{token} a" for token in added_tokens)])
        self.cuts_words = True
        piecewise_ids = self.encode(pa.array([probe]))[0][:-1].tolist()
        self.cuts_words = (
            piecewise_ids == tokenizer.encode(probe, add_special_tokens=False).ids
        )
        self._tokenizer = self._cache = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a flat array, with per-text offsets."""
        pieces = self._pieces(texts)
        entries = self._entries(pieces)
        starts = self._cache.offsets.take(entries)
        lengths = self._cache.offsets.take(entries + 1) - starts
        offsets = offsets_of(lengths)[pieces.offsets]
        ids = np.insert(
            self._cache.ids.take(concat_ranges(starts, lengths)),
            offsets[1:],
            self._end_id,
        )
        return ids, offsets + np.arange(len(offsets))

    def _pieces(self, texts: pa.Array) -> Words:
        data, text_offsets = unpack(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            is_boundary[:-2] = (
                in_class(data, _SEPARATOR)[:-1] & in_class(data, self._opens_word)[1:]
            )
            # A text's trailing separator does not belong to the first word of the next text.
            is_boundary[text_offsets - 1] = False
            is_boundary[1:-1] |= (
                in_class(data, _LETTER)[:-1] & in_class(data, _PUNCTUATION)[1:]
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words(
            data,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, text_offsets),
        )

    def _entries(self, pieces: Words) -> np.ndarray:
        """Return each piece's cache index, encoding any misses. Reset the cache first if the pieces may not fit."""
        keys = pieces.hashes()
        if self._cache is None or not self._cache.has_room(len(keys)):
            self._cache = _TokenCache(max(self._cached_words, len(keys)), self.dtype)
        entries = self._cache.keys.find(keys)
        misses = np.flatnonzero(entries < 0)
        new_keys, first_indices = np.unique(keys[misses], return_index=True)
        new_pieces = pieces.spellings(misses[first_indices])
        is_word = pc.match_substring_regex(new_pieces, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        self._cache.add(
            new_keys[is_word],
            *self._encode_words(new_pieces.filter(is_word).to_pylist()),
        )
        self._cache.add(
            new_keys[~is_word],
            *self._encode_each(new_pieces.filter(~is_word).to_pylist()),
        )
        entries[misses] = self._cache.keys.find(keys[misses])
        return entries

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in concatenated chunks, which is twice as fast, then split at boundary tokens."""
        chunks = [
            "".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids, _ = self._encode_each(chunks)
        boundaries = np.flatnonzero(self._marked[ids])
        if not self.cuts_words or len(boundaries) != len(words):
            return self._encode_each(words)
        return ids, (
            np.append(0, boundaries + 1)
            if self._word_end
            else np.append(boundaries, len(ids))
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in self._library().encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int64), offsets_of(
            np.fromiter(map(len, encoded), np.int64)
        )

    def _library(self) -> Tokenizer:
        if self._tokenizer is None:
            # Each task has one core, so stop the library from starting a thread for every core on the machine.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            # Disable the built-in word cache: it would never be hit, and a worker retains one per tokenizer it loads.
            if hasattr(self._tokenizer.model, "_resize_cache"):
                self._tokenizer.model._resize_cache(0)
        return self._tokenizer


class _TokenCache:
    """Token id cache keyed by piece hash. Entry ``n`` in ``keys`` maps to ``ids[offsets[n]:offsets[n + 1]]``."""

    def __init__(self, capacity: int, dtype: np.dtype) -> None:
        self._capacity = capacity
        self.keys = HashIndex(capacity)
        self.offsets = np.zeros(capacity + 1, np.int64)
        self.ids = np.empty(capacity * _IDS_PER_CACHED_WORD, dtype)

    def has_room(self, num_pieces: int) -> bool:
        size = self.keys.size
        return (
            size + num_pieces <= self._capacity
            and self.offsets[size] < self._capacity * _IDS_PER_CACHED_WORD
        )

    def add(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        next_entry = self.keys.size
        write_offset = self.offsets[next_entry]
        if write_offset + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, write_offset + len(ids))
        self.ids[write_offset : write_offset + len(ids)] = ids
        self.offsets[next_entry : next_entry + len(offsets)] = write_offset + offsets
        self.keys.add(keys)
