"""Score the likelihood of each text under a recurrent language model trained on the corpus.

Texts are tokenised on ASCII whitespace, with A-Z lower-cased and one end token per document. The most
frequent words get dedicated symbols in :mod:`barmill.llm.gru`. All other words share one symbol per spelling
class, and split its probability in proportion to their exact corpus counts, with add-one smoothing:

    P(word | history) = P(class | state) * P(symbol | class, state) * P(word | symbol)

Every word, seen or unseen, thus has a non-zero probability, and the network size is independent of the corpus.

A null or empty text is just the end token, and long texts are not truncated. Frequency ties are broken by hash.
See :mod:`barmill.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    log10,
    shiftrightunsigned,
    xxhash64,
)

from barmill.llm import gru
from barmill.llm.arrays import HashIndex, offsets_of, run_offsets, segment_sums
from barmill.llm.corpus import texts
from barmill.llm.tasks import Batches, CachedBroadcast, split_batches
from barmill.llm.words import LETTER_OR_DIGIT, NOT_SPACE, split_words
from barmill.sources.scratch import checkpoint_reliably

MAX_BROADCAST_WORDS = 1_000_000
# A single task trains on about this many tokens first, so the per-partition replicas share a warm start.
WARM_UP_TOKENS = 2_000_000

_SPELLING_BITS = 6
_SPELLINGS = 1 << _SPELLING_BITS
_DEDICATED_SYMBOLS = gru.SYMBOLS - _SPELLINGS - 1
_MODEL_BATCH_BYTES = 32 * 2**20


class Lexicon(NamedTuple):
    """Lookup tables for the most frequent ``words``, giving each one's symbol, log10(count + 1) and P(word | symbol).

    The per-word arrays have a final entry for out-of-vocabulary words. ``log_totals`` is indexed by spelling class.
    """

    words: HashIndex
    symbols: np.ndarray
    log_counts: np.ndarray
    log_totals: np.ndarray

    def symbols_of(
        self, keys: np.ndarray, entries: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Encode documents as one concatenated symbol array, with the end symbol after each document."""
        dedicated = self.symbols.take(entries)
        return np.insert(
            np.where(dedicated > 0, dedicated, 1 + _spelling_class(keys)).astype(
                np.int16
            ),
            offsets[1:],
            gru.END_SYMBOL,
        )


class LanguageModel(NamedTuple):
    """A trained model. ``rare_words`` stays distributed and has ``word`` and ``times`` for words not in ``lexicon``."""

    network: gru.Network
    lexicon: CachedBroadcast[Lexicon]
    rare_words: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    documents: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    warm_up_tokens: int = WARM_UP_TOKENS,
) -> LanguageModel:
    """Count all words in the corpus, then train the network for one epoch.

    After the warm-up, each partition trains its own replica by truncated backpropagation, and the replicas are
    averaged, weighted by token count. The weights thus depend slightly on the partitioning; the counts do not.
    """
    documents = texts(documents)
    n_documents = documents.count()
    partial_counts = documents.select("text").mapInArrow(
        _count_words, "word long, times long"
    )
    counts = checkpoint_reliably(
        partial_counts.groupBy("word").agg(F.sum("times").alias("times"))
    )

    histogram = (
        counts.groupBy(
            expr(f"word & {_SPELLINGS - 1} as spelling"),
            expr("length(bin(times)) as bits"),
        )
        .agg(count("*").alias("words"), F.sum("times").alias("times"))
        .toArrow()
    )
    spelling, bits, n_words, occurrences = (
        column.to_numpy() for column in histogram.columns
    )
    min_count = next(
        1 << bit
        for bit in range(63)
        if n_words[bits > bit].sum() <= max_broadcast_words
    )
    lexicon, symbol_counts = _build_lexicon(
        counts.filter(col("times") >= min_count).toArrow(),
        np.bincount(spelling, occurrences + n_words, _SPELLINGS),
        n_documents,
    )
    broadcast_lexicon = CachedBroadcast(documents.sparkSession, lexicon)

    n_tokens = int(occurrences.sum()) + n_documents
    sample_hash = xxhash64("doc_id")
    is_warm_up = shiftrightunsigned(sample_hash, 11) < 2.0**53 * warm_up_tokens / max(
        n_tokens, 1
    )
    warm_up_documents = (
        documents.filter(is_warm_up).repartition(1).sortWithinPartitions(sample_hash)
    )
    network, n_updates = _train_and_average(
        gru.Network.initial(symbol_counts), 0, warm_up_documents, broadcast_lexicon
    )
    if n_tokens > warm_up_tokens:
        network, _ = _train_and_average(
            network, n_updates, documents.filter(~is_warm_up), broadcast_lexicon
        )
    rare_words = counts.filter(col("times") < min_count)
    return LanguageModel(
        network,
        broadcast_lexicon,
        rare_words,
        n_documents,
        n_tokens,
        int(n_words.sum()) + (n_documents > 0),
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per text.

    ``score`` comes from the model. ``unigram_score`` is a baseline that gives a token seen c times among N tokens,
    with vocabulary size V, the probability (c + 1) / (N + V + 1). An empty or null text is just the end token.
    """
    network, lexicon = model.network, model.lexicon

    def score_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, _MODEL_BATCH_BYTES):
            yield _score_batch(batch, lexicon.value, network)

    schema = "doc_id long, n_words long, n_known long, log_counts double, rare array<long>, score double"
    scored = checkpoint_reliably(texts(documents).mapInArrow(score_partition, schema))
    rare_word_stats = (
        scored.select("doc_id", explode("rare").alias("word"))
        .join(model.rare_words, "word")
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("times") + 1)).alias("log_rare")
        )
    )
    log_end_count = math.log10(model.documents + 1)
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return (
        scored.join(rare_word_stats, "doc_id", "left")
        .fillna(0, ["n_rare", "log_rare"])
        .selectExpr(
            "doc_id",
            "n_words + 1 as n_tokens",
            f"n_known + n_rare + {int(model.documents > 0)} as n_known",
            f"log_counts + log_rare + {log_end_count!r}D - (n_words + 1) * {log_total!r}D as unigram_score",
            "score + log_rare as score",
        )
    )


def _iter_word_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word keys and offsets for each sub-batch. A key is a hash whose low bits hold the spelling class."""
    for sub_batch in split_batches([batch]):
        words = split_words(pc.ascii_lower(sub_batch["text"]), NOT_SPACE)
        # The first two bytes hint at the language, and trailing punctuation helps predict the next word.
        first_byte = words.data.take(words.starts)
        second_byte = words.data.take(np.minimum(words.starts + 1, words.ends - 1))
        spelling = (first_byte * 7 + second_byte) << 1 | LETTER_OR_DIGIT.take(
            words.data.take(words.ends - 1)
        )
        mask = np.uint64(_SPELLINGS - 1)
        yield words.hashes() & ~mask | spelling & mask, words.offsets


def _spelling_class(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64) & (_SPELLINGS - 1)


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, _MODEL_BATCH_BYTES):
        keys = np.concatenate([keys for keys, _ in _iter_word_keys(batch)])
        keys.sort()
        runs = run_offsets(keys)
        yield pa.record_batch(
            {"word": keys[runs[:-1]].view(np.int64), "times": np.diff(runs)}
        )


def _build_lexicon(
    frequent_words: pa.Table, spelling_totals: np.ndarray, n_documents: int
) -> tuple[Lexicon, np.ndarray]:
    """Build the lexicon and per-symbol counts. ``spelling_totals`` sums all add-one counts per spelling class."""
    frequent_words = frequent_words.sort_by(
        [("times", "descending"), ("word", "ascending")]
    )
    keys = frequent_words["word"].to_numpy().view(np.uint64)
    smoothed = frequent_words["times"].to_numpy() + 1
    dedicated = np.arange(min(len(keys), _DEDICATED_SYMBOLS))
    symbols = np.zeros(len(keys) + 1, np.int16)
    symbols[dedicated] = 1 + _SPELLINGS + dedicated

    # Each shared symbol reserves a pseudocount of one for unseen words.
    totals = (
        spelling_totals
        - np.bincount(_spelling_class(keys[dedicated]), smoothed[dedicated], _SPELLINGS)
        + 1
    )
    symbol_counts = np.concatenate(
        (
            [n_documents + 1],
            totals,
            smoothed[dedicated],
            np.full(_DEDICATED_SYMBOLS - len(dedicated), 1e-3),
        )
    )
    return (
        Lexicon(
            HashIndex.of(keys),
            symbols,
            np.log10(np.append(smoothed, 1)),
            np.log10(totals),
        ),
        symbol_counts,
    )


def _train_and_average(
    network: gru.Network,
    prior_updates: int,
    documents: DataFrame,
    lexicon: CachedBroadcast[Lexicon],
) -> tuple[gru.Network, int]:
    """Train one replica per partition. Return their token-weighted average and the highest total update count."""

    def train_partition(batches: Batches) -> Batches:
        trainer = gru.Trainer(network, prior_updates)
        n_tokens = 0
        for batch in split_batches(batches, _MODEL_BATCH_BYTES):
            vocab = lexicon.value
            parts = [
                vocab.symbols_of(keys, vocab.words.find(keys), offsets)
                for keys, offsets in _iter_word_keys(batch)
            ]
            trainer.learn(np.concatenate(parts))
            n_tokens += sum(map(len, parts))
        if n_tokens:
            weights = trainer.network.flat()
            yield pa.record_batch(
                {
                    "tokens": [n_tokens],
                    "updates": [trainer.updates],
                    "weights": [weights],
                }
            )

    means = (
        documents.select("text")
        .mapInArrow(train_partition, "tokens long, updates long, weights array<float>")
        .selectExpr("tokens", "updates", "posexplode(weights) as (place, weight)")
        .groupBy("place")
        .agg(
            expr("float(sum(double(weight) * tokens) / sum(tokens)) as weight"),
            F.max("updates").alias("updates"),
        )
        .toArrow()
        .sort_by("place")
    )
    if len(means) == 0:
        return network, prior_updates
    return (
        network.like(means["weight"].to_numpy()),
        prior_updates + means["updates"][0].as_py(),
    )


def _score_batch(
    batch: pa.RecordBatch, lexicon: Lexicon, network: gru.Network
) -> pa.RecordBatch:
    """Score a batch, treating words outside the lexicon as unseen and listing them in ``rare``."""
    symbols, parts = [], []
    for keys, offsets in _iter_word_keys(batch):
        entries = lexicon.words.find(keys)
        symbols.append(lexicon.symbols_of(keys, entries, offsets))
        log_counts = lexicon.log_counts.take(entries)
        word_log_probs = np.where(
            lexicon.symbols.take(entries) > 0,
            0,
            log_counts - lexicon.log_totals.take(_spelling_class(keys)),
        )
        n_known = segment_sums(entries >= 0, offsets)
        columns = {
            "n_words": np.diff(offsets),
            "n_known": n_known,
            "log_counts": segment_sums(log_counts, offsets, float),
            "rare": pa.ListArray.from_arrays(
                offsets - offsets_of(n_known), keys[entries < 0].view(np.int64)
            ),
            "shares": segment_sums(word_log_probs, offsets, float),
        }
        parts.append(pa.record_batch(columns))
    rows = pa.concat_batches(parts)
    symbol_log_probs = gru.log_likelihoods(
        network, np.concatenate(symbols), rows["n_words"].to_numpy() + 1
    ) / math.log(10)
    score = pa.array(symbol_log_probs + rows["shares"].to_numpy())
    return (
        rows.drop_columns("shares")
        .add_column(0, "doc_id", batch["doc_id"])
        .append_column("score", score)
    )
