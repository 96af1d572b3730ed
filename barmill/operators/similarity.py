"""Similarity search for pairs of symbols with nearly identical return histories.

An all-pairs comparison is too expensive, so this uses locality-sensitive hashing (LSH). Each history is
reduced to a bit signature: the signs of its random projections (Charikar, 2002). Two signatures differ in
a given bit with probability equal to the angle between the histories divided by pi. Symbols that match on
a whole band of bits, and on most other bits, become candidate pairs, whose exact similarity is then computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode
from pyspark.sql.types import ArrayType, LongType

from barmill.operators.numbering import array_literal
from barmill.operators.series import (
    compute_capped_returns,
    to_dense_returns,
    slice_batches,
    build_return_vectors,
)
from barmill.operators.tiles import TILE_KEY, replicate_to_tiles_by_count
from barmill.sources.scratch import checkpoint_reliably

BUCKET_BLOCK_SIZE = 2048

_SIGNATURE_WORDS = 8
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS
_SEED = 2002
_ORDERED_PAIR_EXPRS = [
    "least(symbol_a, symbol_b) as symbol_a",
    "greatest(symbol_a, symbol_b) as symbol_b",
]


def similar_symbols(
    bars: DataFrame,
    threshold: float = 0.9,
    min_returns: int = 60,
    miss_rate: float = 0.005,
    block_size: int = BUCKET_BLOCK_SIZE,
) -> DataFrame:
    """Find pairs of symbols whose capped returns have a cosine similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is missed with probability of about
    ``miss_rate``, more similar pairs far less often, and identical histories never.
    """
    vectors = checkpoint_reliably(
        build_return_vectors(compute_capped_returns(bars), min_returns)
        .filter("exists(returns, move -> move != 0)")
        .selectExpr(
            "*",
            "concat(xxhash64(days, returns), ' ', xxhash64(returns, days)) as history",
        )
    )
    signatures = checkpoint_reliably(_compute_signatures(vectors))
    fingerprints = signatures.select("symbol", "history")
    # Deduplicate identical histories and search with one representative symbol for each.
    word_aggs = (F.min(f"word_{w}").alias(f"word_{w}") for w in range(_SIGNATURE_WORDS))
    distinct_histories = checkpoint_reliably(
        signatures.groupBy("history").agg(
            expr("min(symbol) symbol"), expr("count(*) count"), *word_aggs
        )
    )
    representatives = distinct_histories.drop("history", "count")

    mismatch_prob = math.acos(threshold) / math.pi
    candidates = _find_candidate_pairs(
        representatives,
        _build_band_masks(representatives.count(), mismatch_prob, miss_rate),
        mismatch_prob,
        block_size,
    )
    matches = (
        candidates.join(_suffix_columns(vectors, "a"), "symbol_a")
        .join(_suffix_columns(vectors, "b"), "symbol_b")
        .select("history_a", "history_b", _cosine_similarity().alias("similarity"))
        .filter(col("similarity") >= threshold)
    )
    similar_pairs = matches.join(_suffix_columns(fingerprints, "a"), "history_a").join(
        _suffix_columns(fingerprints, "b"), "history_b"
    )
    duplicates = fingerprints.join(
        distinct_histories.select("history", "count").filter("count > 1"), "history"
    )
    identical_pairs = _self_join_by_tile(duplicates, "history", block_size).withColumn(
        "similarity", lit(1.0)
    )
    return similar_pairs.selectExpr(*_ORDERED_PAIR_EXPRS, "similarity").unionByName(
        identical_pairs.selectExpr(*_ORDERED_PAIR_EXPRS, "similarity")
    )


def _compute_signatures(vectors: DataFrame) -> DataFrame:
    """Return each symbol's ``history`` fingerprint and its signature, packed into ``word_0``, ``word_1``, etc."""
    word_columns = [f"word_{w}" for w in range(_SIGNATURE_WORDS)]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Seed the projection weights by day so that all tasks generate the same values without shared state.
        weights_by_day: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches):
            days, returns = to_dense_returns(batch)
            for day in set(days.tolist()) - weights_by_day.keys():
                weights_by_day[day] = np.random.default_rng(
                    [_SEED, day % 2**32]
                ).standard_normal(_SIGNATURE_BITS)
            sign_bits = (
                returns @ np.stack([weights_by_day[day] for day in days.tolist()]) > 0
            )
            yield pa.record_batch(
                [batch["symbol"], batch["history"], *_pack_bits(sign_bits).T],
                ["symbol", "history", *word_columns],
            )

    schema = ", ".join(
        [
            "symbol string",
            "history string",
            *(f"{word} bigint" for word in word_columns),
        ]
    )
    return vectors.mapInArrow(hash_batches, schema)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)


def _build_band_masks(
    num_symbols: int, mismatch_prob: float, miss_rate: float
) -> np.ndarray:
    """Build enough LSH band masks to meet ``miss_rate``, each wide enough that unrelated symbols rarely collide."""
    band_width = max(12, num_symbols.bit_length() + 1)
    num_bands = math.ceil(-math.log(miss_rate) / (1 - mismatch_prob) ** band_width)
    selected_bits = (
        np.random.default_rng(_SEED)
        .random((num_bands, _SIGNATURE_BITS))
        .argsort(axis=1)
        < band_width
    )
    return _pack_bits(selected_bits)


def _find_candidate_pairs(
    signatures: DataFrame, masks: np.ndarray, mismatch_prob: float, block_size: int
) -> DataFrame:
    """Find pairs that share an LSH bucket and whose Hamming distance is plausible for a true match.

    Bands are exploded once and checkpointed without the signatures. Most buckets hold a single symbol,
    so signatures are joined back only for buckets with collisions.
    """
    masked_words = ", ".join(f"word_{w} & mask[{w}]" for w in range(_SIGNATURE_WORDS))
    bands = posexplode(array_literal(masks.tolist(), ArrayType(LongType()))).alias(
        "band", "mask"
    )
    bucketed = checkpoint_reliably(
        signatures.select("*", bands).selectExpr(
            "symbol", f"xxhash64(band, {masked_words}) as bucket"
        )
    )
    collisions = bucketed.join(
        bucketed.groupBy("bucket").count().filter("count > 1").hint("merge"), "bucket"
    )
    hamming_distance = " + ".join(
        f"bit_count(word_{w}_a ^ word_{w}_b)" for w in range(_SIGNATURE_WORDS)
    )
    max_distance = _SIGNATURE_BITS * mismatch_prob + 3 * math.sqrt(
        _SIGNATURE_BITS * mismatch_prob * (1 - mismatch_prob)
    )
    pairs = _self_join_by_tile(
        collisions.hint("merge").join(signatures, "symbol"), "bucket", block_size
    )
    return (
        pairs.filter(f"{hamming_distance} <= {math.ceil(max_distance)}")
        .selectExpr(*_ORDERED_PAIR_EXPRS)
        .distinct()
    )


def _self_join_by_tile(
    members: DataFrame, group_column: str, block_size: int
) -> DataFrame:
    """Self-join each group by tile, producing every unordered pair once.

    The ``count`` column must hold the group size. Downstream filters are pushed into the join.
    """
    tiled = replicate_to_tiles_by_count(checkpoint_reliably(members), block_size)
    join_keys = [group_column, *TILE_KEY]
    left = _suffix_columns(tiled.filter("block = low_block"), "a", join_keys)
    right = _suffix_columns(tiled.filter("block = high_block"), "b", join_keys)
    # Force a sort-merge join: Spark's size estimates ignore tile and band replication, so it might broadcast.
    return left.join(right.hint("merge"), join_keys).filter(
        "low_block < high_block or symbol_a < symbol_b"
    )


def _suffix_columns(
    df: DataFrame, suffix: str, exclude: list[str] | None = None
) -> DataFrame:
    return df.toDF(
        *(
            name if name in (exclude or []) else f"{name}_{suffix}"
            for name in df.columns
        )
    )


def _cosine_similarity() -> Column:
    @arrow_udf("double")
    def cosine(
        days_a: pa.Array, returns_a: pa.Array, days_b: pa.Array, returns_b: pa.Array
    ) -> pa.Array:
        similarities = []
        for pair in zip(days_a, returns_a, days_b, returns_b):
            dates_a, a, dates_b, b = (column.values.to_numpy() for column in pair)
            _, idx_a, idx_b = np.intersect1d(dates_a, dates_b, return_indices=True)
            similarities.append(a[idx_a] @ b[idx_b] / math.sqrt((a @ a) * (b @ b)))
        return pa.array(similarities, pa.float64())

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it a second time.
    return cosine.asNondeterministic()("days_a", "returns_a", "days_b", "returns_b")
