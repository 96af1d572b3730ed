"""Toxicity classification with k-nearest neighbours (k-NN), using exact cosine similarity of TF-IDF vectors.

Toxicity depends on a few words, so neighbours found over the full vocabulary would only match on topic.
Each discriminative word therefore gets its own term, and all other words map to a single low-weight
background term. Similarity then reflects which discriminative words a text contains, and their density.

Null texts and texts without words score lowest. Long texts are not truncated. Ties are broken deterministically.
See :mod:`barmill.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    xxhash64,
)

from barmill.llm.arrays import (
    HashIndex,
    offsets_of,
    parent_indices,
    pack,
    segment_sums,
    unpack,
)
from barmill.llm.block_max import BlockMaxIndex, SparseVectors
from barmill.llm.corpus import deduplicate_by_id, repartition_if_small, texts
from barmill.llm.jaccard_join import find_similarity_groups
from barmill.llm.tasks import Batches, CachedBroadcast, split_batches
from barmill.llm.words import LETTER_OR_DIGIT, split_words
from barmill.operators.joins import broadcast_if_small, checkpoint_and_coalesce
from barmill.sources.scratch import checkpoint_reliably

MAX_EXAMPLES = 20_000
MAX_TERMS = 2048
NEIGHBOURS = 9

_BACKGROUND_TERM = 0
_BACKGROUND_IDF = 0.02
# Prefix lengths in bytes. Prefixes act as stems, so that inflected forms of a word match.
_STEM_BYTES = (4, 6)
# Chi-squared critical value for one degree of freedom at p = 0.001.
_G_TEST_THRESHOLD = 10.83
# A candidate term must be this many times more likely in a toxic example than in a non-toxic one.
_MIN_FREQUENCY_RATIO = 5
# Weights are quantised to multiples of 1 / _WEIGHT_STEPS, so that their sums are exact in any order.
_WEIGHT_STEPS = 2**30
# Keeps the inverse-distance weight finite at distance 0.
_DISTANCE_FLOOR = 0.05
_COUNT_BATCH_BYTES = 2 * 2**20
_PREDICTION_SCHEMA = "score double, evidence array<struct<example_id: long, cosine: double, toxic_share: double>>"


class Vocabulary(NamedTuple):
    """The discriminative ``words``, whose term ids start at 1, and the inverse document frequency of every term."""

    words: HashIndex
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return the L2-normalised TF-IDF vector of each full text. A text without words gets an empty vector."""
        hashes, offsets = _hash_words_and_stems(texts)
        terms = self.words.find(hashes) + 1
        vocab_positions = np.flatnonzero(terms)
        row_idx = np.searchsorted(offsets, vocab_positions, "right") - 1
        background_counts = np.diff(offsets) - np.bincount(
            row_idx, minlength=len(offsets) - 1
        )

        keys = np.concatenate(
            (
                np.flatnonzero(background_counts) * len(self.idf),
                row_idx * len(self.idf) + terms[vocab_positions],
            )
        )
        keys, counts = np.unique(keys, return_counts=True)
        row_idx, terms = np.divmod(keys, len(self.idf))
        weights = (
            np.where(terms == _BACKGROUND_TERM, background_counts[row_idx], counts)
            * self.idf[terms]
        )
        offsets = offsets_of(np.bincount(row_idx, minlength=len(background_counts)))
        return SparseVectors(
            terms,
            weights / np.sqrt(segment_sums(weights**2, offsets, float))[row_idx],
            offsets,
        )


class ToxicityModel(NamedTuple):
    """A fitted k-NN model. Examples with identical vectors share one ``index`` point, identified by their minimum id.

    ``examples`` and ``toxic`` are per-point counts. ``calibration`` is the slope and intercept that map a vote to log odds.
    """

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and ``evidence``, the neighbours that voted, nearest first."""
        vectors = self.vocabulary.vectors(texts)
        # Deduplicate before searching: most texts have no discriminative word and so share the same vector.
        packed = pack(vectors.terms, vectors.offsets), pack(
            vectors.weights, vectors.offsets
        )
        vector_ids = (
            pc.binary_join_element_wise(*packed, b"")
            .dictionary_encode()
            .indices.to_numpy()
        )
        points, cosines = self.index.nearest(
            vectors.rows(np.unique(vector_ids, return_index=True)[1]), self.neighbours
        )
        points = points[vector_ids]
        cosines = cosines[vector_ids]

        example_counts = _lookup_counts(self.examples, points)
        toxic_counts = _lookup_counts(self.toxic, points)
        votes, voter_counts = _knn_vote(
            cosines, example_counts, toxic_counts, self.neighbours
        )
        has_votes = voter_counts > 0
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[points[has_votes]],
                cosines[has_votes],
                toxic_counts[has_votes] / example_counts[has_votes],
            ],
            ["example_id", "cosine", "toxic_share"],
        )
        evidence_lists = pa.ListArray.from_arrays(
            offsets_of(has_votes.sum(axis=1)), evidence
        )
        return pa.StructArray.from_arrays(
            [_calibrated_probability(votes, self.calibration), evidence_lists],
            ["score", "evidence"],
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` documents are sampled by id hash, which bounds the model size. Null labels are
    ignored. Duplicate labels and identical texts are merged into one example, which is toxic if any label is.
    Near-duplicates count once during feature selection. Without examples, every text gets the same low score.
    """
    documents = texts(documents)
    valid_labels = (
        labels.filter("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
    )
    sampled_labels = (
        valid_labels.join(documents, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = checkpoint_reliably(
        documents.join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    vocabulary = _select_vocabulary(_with_sample_weights(examples))
    points = _build_distinct_vectors(examples, vocabulary)

    terms, offsets = unpack(points["terms"], np.int64)
    vectors = SparseVectors(terms, unpack(points["weights"], np.float64)[0], offsets)
    index = BlockMaxIndex(vectors, len(vocabulary.idf))
    example_ids, example_counts, toxic_counts = (
        points[name].to_numpy() for name in ("example_id", "examples", "toxic")
    )
    calibration = _fit_calibration(
        *index.nearest(vectors, num_neighbours + 1),
        example_counts,
        toxic_counts,
        num_neighbours,
    )
    return ToxicityModel(
        vocabulary,
        index,
        example_ids,
        example_counts,
        toxic_counts,
        num_neighbours,
        calibration,
    )


def predict_toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Apply :meth:`ToxicityModel.verdicts` to a column. Null texts and texts without words get no votes and score lowest."""
    broadcast_model = CachedBroadcast(spark, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [broadcast_model.value.verdicts(batch["text"]) for batch in batches]
        )

    return arrow_udf(predict_batch, _PREDICTION_SCHEMA)(coalesce(text, lit("")))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id``, ``score`` (probability of being toxic) and ``evidence`` of every document."""
    prediction = predict_toxicity(documents.sparkSession, col("text"), model)
    return (
        texts(documents)
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out documents that score at or above ``threshold``."""
    return repartition_if_small(deduplicate_by_id(documents)).filter(
        predict_toxicity(documents.sparkSession, col("text"), model).score < threshold
    )


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and the offsets that group them by text."""
    words = split_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)
    forms = [
        words,
        *(
            words._replace(ends=np.minimum(words.ends, words.starts + size))
            for size in _STEM_BYTES
        ),
    ]
    return np.column_stack(
        [form.hashes() for form in forms]
    ).ravel(), words.offsets * len(forms)


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column. Near-duplicates with the same label share a total weight of 1."""
    members = checkpoint_and_coalesce(
        find_similarity_groups(examples).join(
            examples.select("doc_id", "toxic"), "doc_id"
        )
    )
    group_keys = ["component_id", "toxic"]
    weight = F.round(_WEIGHT_STEPS / count("*")) / _WEIGHT_STEPS
    group_weights = members.groupBy(group_keys).agg(weight.alias("weight"))
    doc_weights = members.join(broadcast_if_small(group_weights), group_keys).select(
        "doc_id", "weight"
    )
    return examples.join(broadcast_if_small(doc_weights), "doc_id")


def _select_vocabulary(examples: DataFrame) -> Vocabulary:
    """Select discriminative words from examples weighted by :func:`_with_sample_weights`.

    Without weights, near-duplicates of a toxic text would make all of its rarer words look significant,
    and the words that identify other toxic texts too rare to matter.
    """
    total_weight, toxic_weight = examples.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * toxic), 0)"
    ).first()
    terms = _rank_candidate_words(examples, total_weight, toxic_weight)
    idf = 1 + np.log((1 + total_weight) / (1 + terms["held"].to_numpy()))
    return Vocabulary(
        HashIndex.of(terms["word"].to_numpy().view(np.uint64)),
        np.append(_BACKGROUND_IDF, idf),
    )


def _rank_candidate_words(
    examples: DataFrame, total_weight: float, toxic_weight: float
) -> pa.Table:
    """Return the words strongly overrepresented in toxic examples, by descending G-test statistic."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            hashes, offsets = _hash_words_and_stems(batch["text"])
            words, inverse = np.unique(hashes, return_inverse=True)
            word_idx, row_idx = np.divmod(
                np.unique(
                    inverse * len(batch) + parent_indices(offsets), return_counts=True
                )[0],
                len(batch),
            )
            weights = batch["weight"].to_numpy()[row_idx]
            doc_freq = np.bincount(word_idx, weights)
            toxic_freq = np.bincount(
                word_idx, weights * batch["toxic"].to_numpy()[row_idx]
            )
            columns = [
                words.view(np.int64),
                doc_freq.astype(float),
                toxic_freq.astype(float),
            ]
            yield pa.record_batch(columns, ["word", "held", "toxic"])

    def log_likelihood_sql(successes: str, trials: str) -> str:
        """Build SQL for the Bernoulli log-likelihood at the observed success rate."""
        return " + ".join(
            f"coalesce(({n}) * ln(try_divide({n}, {trials})), 0)"
            for n in (successes, f"{trials} - ({successes})")
        )

    successes = f"{toxic_weight}D"
    trials = f"{total_weight}D"
    log_likelihood_ratio = f"{log_likelihood_sql('toxic', 'held')} + {log_likelihood_sql(f'{successes} - toxic', f'{trials} - held')} - ({log_likelihood_sql(successes, trials)})"
    return (
        examples.mapInArrow(
            count_doc_frequencies, "word long, held double, toxic double"
        )
        .groupBy("word")
        .agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
        .withColumn("statistic", expr(f"2 * ({log_likelihood_ratio})"))
        .filter(
            f"toxic * {total_weight - toxic_weight}D > (held - toxic) * {_MIN_FREQUENCY_RATIO * toxic_weight}D and statistic >= {_G_TEST_THRESHOLD}"
        )
        .orderBy(desc("statistic"), "word")
        .limit(MAX_TERMS)
        .toArrow()
    )


def _build_distinct_vectors(examples: DataFrame, vocabulary: Vocabulary) -> pa.Table:
    """Return the distinct example vectors, sorted by terms so that similar vectors share an index block."""

    def vectorize(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            terms, weights, offsets = vocabulary.vectors(batch["text"])
            columns = [
                batch["doc_id"],
                batch["toxic"],
                pack(terms, offsets),
                pack(weights, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "toxic", "terms", "weights"])

    return (
        examples.mapInArrow(
            vectorize, "doc_id long, toxic long, terms binary, weights binary"
        )
        .groupBy("terms", "weights")
        .agg(
            F.min("doc_id").alias("example_id"),
            count("*").alias("examples"),
            F.sum("toxic").alias("toxic"),
        )
        .toArrow()
        .sort_by([("terms", "ascending"), ("example_id", "ascending")])
    )


def _lookup_counts(counts: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.append(counts, 0)[points]


def _knn_vote(
    cosines: np.ndarray,
    example_counts: np.ndarray,
    toxic_counts: np.ndarray,
    num_neighbours: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse-distance-weighted toxic fraction of the nearest examples, and the voter count per point.

    Examples at the same point are tied, so each one that votes contributes the point's toxic fraction.
    """
    voter_counts = np.clip(
        num_neighbours - (np.cumsum(example_counts, axis=1) - example_counts),
        0,
        example_counts,
    )
    weights = voter_counts / (1 - cosines + _DISTANCE_FLOOR)
    toxic_fractions = toxic_counts / np.maximum(example_counts, 1)
    return (weights * toxic_fractions).sum(axis=1) / np.maximum(
        weights.sum(axis=1), np.finfo(float).tiny
    ), voter_counts


def _calibrated_probability(votes: np.ndarray, calibration: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((calibration[0] * votes + calibration[1]) / 2)


def _fit_calibration(
    points: np.ndarray,
    cosines: np.ndarray,
    example_counts: np.ndarray,
    toxic_counts: np.ndarray,
    num_neighbours: int,
) -> np.ndarray:
    """Fit Platt scaling to the examples' leave-one-out votes using Newton's method.

    A weak prior regularises the fit towards a plain majority vote, and dominates when there are few examples.
    """
    is_self = points == np.arange(len(points))[:, None]
    neighbour_counts = _lookup_counts(example_counts, points) - is_self
    neighbour_toxic_counts = _lookup_counts(toxic_counts, points)
    votes = np.concatenate(
        [
            _knn_vote(
                cosines,
                neighbour_counts,
                neighbour_toxic_counts - is_self * label,
                num_neighbours,
            )[0]
            for label in (0, 1)
        ]
    )
    labels = np.repeat([0, 1], len(points))
    weights = np.concatenate((example_counts - toxic_counts, toxic_counts))

    prior, reg_param = np.array([8.0, -4.0]), 0.1
    design = np.column_stack((votes, np.ones(len(votes))))
    coefficients = np.zeros(2)
    while True:
        probs = _calibrated_probability(votes, coefficients)
        gradient = design.T @ (weights * (probs - labels)) + reg_param * (
            coefficients - prior
        )
        step = np.linalg.solve(
            (design.T * (weights * probs * (1 - probs))) @ design
            + reg_param * np.eye(2),
            gradient,
        )
        coefficients -= step / (1 + np.abs(step).sum())
        if np.abs(step).sum() < 1e-8:
            return coefficients
