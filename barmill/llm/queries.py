"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains the ``documents``, ``labels`` and ``benchmark`` tables (see :mod:`barmill.llm.corpus`),
and ``TOKENIZER_DIR`` points to the tokenizer files. Text, token ids and spans are reported as digests
so that two runs over a large corpus can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, octet_length, sha2

from barmill.llm.corpus import fold, read_table, texts
from barmill.llm.decontamination import audit_contamination
from barmill.llm.jaccard_join import find_similarity_groups
from barmill.llm.language_model import score_documents, train_language_model
from barmill.llm.line_dedup import compute_keep_bitmaps, apply_keep_bitmap
from barmill.llm.packing import split_into_chunks, assign_chunks_to_sequences
from barmill.llm.personal_data import find_personal_data, fit_tagger
from barmill.llm.personal_examples import generate_synthetic_examples
from barmill.llm.personal_patterns import PATTERN_KINDS
from barmill.llm.sharding import (
    assign_shards,
    build_uniform_tree,
    add_shard,
    shard_for_id,
)
from barmill.llm.token_files import read_token_files, write_token_files
from barmill.llm.tokenizing import resolve_tokenizer_path
from barmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from barmill.operators.joins import broadcast_if_small
from barmill.sources.scratch import new_scratch_path

SEQUENCE_LENGTH = 2048
# Storage overhead per document, for its id and length.
RECORD_HEADER_BYTES = 16


def token_stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and report each one's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) as ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return find_similarity_groups(read_table(spark, data_dir, "documents"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out one fifth for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(fold(5) != 0)
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled example."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        expr("int(score >= 0.5) as predicted"),
        expr("get(evidence, 0).example_id as nearest_example"),
        expr("get(evidence, 0).cosine as nearest_cosine"),
    )


def _pieces(documents: DataFrame) -> DataFrame:
    chunks = split_into_chunks(
        documents,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
        capacity=SEQUENCE_LENGTH,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_chunks(documents: DataFrame) -> DataFrame:
    """Return each document chunk with its token ``ids``, their checksum, and its training sequence and offset."""
    return assign_chunks_to_sequences(_pieces(documents), SEQUENCE_LENGTH)


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document chunk's training sequence and offset, with a checksum in place of its token ids."""
    return assign_chunks_to_sequences(_pieces(documents).drop("ids"), SEQUENCE_LENGTH)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into sequences of at most 2048 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, plus all spans including the tagger's."""

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = find_personal_data(
        read_table(spark, data_dir, "documents"),
        fit_tagger(generate_synthetic_examples(spark)),
    )
    return detections.withColumn(
        "base", expr("filter(spans, span -> span.by_pattern)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) as n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({serialize_spans_sql('base')}, 256) as base_sha256",
        f"{serialize_spans_sql('spans')} as spans",
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by five or more documents, and report line counts and a digest of each remaining text."""
    documents = read_table(spark, data_dir, "documents")
    return (
        texts(documents)
        .join(broadcast_if_small(compute_keep_bitmaps(documents)), "doc_id", "left")
        .select(
            "doc_id",
            expr(
                r"bigint(octet_length(text) - octet_length(replace(text, '\n', '')) + 1) as n_lines"
            ),
            expr("coalesce(n_dropped, 0) as n_dropped"),
            sha2(apply_keep_bitmap(col("text"), col("keep")), 256).alias("kept_sha256"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and unigram score under a model trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = fold(7) == 2
    model = train_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards (two regions of four racks), and report its shard after adding a 41st."""
    tree = build_uniform_tree(regions=2, racks_per_region=4, shards_per_rack=5)
    assignments = assign_shards(
        read_table(spark, data_dir, "documents"),
        tree,
        size=octet_length("text").cast("long") + RECORD_HEADER_BYTES,
        text_crc32=crc32(col("text").cast("binary")),
    )
    rebalanced_shard = shard_for_id(col("doc_id"), add_shard(tree)).alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words fall in a 10-gram shared with a benchmark item, and which items match."""
    return audit_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )
