"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
Edge cases follow :mod:`barmill.llm`: null text is treated as empty but stays null, rows with a null id are
dropped, rows are deduplicated by id, extra columns pass through, and empty input produces empty output.
Every stage also limits the session's Arrow batch size, unless it is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barmill.llm.corpus import read_table
from barmill.llm.decontamination import drop_contaminated
from barmill.llm.jaccard_join import drop_near_duplicates
from barmill.llm.line_dedup import drop_duplicate_lines
from barmill.llm.queries import packed_chunks, train_toxicity_model
from barmill.llm.tasks import limit_arrow_batch_size
from barmill.llm.toxicity import drop_toxic
from barmill.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours. Texts with no words are kept."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents and recompute ``n_chars``. No documents are dropped."""
    limit_arrow_batch_size(spark)
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are not clustered and are always kept."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ``ids`` and its position in a training sequence.

    A sequence is the ``ids`` of one ``sequence_id`` ordered by ``offset``. An empty text yields only the end token.
    """
    limit_arrow_batch_size(spark)
    return packed_chunks(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to Parquet and read by the next."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
