"""Corpus table schemas and the document preprocessing shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct, to_json

from barmill.operators.joins import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
_MAX_REPARTITION_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Lazily read ``<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{str(data_dir).rstrip('/')}/{table}.parquet"
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and keep the full row with the lexicographically greatest text for each ``doc_id``.

    Only the ids are shuffled to detect duplicates, so a table without any avoids a full shuffle.
    """
    documents = documents.filter("doc_id is not null")
    duplicate_ids = (
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return documents
    duplicate_ids = broadcast_if_small(duplicate_ids)
    row = struct(documents["*"])
    deduplicated_df = (
        documents.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by(row, struct("text", to_json(row))).alias("chosen"))
    )
    return deduplicated_df.select("chosen.*").unionByName(
        documents.join(duplicate_ids, "doc_id", "left_anti")
    )


def texts(documents: DataFrame) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text`` columns."""
    return select_id_and_text(deduplicate_by_id(documents))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Like :func:`texts`, for input already deduplicated with :func:`deduplicate_by_id`."""
    return repartition_if_small(
        documents.selectExpr(
            "bigint(doc_id) as doc_id", "coalesce(string(text), '') as text"
        )
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join against ``excluded_df`` on ``doc_id``. No text is shuffled if the excluded ids can be broadcast."""
    excluded_ids = broadcast_if_small(excluded_df.select("doc_id")).alias("unwanted")
    return documents.alias("document").join(
        excluded_ids, expr("document.doc_id = unwanted.doc_id"), "left_anti"
    )


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition a small table across all cores if it has fewer files than cores; otherwise return it unchanged."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    scans = documents._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    if (
        input_bytes < _MAX_REPARTITION_BYTES
        and 0 < len(documents.inputFiles()) < parallelism
    ):
        return documents.repartition(parallelism, "doc_id").sortWithinPartitions(
            "doc_id"
        )
    return documents


def fold(num_folds: int) -> Column:
    """Return a row's 0-based fold index: the CRC-32 of its ``doc_id`` as a string, modulo ``num_folds``."""
    return expr(f"crc32(binary(string(doc_id))) % {num_folds}")
