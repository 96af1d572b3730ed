"""Detect training documents that contain benchmark passages, using :mod:`barmill.llm.phrase_index`.

Texts and items that are null or have no words match nothing. Long ones are not truncated; duplicate items count once.
See :mod:`barmill.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, sort_array

from barmill.llm.corpus import deduplicate_by_id, exclude_documents
from barmill.llm.phrase_index import (
    build_index,
    find_phrases,
    list_indexed_documents,
    read_index,
    write_index,
)
from barmill.sources.scratch import checkpoint_reliably, temporary_dir

WINDOW = 10


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted, distinct matching ``item_ids`` per indexed document.

    ``n_hit`` counts the words covered by any :func:`find_phrases` match, once each even if matches overlap. A null
    text has no words. Items that share an id are listed once; items with a null id match but are not listed.
    """
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    hits = (
        find_phrases(index, benchmark, window, slop)
        .withColumn("newly_hit", new_hit_count)
        .groupBy("doc_id")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        list_indexed_documents(index)
        .join(hits, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) as n_hit",
            "coalesce(item_ids, array()) as item_ids",
        )
    )


def audit_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Run :func:`measure_contamination` on a temporary index of the documents.

    To check one corpus against several benchmarks, persist the index with ``write_index`` instead.
    """
    with temporary_dir(documents.sparkSession, "phrases") as tmp_dir:
        write_index(build_index(documents), f"{tmp_dir}/index")
        return checkpoint_reliably(
            measure_contamination(
                read_index(documents.sparkSession, f"{tmp_dir}/index"),
                benchmark,
                window,
                slop,
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark match."""
    return exclude_documents(
        deduplicate_by_id(documents),
        audit_contamination(documents, benchmark, window, slop).filter("n_hit > 0"),
    )
