"""Tests for the corpus queries, using DuckDB as the reference for those with a SQL equivalent."""

from __future__ import annotations

import duckdb
import pytest

from barmill.llm import queries, statements
from barmill.llm.corpus import SCHEMAS
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "shared_line_report", "benchmark_contamination"]
)
def test_query_matches_duckdb_reference(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(statements, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_adding_shard_moves_documents_only_to_new_shard(spark, sample_dir):
    rows = queries.shard_assignment(spark, sample_dir).collect()
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_token_stream_is_contiguous(spark, sample_dir):
    rows = queries.token_stream_report(spark, sample_dir).orderBy("doc_id").collect()
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
