"""Tests that every query expressible in SQL matches the result of its reference statement in DuckDB."""

from __future__ import annotations

import pytest

from barmill.queries.catalog import QUERIES
from barmill.queries.sql import load_statements
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = load_statements()


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    statement = STATEMENTS[name]
    expected = run_sql(statement, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        QUERIES[name](spark, data_dir), expected, ordered="\nORDER BY" in statement
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, name, data_dir):
    assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "daily_mart",
        "monthly_mart",
        "conform_to_raw",
        "prices_as_known",
        "stale_symbols",
        "stream_feed_health",
    ],
)
def test_result_is_independent_of_time_zone_and_ansi_mode(
    spark, name, awkward_dir, set_setting
):
    set_setting("spark.sql.session.timeZone", "America/New_York")
    set_setting("spark.sql.ansi.enabled", "false")
    assert_query_matches_sql(spark, name, awkward_dir)
