"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same input tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.schemas import INPUT_TABLES


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_sql_as_tuples(statement: str, data_dir: str | Path) -> list[tuple]:
    return _to_tuples(run_sql(statement, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and values match, with a small tolerance for floating-point values."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    if not ordered:
        actual, expected = _sort_rows(actual), _sort_rows(expected)
    if all(
        actual_column.equals(expected_column)
        for actual_column, expected_column in zip(actual.columns, expected.columns)
    ):
        return
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (f.name, pa.list_(f.type.value_type) if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the scalar columns, floating-point ones last, so that rounding differences do not reorder the rows."""
    scalar_fields = (
        field for field in table.schema if not pa.types.is_list(field.type)
    )
    sort_keys = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (math.isnan(got) and math.isnan(wanted)) or math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=1e-11
        )
    return got == wanted
