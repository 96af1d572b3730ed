"""Parse and validate landing files into typed bars.

``files`` has one row per file: ``csv_text`` (null if the file was unreadable), ``file_name`` and any other
identifying metadata columns. The metadata is carried onto every line parsed from the file. File contents
are shuffled once; casting lines and rejecting a whole file need no further shuffle. Unusually
large files are first split into chunks, so that their lines are distributed across tasks.

A file may also arrive as several sections, each with the header. ``rows_before`` holds a section's data
row offset, and is null or absent for whole files. The results are the same either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from barmill.functions import csv_cells
from barmill.operators.joins import broadcast_if_small
from barmill.schemas import (
    BAR_COLUMNS,
    MAX_COMPANY_LENGTH,
    LANDING_COLUMNS,
    MAX_SYMBOL_LENGTH,
)
from barmill.sources.scratch import cached

# Five years of one ticker is about 100 kB. Files above this threshold are split into chunks.
LARGE_FILE_BYTES = 2**20
RECORDS_PER_CHUNK = 10_000

# Converts each required column to its warehouse type; null indicates an invalid value.
_CONVERTERS = {
    "date": csv_cells.as_date,
    "ticker": partial(csv_cells.as_text, max_length=MAX_SYMBOL_LENGTH),
    "company": partial(csv_cells.as_text, max_length=MAX_COMPANY_LENGTH),
    "open": csv_cells.as_price,
    "high": csv_cells.as_price,
    "low": csv_cells.as_price,
    "close": csv_cells.as_price,
    "volume": csv_cells.as_volume,
}
_LANDING_TO_RAW_COLUMNS = dict(zip(LANDING_COLUMNS, BAR_COLUMNS))
_REQUIRED_COLUMNS_SQL = f"array({', '.join(map(repr, LANDING_COLUMNS))})"
_MISSING_COLUMNS_SQL = f"array_except({_REQUIRED_COLUMNS_SQL}, header)"


def validate_headers(files: DataFrame) -> DataFrame:
    """Report whether each file's header is valid, and which columns are missing or extra."""
    first_sections = _with_header(files).filter("coalesce(rows_before, 0) = 0")
    return first_sections.selectExpr(
        "file_name",
        f"size({_MISSING_COLUMNS_SQL}) = 0 as header_ok",
        f"header = {_REQUIRED_COLUMNS_SQL} as standard_order",
        f"{_MISSING_COLUMNS_SQL} as missing_names",
        f"filter(header, name -> not array_contains({_REQUIRED_COLUMNS_SQL}, name)) as extra_names",
    )


def parse_text_rows(files: DataFrame) -> DataFrame:
    """Parse each data row into ``row_no`` and eight string columns, matched by header name."""
    parsed = _parse_rows_by_header(files).filter("row_no is not null")
    return parsed.selectExpr(*_get_metadata_columns(files), "row_no", *LANDING_COLUMNS)


def conform_to_raw(df: DataFrame) -> DataFrame:
    """Cast and rename the eight string columns to the raw table's schema; invalid values become null."""
    other_columns = [name for name in df.columns if name not in LANDING_COLUMNS]
    return df.selectExpr(
        *other_columns,
        *(
            f"{_CONVERTERS[name](name)} as {raw_name}"
            for name, raw_name in _LANDING_TO_RAW_COLUMNS.items()
        ),
    )


def validate_lines(files: DataFrame) -> DataFrame:
    """Parse each line into a bar, with its ``row_no`` and its file's rejection ``reason``.

    The reason is null for valid files. A file with no data rows yields one line of nulls.
    """
    metadata_columns = _get_metadata_columns(files)
    chunk_window = Window.partitionBy(*metadata_columns, "first_row", "is_large")
    first_error = expr(
        "min_by(reason, if(reason is null, null, coalesce(row_no, 0)))"
    ).over(chunk_window)
    lines = _validate_rows(files).withColumn("reason", first_error).drop("first_row")
    return _propagate_file_errors(
        lines.drop("is_large"), lines.filter("is_large"), metadata_columns
    )


@contextmanager
def cached_lines(files: DataFrame) -> Iterator[DataFrame]:
    """Yield a cached equivalent of :func:`validate_lines` for reuse, reading the files only once.

    Errors for all files are looked up in the cache, which avoids sorting the lines.
    """
    with cached(_validate_rows(files).drop("first_row", "is_large")) as lines:
        yield _propagate_file_errors(lines, lines, _get_metadata_columns(files))


def get_file_id_columns(lines: DataFrame) -> list[str]:
    """Return the columns of :func:`validate_lines` output that identify a file."""
    return [
        name for name in lines.columns if name not in ("row_no", "reason", *BAR_COLUMNS)
    ]


def filter_accepted_bars(lines: DataFrame) -> DataFrame:
    """Keep lines from files that passed validation."""
    return lines.filter("reason is null").drop("reason")


def summarize_file_validation(lines: DataFrame) -> DataFrame:
    """Return each file's ``status``, rejection ``reason`` and number of accepted ``bars``."""
    file_id_columns = get_file_id_columns(lines)
    line_counts = lines.groupBy(*file_id_columns, "reason").count()
    status = "if(reason is null, 'loaded', 'rejected') as status"
    return line_counts.selectExpr(
        *file_id_columns, status, "reason", "if(reason is null, count, 0) as bars"
    )


def find_invalid_rows(files: DataFrame) -> DataFrame:
    """Return invalid rows from files with a valid header, with their errors and cells."""
    # Use a generator: a filter would be pushed down and re-parse the row for each check.
    errors_expr = "explode(if(file_fault is null and faults != '', array(split(faults, ', ')), null)) as faults"
    return _parse_and_cast_rows(files).selectExpr(
        *_get_metadata_columns(files), "row_no", errors_expr, "header", "cells"
    )


def _get_metadata_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name not in ("csv_text", "rows_before")]


def _with_header(files: DataFrame) -> DataFrame:
    """Keep files matching ``*_raw_*.csv`` and parse their column names into ``header``."""
    if "rows_before" not in files.columns:
        files = files.withColumn("rows_before", lit(None).cast("long"))
    matching_files = files.filter(r"file_name like r'%\_raw\_%.csv'")
    without_bom = matching_files.withColumn(
        "csv_text", expr(csv_cells.strip_bom("csv_text"))
    )
    with_first_record = without_bom.selectExpr(
        "*", f"{csv_cells.first_record('csv_text')} as first_record"
    )
    header = f"if(first_record = '', array(), {csv_cells.cells('first_record')})"
    return with_first_record.selectExpr(*files.columns, f"{header} as header")


def _parts(files: DataFrame) -> DataFrame:
    """Split files into one row per chunk (``part``, ``text``) and repartition. Most files are a single chunk."""
    metadata_columns = _get_metadata_columns(files)
    is_large = f"coalesce(octet_length(csv_text), 0) > {LARGE_FILE_BYTES}"
    chunks = f"if({is_large}, {csv_cells.chunk_records('csv_text', RECORDS_PER_CHUNK)}, array(csv_text))"
    return (
        _with_header(files)
        .selectExpr("*", f"{is_large} or rows_before is not null as is_large")
        .selectExpr(
            *metadata_columns,
            "header",
            "is_large",
            "rows_before",
            f"posexplode_outer({chunks}) as (part, text)",
        )
        .selectExpr(
            "*",
            f"coalesce(rows_before, 0) + greatest(part * {RECORDS_PER_CHUNK}L, 1) as first_row",
        )
        .repartition(*metadata_columns, "first_row")
    )


def _parse_rows_by_header(files: DataFrame) -> DataFrame:
    """Parse data rows, selecting cells by header name. A file with no data rows yields one placeholder row."""
    index_exprs = [
        f"int(array_position(header, '{name}')) - 1 as {name}_slot"
        for name in LANDING_COLUMNS
    ]
    header_error = f"""
        case when header is null then 'unreadable'
             when size(header) = 0 then 'empty file'
             when size({_MISSING_COLUMNS_SQL}) > 0 then concat('missing columns: ', array_join({_MISSING_COLUMNS_SQL}, ', '))
        end as header_fault"""
    data_records = f"slice({csv_cells.split_records('text')}, if(part = 0, 2, 1), octet_length(text))"
    return (
        _parts(files)
        .selectExpr("*", header_error, "size(header) as width", *index_exprs)
        .selectExpr("*", f"posexplode_outer({data_records}) as (position, record)")
        .selectExpr("*", f"{csv_cells.cells('record')} as cells")
        .selectExpr(
            *_get_metadata_columns(files),
            "first_row",
            "is_large",
            "first_row + position as row_no",
            "coalesce(header_fault, if(position is null, 'no data rows', null)) as file_fault",
            "size(cells) > width as has_surplus",
            "header",
            "cells",
            *(f"get(cells, {name}_slot) as {name}" for name in LANDING_COLUMNS),
        )
    )


def _parse_and_cast_rows(files: DataFrame) -> DataFrame:
    null_checks = ", ".join(
        f"if({raw_name} is null, '{name}', null)"
        for name, raw_name in _LANDING_TO_RAW_COLUMNS.items()
    )
    errors_expr = (
        f"concat_ws(', ', {null_checks}, if(has_surplus, 'surplus', null)) as faults"
    )
    return conform_to_raw(_parse_rows_by_header(files)).selectExpr("*", errors_expr)


def _validate_rows(files: DataFrame) -> DataFrame:
    """Return the typed lines, each with its own validation error in ``reason``."""
    reason = "coalesce(file_fault, concat('row ', row_no, ': ', nullif(faults, ''))) as reason"
    return _parse_and_cast_rows(files).selectExpr(
        *_get_metadata_columns(files),
        "first_row",
        "is_large",
        "row_no",
        *BAR_COLUMNS,
        reason,
    )


def _propagate_file_errors(
    lines: DataFrame, lines_to_check: DataFrame, file_id_columns: list[str]
) -> DataFrame:
    """Propagate each file's first error in ``lines_to_check`` to all of its ``lines``."""
    file_key = struct(*file_id_columns)
    errors_by_file = lines_to_check.filter("reason is not null").groupBy(
        file_key.alias("faulty_file")
    )
    first_errors = errors_by_file.agg(
        expr("min_by(reason, coalesce(row_no, 0)) as first_fault")
    )
    if first_errors.isEmpty():
        return lines
    joined = lines.join(
        broadcast_if_small(first_errors), file_key == col("faulty_file"), "left"
    )
    return joined.withColumn("reason", coalesce("first_fault", "reason")).drop(
        "faulty_file", "first_fault"
    )
