"""Tests for landing file CSV parsing and landing zone storage. The corrupt inputs are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from barmill.operators.landing import (
    filter_accepted_bars,
    find_invalid_rows,
    summarize_file_validation,
    validate_headers,
    validate_lines,
    parse_text_rows,
)
from barmill.plans.landing_care import archive_landing, quarantine_invalid_rows
from barmill.sources.inputs import Inputs
from barmill.sources.landing import LandingZone, read_landing
from tests.comparing import assert_same_rows
from tests.rows import (
    CSV_HEADER,
    make_csv_line,
    csv_text,
    make_input_df,
    collect_tuples,
)


def files(spark, *texts: str):
    rows = [
        (f"{i:03d}_raw_x.csv", datetime(2025, 1, 1), text)
        for i, text in enumerate(texts)
    ]
    return make_input_df(spark, "landing_files", rows).drop("arrived_at")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text(alphabet='a,,""\n\r é\\', max_size=30), min_size=40, max_size=60)
)
def test_parsed_fields_match_python_csv_module(spark, bodies):
    expected = [
        (f"{i:03d}_raw_x.csv", row_no, fields)
        for i, body in enumerate(bodies)
        for row_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(body, newline=""))), start=1
        )
    ]
    invalid_df = find_invalid_rows(
        files(spark, *(f"{CSV_HEADER}\n{body}" for body in bodies))
    )
    assert collect_tuples(invalid_df, "file_name", "row_no", "cells") == expected


def test_chunked_read_matches_whole_file_read(spark, landing):
    lines = [make_csv_line(f"S{n}", "2024-01-02", 1) for n in range(30)]
    multiline_record = '2024-01-02,Q,"Café ""A"",\r\nand B",1,1,1,1,1'
    texts = {
        "sound": "\ufeff"
        + "\r\n\n".join([CSV_HEADER, *lines, *[multiline_record] * 20]),
        "late_faults": csv_text(*lines, "x", *lines, "y"),
        "open_quote": csv_text(*lines, '"x', *lines),
        "no_rows": CSV_HEADER + "\n" * 200,
        "blank": "\n" * 200,
    }
    for name, text in texts.items():
        (landing / f"{name}_raw_1.csv").write_bytes(text.encode())
    landing_zone = LandingZone(spark, str(landing))
    listing_df = landing_zone.listing().drop("arrived_at")
    whole_df = landing_zone.texts(listing_df)
    chunked_df = landing_zone.texts(listing_df, max_file_bytes=101)

    actual = validate_lines(chunked_df).collect()
    assert sum(line.reason is None for line in actual) == 50
    assert sorted(actual, key=repr) == sorted(
        validate_lines(whole_df).collect(), key=repr
    )
    assert sorted(validate_headers(chunked_df).collect()) == sorted(
        validate_headers(whole_df).collect()
    )


def test_parses_numeric_boundary_values(spark):
    cases = {
        ("1e-999999999", "0.99999999999999999999999"): ("0", 0),
        ("0e99", "-9223372036854775808.9"): ("0", -(2**63)),
        ("+5.", " 1e3\t"): ("5", 1000),
        ("1.00004999999999999999999999999999999999999999", "-0.9"): ("1", 0),
    }
    text = csv_text(*(make_csv_line("AAA", "2024-01-02", *fields) for fields in cases))
    actual = collect_tuples(
        filter_accepted_bars(validate_lines(files(spark, text))),
        "row_no",
        "close_price",
        "volume",
    )
    assert [row[1:] for row in actual] == [
        (Decimal(close), volume) for close, volume in cases.values()
    ]


def test_large_unterminated_quoted_field_is_read_to_eof(spark):
    text = (
        csv_text(*[make_csv_line("AAA", "2024-01-02", 1)] * 20_000)
        + '"'
        + 'x,""\n' * 100_000
    )
    assert collect_tuples(
        find_invalid_rows(files(spark, text)), "row_no", "length(cells[0])"
    ) == [(20_001, 400_000)]


def test_file_split_across_tasks_keeps_file_level_numbering_and_rejection(spark):
    lines = [
        make_csv_line("AAA", "2024-01-02", 1, volume=n, company='"two\nlines"') + "\r\n"
        for n in range(1, 35_001)
    ]
    corrupted_lines = [*lines[:19_999], "nonsense", *lines[19_999:], "more nonsense"]
    validated_df = validate_lines(
        files(
            spark,
            csv_text(*lines),
            csv_text(*corrupted_lines),
            csv_text(lines[0]),
            "\n" * 2**21,
        )
    )
    assert collect_tuples(
        summarize_file_validation(validated_df), "bars", "left(reason, 15)"
    ) == [
        (0, "empty file"),
        (0, "row 20000: date"),
        (1, None),
        (35_000, None),
    ]
    assert filter_accepted_bars(validated_df).filter("row_no != volume").isEmpty()


def test_landing_zone_round_trip_preserves_names_and_contents(
    spark, awkward_dir, landing
):
    source_df = Inputs(spark, awkward_dir).landing_files.drop("arrived_at")
    assert (
        LandingZone(spark, str(landing)).drop(source_df)
        == source_df.count()
        == len(list(landing.glob("inbox/*/*")))
    )
    reloaded_df = read_landing(spark, str(landing))
    assert_same_rows(validate_headers(reloaded_df), validate_headers(source_df))
    assert_same_rows(
        parse_text_rows(reloaded_df).drop("path"), parse_text_rows(source_df)
    )


def test_publish_is_idempotent_on_task_retry(spark, landing):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss")

    def inject_task_failure(written_df):
        return written_df.mapInArrow(fail_first_attempt, written_df.schema)

    assert (
        LandingZone(spark, str(landing))
        .publish("today", files(spark, "one", "two", "three"), inject_task_failure)
        .count()
        == 3
    )
    assert sorted(
        path.read_text() for path in landing.glob("runs/today/*/files/*/*")
    ) == ["one", "three", "two"]


def test_quarantine_preserves_original_fields(spark, tmp_path):
    text = csv_text(
        make_csv_line("AAA", "2024-01-02", 1),
        make_csv_line("AAA", "2024-01-03", "halted", volume="1,2"),
    )
    (row,) = quarantine_invalid_rows(files(spark, text), str(tmp_path)).collect()
    assert (row.row_no, row.faults, row.cells[-3:]) == (
        2,
        ["close", "surplus"],
        ["halted", "1", "2"],
    )


def test_archive_reports_rejected_files(spark, tmp_path):
    valid_csv = csv_text(
        make_csv_line("AAA", "2024-01-02", "1.5"),
        make_csv_line("AAA", "2024-01-02", "1.50"),
    )
    archive = archive_landing(
        files(spark, valid_csv, CSV_HEADER, valid_csv), str(tmp_path)
    )
    assert collect_tuples(archive.bars, "copies", "first_file", "last_file") == [
        (4, "000_raw_x.csv", "002_raw_x.csv")
    ]
    assert collect_tuples(archive.rejected_files) == [("001_raw_x.csv", "no data rows")]
