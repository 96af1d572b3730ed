"""Tests that the load job does minimal work for rows whose keys are already stored."""

from __future__ import annotations

from barmill.functions import csv_cells
from barmill.operators.landing import cached_lines, validate_lines
from barmill.operators.loading import find_new_bars
from tests.comparing import assert_same_rows
from tests.executed import executed_nodes
from tests.rows import (
    RUN_TIME,
    make_bars_df,
    make_csv_line,
    csv_text,
    make_input_df,
    series,
    collect_tuples,
)


def test_existing_keys_are_filtered_before_sort_or_shuffle(spark, capsys):
    incoming_df = make_bars_df(
        spark, series("AAA", [1, 2, 3]), series("AAA", [4, 5, 6]), series("NEW", [7])
    )
    lines_df = incoming_df.selectExpr("*", "'A_raw_1.csv' as file_name", "id as row_no")
    new_bars_df = find_new_bars(lines_df, make_bars_df(spark, series("AAA", [9, 9])))
    new_bars_df.explain()
    _, join_node, upstream_plan = capsys.readouterr().out.partition("BroadcastHashJoin")
    assert (
        join_node and "Sort" not in upstream_plan and "- Exchange" not in upstream_plan
    )
    assert collect_tuples(new_bars_df, "symbol", "close_price") == [
        ("AAA", 3),
        ("NEW", 7),
    ]


def test_cached_lines_propagates_first_error_per_file_without_sort(spark):
    valid_line = make_csv_line("AAA", "2025-03-03", 5)
    invalid_line = make_csv_line("AAA", "2025-03-04", "none")
    texts = [
        csv_text(valid_line),
        csv_text(valid_line, invalid_line, invalid_line),
        csv_text(),
        "",
    ]
    files_df = make_input_df(
        spark,
        "landing_files",
        [(f"A_raw_{n}.csv", None, text) for n, text in enumerate(texts)],
    )
    with executed_nodes(spark) as nodes, cached_lines(files_df) as lines_df:
        actual = lines_df.toArrow()
    assert not any(node.startswith("Window") for node in nodes)
    assert actual["reason"].to_pylist().count("row 2: close") == 3
    assert_same_rows(actual, validate_lines(files_df))


def test_unquoted_csv_is_split_without_record_regex(spark, monkeypatch):
    monkeypatch.setattr(csv_cells, "RECORD", "matches nothing")
    files_df = make_input_df(
        spark, "landing_files", [("A_raw_1.csv", RUN_TIME, "\na,b\n\n,\n \nc")]
    )
    assert files_df.selectExpr(csv_cells.split_records("csv_text")).first()[0] == [
        "a,b",
        ",",
        " ",
        "c",
    ]


def test_volume_parsing_is_consistent_across_formats(spark):
    expected_volumes = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "1" * 19: int("1" * 19),
        "7.9": 7,
        "-7": -7,
        "": None,
    }
    fields_df = spark.createDataFrame(
        [(field,) for field in expected_volumes], "cell string"
    )
    assert (
        dict(collect_tuples(fields_df, "cell", csv_cells.as_volume("cell")))
        == expected_volumes
    )
