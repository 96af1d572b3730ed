"""Tests for table storage: writes are atomic and data files are never deleted."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from barmill.sources.bucketed import BucketedTable
from barmill.sources.scratch import CHECKPOINT_DIR_KEY, new_scratch_path
from barmill.sources.table import Table
from barmill.sources.versions import ConcurrentWriteError
from tests.rows import make_bar, make_raw_df, collect_tuples

SCHEMA = "name string, amount int, day date"


@pytest.fixture(params=["plain", "bucketed"])
def table(request, spark, tmp_path) -> Table:
    table_args = spark, str(tmp_path / "a table's folder"), SCHEMA, ["name", "day"]
    return (
        Table(*table_args)
        if request.param == "plain"
        else BucketedTable(*table_args, dated_by="day")
    )


@pytest.fixture
def rows(spark):
    def make_df(*values: tuple):
        df = spark.sql(
            f"select * from values {', '.join(map(str, values))} as t(name, amount)"
        )
        return df.selectExpr("*", "date'2024-01-02' as day")

    return make_df


def collect_amounts(df) -> list[tuple]:
    return collect_tuples(df, "name", "amount")


def test_create_makes_empty_table_with_schema_and_is_idempotent(table, rows):
    assert table.create().read().dtypes == [
        ("name", "string"),
        ("amount", "int"),
        ("day", "date"),
    ]
    assert table.read().isEmpty()
    table.append(rows(("a", 1)))
    assert collect_amounts(table.create().read()) == [("a", 1)]


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.append(rows(("b", 2)))
    table.replace(rows(("c", 3)))
    assert collect_amounts(snapshot_df) == [("a", 1)]
    assert collect_amounts(table.read()) == [("c", 3)]
    assert len(table.folder.superseded()) == 2


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_write_is_atomic_on_task_failure(spark, table, rows, write):
    table.replace(rows(("a", 1)))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "string(id) as name", "if(id = 7, raise_error('lost'), id) as amount"
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df.selectExpr("*", "date'2024-01-02' as day"))
    assert collect_amounts(table.read()) == [("a", 1)]


def test_data_failing_validation_is_not_published(table, rows):
    def fail_validation(staged_df):
        raise ValueError(f"{staged_df.count()} rows will not do")

    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="2 rows"):
        table.replace(rows(("b", 2), ("c", 3)), validate=fail_validation)
    assert collect_amounts(table.read()) == [("a", 1)]


def test_concurrent_write_from_stale_version_fails(table, rows):
    base_version = table.create().head()
    table.append(rows(("a", 1)), after=base_version)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(("a", 2)), after=base_version)
    assert collect_amounts(table.read()) == [("a", 1)]


def test_upsert_replaces_all_rows_for_key_in_dataframe_and_sql_reads(
    spark, table, rows
):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(rows(("a", 5), ("b", 6), ("b", 7)))
    table.upsert(rows(("b", 8), ("d", 9)))
    expected = [("a", 5), ("b", 8), ("c", 4), ("d", 9)]
    assert (
        collect_amounts(table.read())
        == collect_amounts(spark.sql(table.as_sql()))
        == expected
    )
    assert len(table.head().folders) == 1


def test_compaction_preserves_rows_and_metadata(table, rows):
    for amount in range(3):
        table.append(rows((f"n{amount}", amount)), origin="test")
    table.compact(max_folders=3)
    assert len(table.head().folders) == 3
    table.compact()
    assert (len(table.head().folders), table.head().notes["origin"]) == (1, "test")
    assert collect_amounts(table.read()) == [("n0", 0), ("n1", 1), ("n2", 2)]


def test_adopted_external_files_are_never_modified(spark, rows, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["name", "day"], "day"
    )
    rows(("a", 1)).write.parquet(str(tmp_path / "original"))
    files_before = {
        path: path.read_bytes() for path in (tmp_path / "original").iterdir()
    }
    table.adopt(str(tmp_path / "original")).append(rows(("b", 2)))
    assert (
        collect_amounts(table.read())
        == collect_amounts(spark.sql(table.as_sql()))
        == [("a", 1), ("b", 2)]
    )
    table.compact()
    assert collect_amounts(table.read()) == [("a", 1), ("b", 2)]
    assert {
        path: path.read_bytes() for path in (tmp_path / "original").iterdir()
    } == files_before
    assert not any("original" in uri for uri in table.folder.superseded())


def test_table_rejects_schema_mismatch(spark, table):
    table.create()
    with pytest.raises(ValueError, match="holds"):
        Table(spark, table.folder.uri, "id bigint").append(spark.range(1))


@pytest.mark.parametrize("write", ["append", "replace", "adopt"])
@pytest.mark.parametrize(
    ("change", "refusal"),
    [
        ({"close_price": None}, "close_price must not be null"),
        ({"company_name": "x" * 151}, "longer than 150"),
        ({"symbol": "BBB"}, "repeat a key"),
    ],
)
def test_raw_table_enforces_constraints(
    spark, warehouse, tmp_path, write, change, refusal
):
    invalid_input = make_raw_df(
        spark,
        [
            {**make_bar("AAA", "2024-01-02", 1), **change},
            make_bar("BBB", "2024-01-02", 1),
        ],
    )
    if write == "adopt":
        invalid_input.write.parquet(invalid_input := str(tmp_path / "faulty"))
    with pytest.raises(Exception, match=refusal):
        getattr(warehouse.raw, write)(invalid_input)
    assert warehouse.raw.read().isEmpty()


def test_raw_table_rejects_append_of_existing_key(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, [make_bar("AAA", "2024-01-02", 1)]))
    warehouse.raw.append(make_raw_df(spark, [make_bar("AAA ", "2024-01-02", 2)]))
    with pytest.raises(ValueError, match="repeat a key"):
        warehouse.raw.append(
            make_raw_df(
                spark,
                [make_bar("AAA", "2024-01-03", 3), make_bar("AAA", "2024-01-02", 4)],
            )
        )
    assert warehouse.raw.read().count() == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert new_scratch_path(
        make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"}), "work"
    ).startswith("hdfs:///shared/work-")
    with pytest.raises(RuntimeError, match="all executors"):
        new_scratch_path(make_cluster_session({}), "work")
