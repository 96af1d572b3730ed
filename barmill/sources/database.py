"""Spark JDBC access to the SQL database tables that serve dashboards."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from barmill.sources.scratch import is_local, checkpoint_reliably

# Session settings with this prefix are passed as JDBC options (url, user, password, etc.).
SETTINGS_PREFIX = "spark.barmill.jdbc."

_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?")
_TEXT_TYPE = "varchar(4000)"
# Spark type names mapped to their standard SQL equivalents, where they differ.
_STANDARD_TYPES = {"int": "integer", "timestamp_ntz": "timestamp"}


@dataclass(frozen=True)
class Constraints:
    """Table constraints and indexes. ``widths`` gives each string column's maximum length in code points."""

    primary_key: str
    unique: Sequence[str]
    indexed: Sequence[str]
    widths: Mapping[str, int]
    nullable: Collection[str] = ()


class Database:
    """A JDBC database, accessed by at most ``connections`` concurrent tasks."""

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], connections: int = 8
    ) -> None:
        self._spark = spark
        self._options = {"batchsize": "10000", "fetchsize": "10000", **options}
        self._connections = connections
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            options["url"]
        )

    @staticmethod
    def is_named(spark: SparkSession) -> bool:
        """Return whether the session has a JDBC URL configured."""
        return spark.conf.get(f"{SETTINGS_PREFIX}url", None) is not None

    @classmethod
    def from_settings(
        cls, spark: SparkSession, embedded_db_name: str = "barmill"
    ) -> Database:
        """Return the database configured in the session, falling back to embedded in-memory Derby in local mode."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if cls.is_named(spark):
            return cls(spark, options)
        if not is_local(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url: executors cannot see an in-process database"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, {"url": f"jdbc:derby:memory:{embedded_db_name};create=true"})

    def create(self, table: str, schema: StructType, constraints: Constraints) -> None:
        """Create the table ``namespace.name`` with its keys and indexes if missing, creating the namespace as needed."""
        namespace, _, name = _validate_table_name(table).partition(".")
        quote = self._dialect.quoteIdentifier
        with self._transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            if metadata.getTables(
                None, normalize_case(namespace), normalize_case(name), None
            ).next():
                return
            if not metadata.getSchemas(None, normalize_case(namespace)).next():
                statement.executeUpdate(f"create schema {namespace}")
            statement.executeUpdate(
                f"create table {table} ({', '.join(self._definitions(schema, constraints))})"
            )
            for column in constraints.indexed:
                statement.executeUpdate(
                    f"create index {name}_by_{column} on {table} ({quote(column)})"
                )

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        with self._transaction() as statement:
            return int(
                _fetch_first_row(
                    statement, f"select count(*) from {_validate_table_name(table)}"
                )[0]
            )

    def dump(self, table: str, df: DataFrame) -> None:
        """Drop and reload a table without constraints or length limits. Unlike :meth:`replace`, this is not atomic."""
        writer = df.write.format("jdbc").options(
            **self._options, dbtable=_validate_table_name(table)
        )
        writer.option("numPartitions", self._connections).save(mode="overwrite")

    def replace(self, table: str, df: DataFrame) -> int:
        """Atomically overwrite ``table`` with ``df``, creating it if needed, and return the row count.

        Tasks write to a staging table in parallel, then a single transaction replaces the target rows, so a
        failed load preserves the existing data. Staged rows carry a unique tag so they can be deduplicated
        if a task is retried because its executor was lost after committing.
        """
        staging_table = f"{_validate_table_name(table)}_{uuid.uuid4().hex[:8]}"
        tagged_df = checkpoint_reliably(df).selectExpr(
            "*", "monotonically_increasing_id() as row_tag"
        )
        expected_count = tagged_df.count()
        columns = ", ".join(self._dialect.quoteIdentifier(name) for name in df.columns)
        self._write(df.limit(0), table, "ignore")
        self._write(tagged_df.limit(0), staging_table, "errorifexists")
        try:
            self._write(tagged_df, staging_table, "append")
            with self._transaction() as statement:
                (staged_count,) = _fetch_first_row(
                    statement, f"select count(*) from {staging_table}"
                )
                source = (
                    staging_table
                    if int(staged_count) == expected_count
                    else f"(select distinct * from {staging_table}) once"
                )
                statement.executeUpdate(f"delete from {table}")
                inserted_count = statement.executeUpdate(
                    f"insert into {table} ({columns}) select {columns} from {source}"
                )
                if inserted_count != expected_count:
                    raise RuntimeError(
                        f"{table} would get {inserted_count} rows instead of {expected_count}"
                    )
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"drop table {staging_table}")
        return expected_count

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the date or numeric column ``split_by``."""
        column = self._dialect.quoteIdentifier(split_by)
        with self._transaction() as statement:
            lower_bound, upper_bound = _fetch_first_row(
                statement,
                f"select min({column}), max({column}) from {_validate_table_name(table)}",
            )
        reader = self._spark.read.format("jdbc").options(**self._options, dbtable=table)
        if lower_bound != upper_bound:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self._connections,
            )
        return reader.option("preferTimestampNTZ", True).load()

    def _definitions(
        self, schema: StructType, constraints: Constraints
    ) -> Iterator[str]:
        """Yield column and key DDL. Derby measures strings in UTF-16 code units and space-pads them in comparisons."""
        quote = self._dialect.quoteIdentifier
        is_derby = self._options["url"].startswith("jdbc:derby:")
        unique_columns = [quote(name) for name in constraints.unique]
        for column in schema:
            sql_type = column.dataType.simpleString()
            if sql_type == "string":
                sql_type = f"varchar({constraints.widths[column.name] * (2 if is_derby else 1)})"
            null_clause = "" if column.name in constraints.nullable else " not null"
            yield f"{quote(column.name)} {_STANDARD_TYPES.get(sql_type, sql_type)}{null_clause}"
        for name in constraints.unique:
            if is_derby and name in constraints.widths:
                unique_columns.append(quote(f"{name}_length"))
                yield f"{unique_columns[-1]} generated always as (length({quote(name)}))"
        yield f"primary key ({quote(constraints.primary_key)})"
        yield f"unique ({', '.join(unique_columns)})"

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").options(**self._options, dbtable=table)
        string_columns = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, StringType)
        ]
        if string_columns:
            writer = writer.option(
                "createTableColumnTypes",
                ", ".join(f"{name} {_TEXT_TYPE}" for name in string_columns),
            )
        writer.option("numPartitions", self._connections).save(mode=mode)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement using Spark's connection factory. Commit on success and roll back on error."""
        jvm = self._spark._jvm
        settings = jvm.PythonUtils.toScalaMap({**self._options, "dbtable": "unused"})
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _fetch_first_row(statement, query: str) -> list[str | None]:
    result = statement.executeQuery(query)
    result.next()
    return [
        result.getString(i + 1) for i in range(result.getMetaData().getColumnCount())
    ]


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"{table!r} is not a plain table name")
    return table
