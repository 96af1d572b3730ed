"""Parquet tables with schema enforcement and atomic overwrite, append and upsert."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from barmill.sources.versions import Commit, VersionedFolder

Validation = Callable[[DataFrame], None]


class Table:
    """An unpartitioned table for logs and reports. Writes enforce the schema's not-null and max-length constraints.

    The ``notes`` keyword arguments of a write are metadata that is committed with its rows
    and inherited by later commits, which lets a job track its progress. For optimistic
    concurrency control, a job that derives its rows from the table passes the commit it
    read as ``after``; the write then fails instead of overwriting a concurrent one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)

    def head(self) -> Commit:
        """Return the latest commit."""
        return self.folder.head()

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        head = self.head()
        if head.version == 0:
            self._commit(head, {})
        return self

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the snapshot at ``commit`` (default: latest). Later writes do not affect it."""
        return self.scan((commit or self.head()).folders)

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given data directories."""
        if not folders:
            return (
                self.spark.range(0)
                .selectExpr(*map(_null_column_sql, self.schema))
                .limit(0)
            )
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder.path, folders)
        )

    def replace(
        self,
        df: DataFrame,
        after: Commit | None = None,
        validate: Validation | None = None,
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        """Overwrite the table. ``validate`` receives the staged data and can raise to abort the commit."""
        after = after or self.head()
        staged_dir = self.stage(df, after, partition_by)
        if validate:
            validate(self.scan([staged_dir]))
        self._commit(after, notes, folders=[staged_dir])

    def append(self, df: DataFrame, after: Commit | None = None, **notes: Any) -> None:
        """Append rows to the table."""
        after = after or self.head()
        self.append_staged(self.stage(df, after), after, **notes)

    def stage(
        self, df: DataFrame, after: Commit, partition_by: Sequence[str] = ()
    ) -> str:
        """Write rows to a new directory that is not yet visible to readers, and return its name."""
        name = self.folder.new_name(after)
        self._conformed(df).write.parquet(
            self.folder.path(name), partitionBy=list(partition_by) or None
        )
        return name

    def append_staged(self, name: str, after: Commit, **notes: Any) -> None:
        """Commit a staged directory as an append."""
        self._commit(after, notes, folders=[*after.folders, name])

    def upsert(self, df: DataFrame, after: Commit | None = None, **notes: Any) -> None:
        """Upsert ``df`` by key, rewriting the whole table. ``df`` is evaluated twice."""
        after = after or self.head()
        unchanged_df = self.read(after).join(
            df.select(*self.key), self.key, "left_anti"
        )
        self.replace(
            unchanged_df.unionByName(self._conformed(df)).hint("rebalance"),
            after,
            **notes,
        )

    def compact(self, max_folders: int = 1) -> None:
        """Compact the table into one directory, sorted by key, if appends have created more than ``max_folders``."""
        head = self.head()
        if len(head.folders) > max_folders:
            df = self.read(head)
            self.replace(
                df.orderBy(*self.key) if self.key else df.hint("rebalance"), head
            )

    def as_sql(self) -> str:
        """Return a SQL query over the current snapshot, for use as a catalog view definition."""
        return " union all ".join(self._selects(self.head().folders))

    def _selects(self, folders: Sequence[str]) -> list[str]:
        selects = [
            f"select {', '.join(map(_null_column_sql, self.schema))} where false"
        ]
        for uri in map(self.folder.path, folders):
            # Externally written data may be missing a nullable column.
            existing_columns = self.spark.read.parquet(uri).columns
            column_exprs = (
                (
                    f"`{column.name}`"
                    if column.name in existing_columns
                    else _null_column_sql(column)
                )
                for column in self.schema
            )
            selects.append(f"select {', '.join(column_exprs)} from parquet.`{uri}`")
        return selects

    def _conformed(self, df: DataFrame, checked: bool = True) -> DataFrame:
        return df.selectExpr(
            *(_cast_column_sql(column, checked) for column in self.schema)
        )

    def _commit(self, after: Commit, notes: dict[str, Any], **changes: Any) -> None:
        schema_string = self.schema.simpleString()
        if after.notes.get("columns", schema_string) != schema_string:
            raise ValueError(
                f"{self.folder.uri} holds {after.notes['columns']}, not {schema_string}"
            )
        self.folder.publish(
            after, notes={**after.notes, **notes, "columns": schema_string}, **changes
        )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the data read back from storage."""
    table = Table(df.sparkSession, path, df.schema.toNullable())
    table.replace(df)
    return table.read()


def _null_column_sql(column: StructField) -> str:
    return f"cast(null as {column.dataType.simpleString()}) as `{column.name}`"


def _cast_column_sql(column: StructField, checked: bool) -> str:
    expr = f"cast(`{column.name}` as {column.dataType.simpleString()})"
    if checked and (max_length := column.metadata.get("max_length")):
        error_expr = (
            f"raise_error('{column.name} is longer than {max_length} characters')"
        )
        expr = f"if(length({expr}) > {max_length}, {error_expr}, {expr})"
    if checked and not column.nullable:
        expr = f"coalesce({expr}, raise_error('{column.name} must not be null'))"
    return f"{expr} as `{column.name}`"
