"""Partitioned, bucketed tables whose read and write costs scale with the months and symbols accessed."""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    expr,
    lit,
    pmod,
)
from pyspark.sql.types import DecimalType, LongType, StructType

from barmill.session import overridden
from barmill.sources.layout import TableStats, PartitionLayout, month_number_sql
from barmill.sources.storage import HadoopFolder
from barmill.sources.table import Table, Validation
from barmill.sources.versions import Commit

# A write rebuckets the whole table once the target bucket count reaches this multiple of the current count.
_RELAYOUT_GROWTH_FACTOR = 4
_PERIOD_PATH_PREFIX = "/period="
# Let each task keep a file open per period and bucket, which avoids sorting rows by those columns.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Force bucketed scans; by default Spark only uses them for joins, windows and aggregations.
_BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


class BucketedTable(Table):
    """A table with a size-based :mod:`~barmill.sources.layout`, bucketed by its first key column by default.

    Each commit lists the folders of every period partition. Appends add folders and upserts rewrite the affected
    partitions (copy-on-write), so reads are always plain scans. Writes evaluate ``df`` more than once. A ``unique``
    table also rejects duplicate keys; passing ``vetted=True`` skips all validation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        dated_by: str,
        bucketed_by: Sequence[str] = (),
        unique: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, key)
        self.dated_by = dated_by
        self._bucketed_by = list(bucketed_by or key[:1])
        self._unique = unique

    def extent(self, commit: Commit | None = None) -> TableStats:
        month_counts, highest_id = (commit or self.head()).notes.get("extent", ({}, 0))
        return TableStats(
            Counter(
                {int(month): row_count for month, row_count in month_counts.items()}
            ),
            highest_id,
        )

    def layout(self, commit: Commit | None = None) -> PartitionLayout:
        commit = commit or self.head()
        return (
            PartitionLayout(*commit.notes["layout"])
            if _get_versions_by_period(commit.folders)
            else PartitionLayout.fitting(self.extent(commit))
        )

    def read(
        self, commit: Commit | None = None, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as of ``commit`` (the latest by default), optionally filtered to ``months``."""
        commit = commit or self.head()
        layout, versions_by_period = self.layout(commit), _get_versions_by_period(
            commit.folders
        )
        if months is not None:
            versions_by_period = {
                period: versions_by_period[period]
                for period in set(map(layout.period_of, months))
                & versions_by_period.keys()
            }
        external_folders = _get_external_folders(commit.folders)
        df = (
            self.spark.sql(self._bucketed_select(versions_by_period, layout.buckets))
            if versions_by_period
            else self.scan(external_folders)
        )
        if versions_by_period and external_folders:
            df = df.union(self.scan(external_folders))
        return (
            df
            if months is None
            else df.filter(
                f"{month_number_sql(self.dated_by)} in ({_to_sql_list(months)})"
            )
        )

    def lookup(
        self, symbol: str | None = None, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Return the current rows filtered by symbol, inclusive date range, or both."""
        head, (first_month, last_month) = self.head(), (
            day.year * 100 + day.month for day in (first, last)
        )
        df = self.read(
            head,
            [
                month
                for month in self.extent(head).months
                if first_month <= month <= last_month
            ],
        )
        df = df.filter(f"date({self.dated_by}) between date'{first}' and date'{last}'")
        return df if symbol is None else df.filter(col(self.key[0]) == symbol)

    def near(
        self, batch_df: DataFrame, commit: Commit, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read stored rows that may match the batch's symbols within ``months`` (the batch's months by default).

        If the batch has fewer symbols than the table has buckets, a symbol filter is added to enable bucket pruning.
        """
        symbol_column = self.key[0]
        months_expr = (
            collect_set(expr(month_number_sql(self.dated_by)))
            if months is None
            else lit(None)
        )
        symbol_count, batch_months = batch_df.agg(
            approx_count_distinct(symbol_column, rsd=0.2), months_expr
        ).first()
        df = self.read(commit, batch_months if months is None else months)
        if symbol_count >= self.layout(commit).buckets:
            return df
        return df.filter(
            col(symbol_column).isin(
                [
                    symbol
                    for (symbol,) in batch_df.select(symbol_column).distinct().collect()
                ]
            )
        )

    def adopt(self, parquet_path: str, vetted: bool = False) -> BucketedTable:
        """Create a table from existing Parquet files, which are referenced until compaction and never modified."""
        uri = HadoopFolder(self.spark, parquet_path).uri
        df = self.scan([uri])
        if not vetted:
            self._conformed(df).write.format("noop").mode("overwrite").save()
            self._refuse_repeats(df)
        self._commit(
            Commit(),
            {"extent": _serialize_extent(TableStats.of(df, self.dated_by))},
            folders=[uri],
        )
        return self

    def replace(
        self,
        df: DataFrame,
        after: Commit | None = None,
        validate: Validation | None = None,
        placed_for: PartitionLayout | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the table with ``df``.

        If ``df`` is already partitioned by bucket for the ``placed_for`` layout, it is read once and keeps its order.
        """
        df = self._conformed(df)
        self._refuse_repeats(df)
        layout = placed_for or PartitionLayout.fitting(TableStats.of(df, self.dated_by))
        is_prepartitioned = placed_for is not None
        self._store(
            df,
            after or self.head(),
            notes,
            layout,
            validate=validate,
            placed=is_prepartitioned,
            in_order=is_prepartitioned,
        )

    def append(
        self,
        df: DataFrame,
        after: Commit | None = None,
        vetted: bool = False,
        **notes: Any,
    ) -> None:
        """Append rows for any date, adding one folder to each affected period partition."""
        after = after or self.head()
        df = self._conformed(df, checked=not vetted)
        if self._unique and not vetted:
            self._refuse_repeats(df, self.near(df, after))
        batch_stats = TableStats.of(df, self.dated_by)
        layout = self._layout_with(batch_stats, after)
        if layout == self.layout(after) or not _get_versions_by_period(after.folders):
            self._store(df, after, notes, layout, replaced=set(), extent=batch_stats)
        else:
            self._store(self.read(after).union(df), after, notes, layout)

    def upsert(
        self,
        df: DataFrame,
        after: Commit | None = None,
        old: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Upsert ``df`` by key, also deleting existing rows whose keys appear in ``old``."""
        after = after or self.head()
        df = self._conformed(df)
        keys_df = (
            df.select(*self.key)
            if old is None
            else df.select(*self.key).union(old.select(*self.key))
        )
        affected_stats = TableStats.of(keys_df, self.dated_by)
        layout = self._layout_with(affected_stats, after)
        is_partial_rewrite = layout == self.layout(after) and not _get_external_folders(
            after.folders
        )
        periods = (
            set(map(layout.period_of, affected_stats.months))
            if is_partial_rewrite
            else None
        )
        unchanged_df = self._read_periods(after, periods).join(
            keys_df, self.key, "left_anti"
        )
        self._store(
            df.unionByName(unchanged_df), after, notes, layout, replaced=periods
        )

    def compact(self, max_folders: int = 1) -> None:
        """Compact periods with more than ``max_folders`` folders, or the whole table if its layout must change.

        Buckets that are preserved or subdivided are rewritten by the task that reads them, avoiding a shuffle.
        """
        head = self.head()
        layout = self.layout(head)
        target_layout = PartitionLayout.fitting(self.extent(head))
        fragmented_periods = {
            period
            for period, versions in _get_versions_by_period(head.folders).items()
            if len(versions) > max_folders
        }
        with overridden(self.spark, _BUCKETED_SCAN_CONF):
            if (
                _get_external_folders(head.folders)
                or target_layout.buckets != layout.buckets
            ):
                can_split_buckets = (
                    not _get_external_folders(head.folders)
                    and target_layout.buckets % layout.buckets == 0
                )
                self._store(
                    self.read(head),
                    head,
                    {},
                    target_layout,
                    extent=self.extent(head),
                    placed=can_split_buckets,
                )
            elif fragmented_periods:
                self._store(
                    self._read_periods(head, fragmented_periods),
                    head,
                    {},
                    layout,
                    replaced=fragmented_periods,
                    placed=True,
                )

    def as_sql(self) -> str:
        head = self.head()
        versions_by_period = _get_versions_by_period(head.folders)
        bucketed_selects = (
            [self._bucketed_select(versions_by_period, self.layout(head).buckets)]
            if versions_by_period
            else []
        )
        return " union all ".join(
            [*self._selects(_get_external_folders(head.folders)), *bucketed_selects]
        )

    def _read_periods(self, commit: Commit, periods: set[int] | None) -> DataFrame:
        if periods is None:
            return self.read(commit)
        period_of = self.layout(commit).period_of
        return self.read(
            commit,
            [
                month
                for month in self.extent(commit).months
                if period_of(month) in periods
            ],
        )

    def _layout_with(self, batch_stats: TableStats, after: Commit) -> PartitionLayout:
        layout = self.layout(after)
        target_layout = PartitionLayout.fitting(self.extent(after).plus(batch_stats))
        return (
            layout
            if _get_versions_by_period(after.folders)
            and target_layout.buckets < _RELAYOUT_GROWTH_FACTOR * layout.buckets
            else target_layout
        )

    def _refuse_repeats(
        self, df: DataFrame, existing_df: DataFrame | None = None
    ) -> None:
        if not self._unique:
            return
        keys_df = df.selectExpr(*self.key, "true as is_new")
        if existing_df is not None:
            keys_df = keys_df.union(existing_df.selectExpr(*self.key, "false"))
        flagged_keys_df = keys_df.groupBy(*self.key).agg(
            expr("count(*) > 1 and bool_or(is_new) as repeats")
        )
        if duplicate_key := flagged_keys_df.filter("repeats").drop("repeats").first():
            raise ValueError(
                f"the rows for {self.folder.uri} repeat a key: {duplicate_key}"
            )

    def _store(
        self,
        df: DataFrame,
        after: Commit,
        notes: dict[str, Any],
        layout: PartitionLayout,
        replaced: set[int] | None = None,
        extent: TableStats | None = None,
        validate: Validation | None = None,
        placed: bool = False,
        in_order: bool = False,
    ) -> None:
        """Write and commit ``df``, overwriting the ``replaced`` periods (the whole table by default).

        If ``extent`` is omitted, the statistics are computed from the written files.
        """
        version = self.folder.new_name(after)
        self._write(df, version, layout, placed, in_order)
        if validate:
            validate(self.scan([version]).select(*self.schema.names))
        extent = extent or TableStats.of(self.scan([version]), self.dated_by)
        folders = [
            f"{version}/{period}"
            for period in self.folder.matching(f"{version}{_PERIOD_PATH_PREFIX}*")
        ]
        if replaced is not None:
            month_counts, highest_id = self.extent(after)
            retained_counts = Counter(
                {
                    month: month_counts[month]
                    for month in month_counts
                    if layout.period_of(month) not in replaced
                }
            )
            replaced_suffixes = tuple(
                f"{_PERIOD_PATH_PREFIX}{period}" for period in replaced
            )
            extent = extent.plus(TableStats(retained_counts, highest_id))
            folders = [
                *(
                    folder
                    for folder in after.folders
                    if not folder.endswith(replaced_suffixes)
                ),
                *folders,
            ]
        self._commit(
            after,
            {**notes, "extent": _serialize_extent(extent), "layout": list(layout)},
            folders=folders,
        )

    def _write(
        self,
        df: DataFrame,
        version: str,
        layout: PartitionLayout,
        placed: bool,
        in_order: bool,
    ) -> None:
        """Write via a temporary catalog table, as bucketing requires. It is external, so dropping it keeps the files."""
        df = df.selectExpr(
            *self.schema.names, f"{layout.period(self.dated_by)} as period"
        )
        if not placed:
            bucket = pmod(F.hash(*self._bucketed_by), lit(layout.buckets))
            df = (
                df.withColumn("bucket", bucket)
                .hint("rebalance", "period", "bucket")
                .drop("bucket")
            )
        temp_table = f"barmill_writing_{uuid.uuid4().hex}"
        writer = df.write.partitionBy("period").bucketBy(
            layout.buckets, self._bucketed_by
        )
        # Ids, prices and volumes have high cardinality, so dictionary encoding is not worth the cost.
        numeric_columns = (
            column.name
            for column in self.schema
            if isinstance(column.dataType, (DecimalType, LongType))
        )
        writer = writer.options(
            **{
                f"parquet.enable.dictionary#{column}": "false"
                for column in numeric_columns
            }
        )
        if not in_order:
            writer = writer.sortBy(self.key)
        try:
            with overridden(
                df.sparkSession, _CONCURRENT_WRITERS_CONF if in_order else {}
            ):
                writer.saveAsTable(
                    temp_table, "parquet", path=self.folder.path(version)
                )
        finally:
            df.sparkSession.sql(f"drop table if exists {temp_table}")

    def _bucketed_select(
        self, versions_by_period: dict[int, list[str]], num_buckets: int
    ) -> str:
        """Register folders as catalog table partitions so Spark knows their bucketing, and return a query over them."""
        columns = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}"
            for column in self.schema
        )
        table_ddl = (
            f"({columns}, period int, version string) using parquet partitioned by (period, version) "
            f"clustered by ({', '.join(self._bucketed_by)}) into {num_buckets} buckets location {_quote_sql_string(self.folder.uri)}"
        )
        catalog_table = (
            f"default.barmill_{hashlib.sha256(table_ddl.encode()).hexdigest()[:24]}"
        )
        partition_specs = []
        periods_by_version = defaultdict(list)
        for period, versions in versions_by_period.items():
            for version in versions:
                location = _quote_sql_string(
                    self.folder.path(f"{version}{_PERIOD_PATH_PREFIX}{period}")
                )
                partition_specs.append(
                    f"partition (period = {period}, version = '{version}') location {location}"
                )
                periods_by_version[version].append(period)
        self.spark.sql(f"create table if not exists {catalog_table} {table_ddl}")
        self.spark.sql(
            f"alter table {catalog_table} add if not exists {' '.join(partition_specs)}"
        )
        partition_filters = (
            f"version = '{version}' and period in ({_to_sql_list(periods)})"
            for version, periods in periods_by_version.items()
        )
        return f"select * except (period, version) from {catalog_table} where {' or '.join(partition_filters)}"


def _get_external_folders(folders: Sequence[str]) -> list[str]:
    return [folder for folder in folders if ":/" in folder]


def _get_versions_by_period(folders: Sequence[str]) -> dict[int, list[str]]:
    """Map each period to the versions that contain a folder for it."""
    versions = defaultdict(list)
    for version, _, period in (
        folder.partition(_PERIOD_PATH_PREFIX)
        for folder in folders
        if ":/" not in folder
    ):
        versions[int(period)].append(version)
    return dict(versions)


def _serialize_extent(extent: TableStats) -> list:
    return [dict(extent.months), extent.highest_id]


def _to_sql_list(numbers: Collection[int]) -> str:
    return ", ".join(map(str, sorted(numbers))) or "null"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
