"""Incremental merge jobs that update a table by rewriting only the affected periods.

Each merge is a single commit and is idempotent. Merged marts match a full refresh
in all business columns; ids stay unique but only follow the sort order again
after the next full refresh.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from barmill.functions.dates import month_start, timestamp_ntz_literal
from barmill.operators.changes import (
    merge_bar_corrections,
    compute_daily_upserts,
    select_with_lookback,
    compute_monthly_upserts,
    find_incomplete_lookbacks,
)
from barmill.operators.joins import repartition_by_bucket
from barmill.operators.numbering import generate_unique_ids
from barmill.schemas import BAR_COLUMNS, BAR_KEY
from barmill.sources.bucketed import BucketedTable
from barmill.sources.layout import month_number_sql
from barmill.sources.scratch import checkpoint_reliably
from barmill.sources.table import Table
from barmill.sources.versions import Commit

CORRECTED_BARS_SCHEMA = (
    "change_type string, trade_date date, symbol string, company_name string, open_price decimal(15,4), "
    "high_price decimal(15,4), low_price decimal(15,4), close_price decimal(15,4), volume bigint, "
    "known_at timestamp_ntz"
)
# Enough calendar days to fill the long window for a symbol that trades every session.
_WARM_UP_DAYS = 50


def merge_daily(
    mart: BucketedTable, new_bars: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert new and late-arriving bars into the daily mart, recompute subsequent rows, and return the changes."""
    base_commit = mart.head()
    changes = checkpoint_reliably(
        compute_daily_upserts(_read_context_rows(mart, base_commit, new_bars), new_bars)
    )
    _upsert(mart, base_commit, changes, run_time)
    return changes


def merge_monthly(
    mart: BucketedTable, all_bars: DataFrame, new_bars: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the symbol-months affected by ``new_bars`` and return the changes.

    ``all_bars`` must contain every bar for those symbol-months.
    """
    base_commit = mart.head()
    existing_rows = mart.near(new_bars.select("symbol", month_start()), base_commit)
    changes = checkpoint_reliably(
        compute_monthly_upserts(existing_rows, all_bars, new_bars)
    )
    _upsert(mart, base_commit, changes.filter("differs"), run_time)
    return changes.drop("differs")


def merge_corrections(
    path: str, raw_bars: DataFrame, quotes: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Maintain a copy of the raw bars at ``path``, updated with the vendor's latest version of each bar.

    Corrections from earlier merges are preserved. Returns the table, where ``change_type`` records
    how this merge affected each bar.
    """
    table = Table(raw_bars.sparkSession, path, CORRECTED_BARS_SCHEMA, BAR_KEY)
    base_commit = table.head()
    existing_bars = table.read(base_commit).drop("change_type")
    new_bars = raw_bars.selectExpr(*BAR_COLUMNS, "ingested_at as known_at").join(
        existing_bars, BAR_KEY, "left_anti"
    )
    table.replace(
        merge_bar_corrections(existing_bars.unionByName(new_bars), quotes, watchlist),
        after=base_commit,
    )
    return table.read()


def _read_context_rows(
    mart: BucketedTable, base_commit: Commit, new_bars: DataFrame
) -> DataFrame:
    """Read the existing rows that the new bars' metrics depend on or affect.

    Most are in the months starting shortly before the earliest new bar. Older months are scanned only for
    symbols whose lookback is incomplete in that range, such as newly listed or halted ones.
    """
    num_buckets = mart.layout(base_commit).buckets
    months = mart.extent(base_commit).months

    def read_symbol_rows(symbols: DataFrame, scan_months: list[int]) -> DataFrame:
        return select_with_lookback(
            mart.near(symbols, base_commit, scan_months),
            repartition_by_bucket(symbols, "symbol", num_buckets),
        )

    affected_symbols = checkpoint_reliably(
        new_bars.groupBy("symbol").agg(expr("min(trade_date) as since"))
    )
    first_month = (
        affected_symbols.selectExpr(
            month_number_sql(f"date_sub(min(since), {_WARM_UP_DAYS})")
        ).first()[0]
        or 0
    )
    recent_rows = read_symbol_rows(
        affected_symbols, [month for month in months if month >= first_month]
    )
    older_months = [month for month in months if month < first_month]
    if not older_months:
        return recent_rows
    recent_rows = checkpoint_reliably(recent_rows)
    return recent_rows.union(
        read_symbol_rows(
            checkpoint_reliably(
                find_incomplete_lookbacks(affected_symbols, recent_rows)
            ),
            older_months,
        )
    )


def _upsert(
    mart: BucketedTable, base_commit: Commit, changes: DataFrame, run_time: datetime
) -> None:
    if not changes.isEmpty():
        audit_columns = {
            "id": coalesce(
                "id",
                generate_unique_ids(changes, above=mart.extent(base_commit).highest_id),
            ),
            "transformed_at": timestamp_ntz_literal(run_time),
        }
        mart.upsert(
            changes.withColumns(audit_columns), after=base_commit, built_from=None
        )
