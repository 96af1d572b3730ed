"""Identify new, duplicate and conflicting bars when loading landing files into the raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmill.operators.joins import broadcast_if_small, find_new_date_sets
from barmill.operators.keys import first_per_key
from barmill.operators.landing import get_file_id_columns, summarize_file_validation
from barmill.schemas import BAR_COLUMNS, BAR_KEY

ORDER_BY_NAME = ("file_name",)
ORDER_BY_ARRIVAL = ("arrived_at", "file_name")


def find_new_bars(
    incoming: DataFrame,
    stored: DataFrame,
    file_order: Sequence[str] = ORDER_BY_NAME,
    buckets: int | None = None,
) -> DataFrame:
    """Return the bars to append. First write wins: a stored bar, then the first file, then its first line.

    Most lines duplicate stored dates, so new dates are found first, per bucket and using only the keys,
    and all other lines are dropped before deduplication. The dropped lines are never shuffled as long as
    the per-symbol sets of new dates are small enough to broadcast.
    """
    new_date_sets = find_new_date_sets(
        incoming, stored, "symbol", buckets
    ).withColumnRenamed("symbol", "new_symbol")
    is_new = expr("symbol = new_symbol and array_contains(new_days, trade_date)")
    candidates = incoming.join(broadcast_if_small(new_date_sets), is_new, "left_semi")
    return first_per_key(candidates, BAR_KEY, [*file_order, "row_no"])


def summarize_load(lines: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return each file's identifying columns, validation result, and ``inserted`` and ``skipped`` bar counts."""
    file_id_columns = get_file_id_columns(lines)
    inserted = new_bars.groupBy(*file_id_columns).count()
    count_exprs = (
        "coalesce(count, 0) as inserted",
        "bars - coalesce(count, 0) as skipped",
    )
    return (
        summarize_file_validation(lines)
        .join(inserted, file_id_columns, "left")
        .selectExpr(*file_id_columns, "status", "reason", *count_exprs)
    )


def find_conflicting_closes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stored bars whose close differs from an incoming line's, with the last conflicting line."""
    # Pre-aggregate by close so that a heavily duplicated date sends few rows to the join.
    incoming_closes = incoming.groupBy(
        *BAR_KEY, expr("close_price as offered_close")
    ).agg(
        expr("count(*) as lines"), expr("max(struct(file_name, row_no)) as last_line")
    )
    return (
        # Force a sort-merge join: Spark would estimate size from the compressed files and broadcast too much.
        incoming_closes.hint("merge")
        .join(stored.selectExpr(*BAR_KEY, "close_price as stored_close"), BAR_KEY)
        .filter("offered_close != stored_close")
        .groupBy(*BAR_KEY, "stored_close")
        .agg(
            expr("max_by(offered_close, last_line) as offered_close"),
            expr("max(last_line.file_name) as file_name"),
            expr("sum(lines) as differing_lines"),
        )
    )


def deduplicate_bar_versions(incoming: DataFrame) -> DataFrame:
    """Return each distinct bar version with its number of ``copies`` and the first and last file containing it."""
    return incoming.groupBy(*BAR_COLUMNS).agg(
        expr("count(*) as copies"),
        expr("min(file_name) as first_file"),
        expr("max(file_name) as last_file"),
    )
