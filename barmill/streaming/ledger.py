"""Exactly-once quote counting under late and duplicate delivery.

This requires tracking every ``quote_id``, and ``dropDuplicates`` would keep one state row
per ID. IDs within a download are consecutive, so the ledger stores them as 64-bit bitmasks
in an append-only table. Merging the masks with bitwise OR deduplicates them, and each
micro-batch reads back only the time range that it covers on each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date

from barmill.functions.dates import time_bucket
from barmill.sources.table import Table
from barmill.streaming.runner import is_batch_committed

QUARTER_MINUTES = 15

_MAX_FOLDERS = 100
_DOWNLOAD_KEYS = ["ticker", "fetched_at", "quarter"]
_BLOCKS_SCHEMA = (
    "ticker string, fetched_at timestamp_ntz, quarter bigint, block bigint, seen bigint, marked bigint, "
    "first_marked timestamp_ntz, last_marked timestamp_ntz, deliveries bigint, batch_id bigint"
)


class QuoteLedger:
    """Quote deduplication state for one output table."""

    def __init__(self, output_table: Table) -> None:
        self._blocks = Table(
            output_table.spark,
            output_table.folder.path("ledger"),
            _BLOCKS_SCHEMA,
            ["quarter", "block"],
        )

    def record(
        self,
        quotes_df: DataFrame,
        batch_id: int,
        mark: Column | bool = False,
        margin_quarters: int = 0,
    ) -> DataFrame:
        """Record a micro-batch and return totals for downloads within ``margin_quarters`` of its 15-minute buckets.

        A download is keyed by ``ticker`` and ``fetched_at``. Its totals are ``deliveries``, distinct
        ``quotes``, previously unseen ``new_quotes``, ``marked`` quotes and their bar time range,
        and the ``first_batch`` and ``last_batch`` that contained any of its rows.
        """
        if not is_batch_committed(self._blocks, batch_id):
            self._blocks.compact(_MAX_FOLDERS)
            self._blocks.append(
                _aggregate_quote_blocks(
                    quotes_df.withColumn("is_marked", lit(mark)), batch_id
                ),
                batch_id=batch_id,
            )
        latest_blocks_df = self._blocks.scan(self._blocks.head().folders[-1:])
        daily_ranges = (
            latest_blocks_df.groupBy(to_date("fetched_at"))
            .agg(F.min("quarter"), F.max("quarter"))
            .collect()
        )
        range_predicates = (
            f"quarter between {low - margin_quarters} and {high + margin_quarters}"
            for _, low, high in daily_ranges
        )
        predicate = " or ".join(range_predicates) or "false"
        return _aggregate_download_totals(
            self._blocks.read().filter(predicate), batch_id
        )


def _aggregate_quote_blocks(quotes_df: DataFrame, batch_id: int) -> DataFrame:
    bit_expr = "shiftleft(1L, int(quote_id & 63))"
    blocks_df = quotes_df.groupBy(
        "ticker", "fetched_at", expr("shiftright(quote_id, 6) as block")
    ).agg(
        expr(f"bit_or({bit_expr}) as seen"),
        expr(f"bit_or(if(is_marked, {bit_expr}, 0)) as marked"),
        expr("min(if(is_marked, bar_time, null)) as first_marked"),
        expr("max(if(is_marked, bar_time, null)) as last_marked"),
        expr("count(*) as deliveries"),
    )
    return blocks_df.withColumns(
        {
            "quarter": time_bucket("fetched_at", QUARTER_MINUTES),
            "batch_id": lit(batch_id),
        }
    )


def _aggregate_download_totals(blocks_df: DataFrame, batch_id: int) -> DataFrame:
    common_aggs = [
        expr("sum(deliveries) as deliveries"),
        expr("min(first_marked) as first_marked"),
        expr("max(last_marked) as last_marked"),
    ]
    merged_df = blocks_df.groupBy(*_DOWNLOAD_KEYS, "block").agg(
        *common_aggs,
        expr("bit_count(bit_or(seen)) as quotes"),
        expr("bit_count(bit_or(marked)) as marked"),
        expr(f"bit_count(bit_or(if(batch_id < {batch_id}, seen, 0))) as known"),
        expr("min(batch_id) as first_batch"),
        expr("max(batch_id) as last_batch"),
    )
    return merged_df.groupBy(*_DOWNLOAD_KEYS).agg(
        *common_aggs,
        expr("sum(quotes) as quotes"),
        expr("sum(marked) as marked"),
        expr("sum(quotes - known) as new_quotes"),
        expr("min(first_batch) as first_batch"),
        expr("max(last_batch) as last_batch"),
    )
