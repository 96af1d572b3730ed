"""Price tables maintained from a stream of vendor quotes. Late-arriving quotes are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barmill.functions.dates import month_start
from barmill.functions.exact import bigint_sum
from barmill.functions.vendor import is_complete
from barmill.operators.feed import (
    QUOTE_KEY,
    RECENCY_COLUMNS,
    filter_priced_quotes,
    with_trade_date,
)
from barmill.operators.joins import find_new_bar_keys
from barmill.operators.keys import first_per_key, last_per_key
from barmill.plans.reporting import log
from barmill.sources.bucketed import BucketedTable
from barmill.sources.scratch import checkpoint_reliably
from barmill.sources.table import Table
from barmill.streaming.ledger import QuoteLedger
from barmill.streaming.runner import run_available_now

STATE_PARTITIONS_KEY = "spark.barmill.statePartitions"

_DAILY_QUOTE_SCHEMA = "trade_date date, close_px double, volume bigint, fetched_at timestamp_ntz, quote_id bigint"
_DAILY_QUOTE_COLUMNS = ["trade_date", "close_px", "volume", *RECENCY_COLUMNS]

PRICE_BOARD_SCHEMA = f"ticker string, {_DAILY_QUOTE_SCHEMA}"
FIRST_SEEN_BARS_SCHEMA = (
    "ticker string, trade_date date, quote_id bigint, open_px double, high_px double, low_px double, "
    "close_px double, volume bigint, fetched_at timestamp_ntz"
)
MONTHLY_STATISTICS_SCHEMA = (
    "ticker string, month_start date, trading_days int, avg_close double, month_low double, "
    f"month_high double, total_volume bigint, days array<struct<{_DAILY_QUOTE_SCHEMA}>>"
)


def keep_first_seen(quotes: DataFrame, path: str) -> Table:
    """Append the first complete quote for each ticker and day. Existing bars are never updated.

    The table's ``incomplete_quotes`` commit note counts the distinct quotes that were skipped as incomplete.
    """
    bars = BucketedTable(
        quotes.sparkSession, path, FIRST_SEEN_BARS_SCHEMA, QUOTE_KEY, "trade_date"
    )
    incomplete_ledger = QuoteLedger(bars)

    def append_new_bars(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = bars.head()
        new_incomplete_count = (
            incomplete_ledger.record(batch_df.filter(~is_complete()), batch_id)
            .agg(F.sum("new_quotes"))
            .first()[0]
        )
        incomplete_count = snapshot.notes.get("incomplete_quotes", 0) + (
            new_incomplete_count or 0
        )
        complete_quotes = with_trade_date(batch_df.filter(is_complete())).drop(
            "bar_time"
        )
        new_keys = find_new_bar_keys(
            complete_quotes,
            bars.near(complete_quotes, snapshot),
            "ticker",
            bars.layout(snapshot).buckets,
        )
        new_bars = first_per_key(complete_quotes, QUOTE_KEY, ["quote_id"]).join(
            new_keys.hint("merge"), QUOTE_KEY, "left_semi"
        )
        bars.append(
            checkpoint_reliably(new_bars),
            after=snapshot,
            batch_id=batch_id,
            incomplete_quotes=incomplete_count,
        )
        log.info("%d incomplete quotes so far", incomplete_count)

    return run_available_now(quotes, bars, append_new_bars)


def keep_price_board(
    quotes: DataFrame, path: str, state_partitions: int | None = None
) -> Table:
    """Upsert the latest close for each ticker, ignoring quotes dated after their fetch date.

    The state is one quote per ticker. Taking the maximum is unaffected by arrival order and duplicates. Spark fixes
    the number of state stores on the first run, so size ``state_partitions`` for the largest expected cluster. It
    defaults to ``spark.barmill.statePartitions``, or to one per core if that is unset.
    """
    spark = quotes.sparkSession
    board = Table(spark, path, PRICE_BOARD_SCHEMA, ["ticker"])
    valid_quotes = (
        filter_priced_quotes(quotes)
        .filter("trade_date <= date(fetched_at)")
        .select("ticker", *_DAILY_QUOTE_COLUMNS)
    )
    return run_available_now(
        last_per_key(valid_quotes, ["ticker"], ["trade_date", *RECENCY_COLUMNS]),
        board,
        lambda batch_df, batch_id: board.upsert(
            checkpoint_reliably(batch_df), batch_id=batch_id
        ),
        state_partitions
        or int(
            spark.conf.get(STATE_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        ),
    )


def keep_monthly_statistics(quotes: DataFrame, path: str) -> Table:
    """Upsert closing price statistics for the ticker-months affected by each batch.

    Each row stores the latest quote per day in ``days`` (at most 31 entries), so the statistics
    can be fully recomputed when a newer download replaces a day's quote.
    """
    month_key = ["ticker", "month_start"]
    monthly_table = BucketedTable(
        quotes.sparkSession, path, MONTHLY_STATISTICS_SCHEMA, month_key, "month_start"
    )

    def recompute_months(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = monthly_table.head()
        valid_quotes = (
            filter_priced_quotes(batch_df)
            .filter("close_px > 0")
            .select("ticker", *_DAILY_QUOTE_COLUMNS)
        )
        keys = checkpoint_reliably(
            valid_quotes.select("ticker", month_start()).distinct()
        )
        affected_months = monthly_table.near(keys, snapshot).join(
            keys, month_key, "left_semi"
        )
        candidate_quotes = valid_quotes.unionByName(
            affected_months.selectExpr("ticker", "inline(days)")
        )
        statistics = (
            last_per_key(candidate_quotes, QUOTE_KEY, RECENCY_COLUMNS)
            .groupBy("ticker", month_start())
            .agg(
                expr("count(*) as trading_days"),
                expr("avg(close_px) as avg_close"),
                expr("min(close_px) as month_low"),
                expr("max(close_px) as month_high"),
                bigint_sum("volume").alias("total_volume"),
                expr(
                    f"collect_list(struct({', '.join(_DAILY_QUOTE_COLUMNS)})) as days"
                ),
            )
        )
        monthly_table.upsert(
            checkpoint_reliably(statistics), after=snapshot, batch_id=batch_id
        )

    return run_available_now(quotes, monthly_table, recompute_months)
