"""The run journal: an audit log of what each scheduled run extracted, rejected and stored per watchlist ticker."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barmill.sources.scratch import checkpoint_reliably
from barmill.sources.warehouse import Warehouse, open_load_log


def record_run(
    warehouse: Warehouse, extract_summary: DataFrame, run_date: date
) -> None:
    """Write a run's journal entries, replacing any for the same date. Call this after its extract has been loaded.

    ``extract_summary`` is the per-ticker extract report. A ticker is ``failed`` if it has no bars, ``rejected`` if
    the load rejected its file, and otherwise ``loaded``. Inserted counts are summed over all attempts of the run,
    so a restarted run produces the same entries as an uninterrupted one.
    """
    load_entries = (
        open_load_log(warehouse.raw)
        .read()
        .filter(col("path").startswith(f"runs/{run_date.isoformat()}/"))
    )
    file_stats = load_entries.groupBy("file_name").agg(
        expr("sum(inserted) as inserted"),
        expr("max_by(reason, struct(path, loaded_at)) as reason"),
    )
    ticker_stats = (
        warehouse.raw.read()
        .groupBy(expr("symbol as ticker"))
        .agg(
            expr("count(*) as stored_bars"),
            expr("min(trade_date) as first_date"),
            expr("max(struct(trade_date, id, close_price)) as newest"),
        )
    )
    entries = (
        extract_summary.select("ticker", "file_name", "bars")
        .join(file_stats, "file_name", "left")
        .join(ticker_stats, "ticker", "left")
        .selectExpr(
            f"date'{run_date}' as run_date",
            "ticker",
            "case when bars = 0 then 'failed' when reason is not null then 'rejected' else 'loaded' end as status",
            "reason",
            "bars as extracted",
            "coalesce(inserted, 0) as inserted",
            "if(reason is null, greatest(bars - inserted, 0), 0) as skipped",
            "coalesce(stored_bars, 0) as stored_bars",
            "first_date",
            "newest.trade_date as last_date",
            "newest.close_price as last_close",
        )
    )
    journal = warehouse.journal
    journal.upsert(
        checkpoint_reliably(entries), old=journal.lookup(first=run_date, last=run_date)
    )
