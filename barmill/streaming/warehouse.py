"""Streaming jobs that keep the warehouse up to date.

Both jobs are stateless. A landing file repeats five years of bars and a bar may be
loaded months late, so a watermark would drop valid rows, and unbounded state would grow
into a second copy of the table. Each batch is compared with the stored table instead,
which also makes batch processing idempotent.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame

from barmill.operators.loading import ORDER_BY_ARRIVAL
from barmill.plans.load import append_files, report_files
from barmill.plans.merge import merge_daily
from barmill.sources.bucketed import BucketedTable
from barmill.sources.landing import MAX_FILE_BYTES, LandingZone
from barmill.sources.storage import HadoopFolder
from barmill.sources.table import Table
from barmill.sources.warehouse import open_load_log
from barmill.streaming.replay import ParquetStreamSource
from barmill.streaming.runner import run_available_now


def ingest_landing(
    landing_dir: str,
    raw: BucketedTable,
    run_time: datetime,
    files_per_batch: int | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> Table:
    """Append new bars from the files that arrived since the last run, deduplicating by earliest arrival.

    Files are discovered and read as in a batch load, so an extract is ingested only while it is the published
    attempt for its date. The stream contains the file listing rather than the files, so Spark tracks a few
    Parquet files per batch instead of every landing file. A rewritten file is treated as a new arrival.
    Returns the load log, which records the outcome for each file.
    """
    landing = LandingZone(raw.spark, landing_dir)
    load_log = open_load_log(raw.create())

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = landing.texts(landing.not_withdrawn(batch_df), max_file_bytes)
        report_files(
            append_files(files, raw, run_time, ORDER_BY_ARRIVAL, batch_id=batch_id)
        )

    listing = landing.listing()
    source = ParquetStreamSource(
        HadoopFolder(raw.spark, load_log.folder.path("arrivals")), listing.schema
    )
    new_files = source.unsent(listing).hint("rebalance")
    num_batches = (
        max(math.ceil(new_files.count() / files_per_batch), 1) if files_per_batch else 1
    )
    return source.send(
        new_files,
        "arrived_at",
        lambda stream: run_available_now(stream, load_log, load_batch),
        num_batches,
    )


def maintain_daily_mart(
    bars: DataFrame, mart: BucketedTable, run_time: datetime
) -> Table:
    """Merge a stream of loaded bars into the daily mart, one commit per batch."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_daily(mart, batch_df, run_time)

    return run_available_now(bars, mart, merge_batch)
