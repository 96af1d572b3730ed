"""The load job: landing files to the append-only raw table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barmill.functions.dates import timestamp_ntz_literal
from barmill.operators.landing import filter_accepted_bars, cached_lines
from barmill.operators.loading import ORDER_BY_NAME, summarize_load, find_new_bars
from barmill.operators.numbering import generate_unique_ids, compute_key_ranges
from barmill.operators.quality import run_load_checks, compute_symbol_coverage
from barmill.operators.reports import latest_raw_sample
from barmill.plans.overlap import run_concurrently
from barmill.plans.reporting import (
    ProgressCallback,
    log,
    log_checks,
    log_examples,
    log_progress,
)
from barmill.sources.bucketed import BucketedTable
from barmill.sources.landing import MAX_FILE_BYTES, LandingZone
from barmill.sources.scratch import checkpoint_reliably
from barmill.sources.table import overwrite_table
from barmill.sources.warehouse import open_load_log

FILES_LOADED = "files loaded"


@dataclass(frozen=True)
class LoadReport:
    """Result of a load.

    ``files`` holds the status, rejection reason, and inserted and skipped counts of every file read.
    ``finished_runs`` lists the extracts skipped as already loaded. ``coverage`` holds the stored row count and
    date range per symbol and company, and ``sample`` holds the latest bars of one symbol.
    """

    files: DataFrame
    inserted: int
    skipped: int
    rejected_files: int
    finished_runs: list[str]
    checks: list[Row]
    coverage: DataFrame
    sample: DataFrame


def run_load(
    landing_dir: str,
    raw: BucketedTable,
    run_time: datetime,
    commits: int = 1,
    on_progress: ProgressCallback = log_progress,
    sample_symbol: str | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> LoadReport:
    """Append new bars from all valid landing files, then run quality checks and summarize the table.

    The load is idempotent, so it can be rerun after an interruption. Published extracts that are fully loaded
    are skipped without being read. A long backfill can be split into several ``commits``, each covering a range of
    file names, to save its progress. The sample shows ``sample_symbol``, which defaults to the first symbol.
    """
    landing = LandingZone(raw.spark, landing_dir)
    published_runs = landing.published()
    loaded_runs = set(open_load_log(raw.create()).head().notes.get("finished_runs", []))
    finished_runs = [run for run in published_runs if run in loaded_runs]
    if finished_runs:
        log.info(
            "passed over %d extracts that are loaded already, up to %s",
            len(finished_runs),
            finished_runs[-1],
        )

    listing = landing.listing(
        [run for run in published_runs if run not in loaded_runs]
    ).drop("arrived_at")
    batches = list(_batch_by_file_name(listing, commits))
    batch_results = []
    for batch in batches:
        notes = {"finished_runs": published_runs} if batch is batches[-1] else {}
        batch_results.append(
            append_files(landing.texts(batch, max_file_bytes), raw, run_time, **notes)
        )
        on_progress(FILES_LOADED)

    file_results = reduce(DataFrame.unionByName, batch_results)
    bars = raw.read()
    totals, checks, coverage = run_concurrently(
        raw.spark,
        lambda: report_files(file_results),
        lambda: run_load_checks(bars).collect(),
        lambda: overwrite_table(
            compute_symbol_coverage(bars), f"{raw.folder.uri}_coverage"
        ),
    )
    log_checks("raw table", checks)
    if sample_symbol is None:
        sample_symbol = coverage.agg(F.min("symbol")).first()[0]
    sample = latest_raw_sample(bars, sample_symbol)
    log_examples("newest bars", sample)
    return LoadReport(file_results, *totals, finished_runs, checks, coverage, sample)


def append_files(
    files: DataFrame,
    raw: BucketedTable,
    run_time: datetime,
    file_order: Sequence[str] = ORDER_BY_NAME,
    **notes: Any,
) -> DataFrame:
    """Load a DataFrame of files in one atomic commit, so that no file is partially loaded.

    Only the existing keys for the months the files cover are read, and they are not shuffled.
    Returns the per-file results, which are also appended to the load log with ``notes``.
    """
    load_log = open_load_log(raw)
    base_commit = raw.head()
    log_commit = load_log.head()
    with cached_lines(files) as lines:
        incoming_bars = filter_accepted_bars(lines)
        new_bars = checkpoint_reliably(
            find_new_bars(
                incoming_bars,
                raw.near(incoming_bars, base_commit),
                file_order,
                raw.layout(base_commit).buckets,
            )
        )
        file_results = (
            summarize_load(lines, new_bars)
            .hint("rebalance")
            .withColumn("loaded_at", timestamp_ntz_literal(run_time))
        )
        file_results = file_results.unionByName(
            load_log.scan([]), allowMissingColumns=True
        )
        staged_folder, no_new_bars = run_concurrently(
            raw.spark,
            lambda: load_log.stage(file_results, log_commit),
            new_bars.isEmpty,
        )
    if no_new_bars:
        load_log.append_staged(staged_folder, log_commit, **notes)
    else:
        audit_columns = {
            "id": generate_unique_ids(
                new_bars, above=raw.extent(base_commit).highest_id
            ),
            "ingested_at": timestamp_ntz_literal(run_time),
            "source_file": col("file_name"),
        }
        log_entry = {
            "folder": staged_folder,
            "after_version": log_commit.version,
            "notes": notes,
        }
        raw.append(
            new_bars.withColumns(audit_columns),
            after=base_commit,
            vetted=True,
            log_entry=log_entry,
        )
    return open_load_log(raw).scan([staged_folder])


def report_files(file_results: DataFrame) -> tuple[int, int, int]:
    """Log and return the total counts of inserted bars, skipped bars and rejected files."""
    inserted, skipped, rejected = file_results.selectExpr(
        "coalesce(sum(inserted), 0)", "coalesce(sum(skipped), 0)", "count(reason)"
    ).first()
    if not (inserted or skipped or rejected):
        log.warning("found no landing files to load")
    log.info("inserted %d bars and skipped %d known ones", inserted, skipped)
    if rejected:
        log.warning("rejected %d landing files", rejected)
        log_examples(
            "rejected",
            file_results.filter("reason is not null").select("file_name", "reason"),
        )
    return inserted, skipped, rejected


def _batch_by_file_name(files: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield batches of consecutive file names. Loading them in order is equivalent to loading all files at once."""
    later_ranges = (
        compute_key_ranges(files, "file_name", num_batches)[1:]
        if num_batches > 1
        else []
    )
    remaining = files
    for lower_bound, _ in later_ranges:
        yield remaining.filter(col("file_name") < lower_bound)
        remaining = files.filter(col("file_name") >= lower_bound)
    yield remaining
