"""Landing zone maintenance jobs. They read the landing files and never modify them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barmill.operators.landing import (
    filter_accepted_bars,
    cached_lines,
    find_invalid_rows,
    summarize_file_validation,
)
from barmill.operators.loading import (
    deduplicate_bar_versions,
    summarize_load,
    find_new_bars,
)
from barmill.plans.load import report_files
from barmill.plans.reporting import log_examples
from barmill.sources.scratch import checkpoint_reliably
from barmill.sources.table import overwrite_table


@dataclass(frozen=True)
class Archive:
    """The archived bar versions, and the rejected files that were excluded from the archive."""

    bars: DataFrame
    rejected_files: DataFrame


def dry_run_load(files: DataFrame, existing_bars: DataFrame) -> DataFrame:
    """Return the per-file results a load would produce, without writing to the raw table."""
    with cached_lines(files) as lines:
        file_results = checkpoint_reliably(
            summarize_load(
                lines, find_new_bars(filter_accepted_bars(lines), existing_bars)
            )
        )
    report_files(file_results)
    return file_results


def quarantine_invalid_rows(files: DataFrame, path: str) -> DataFrame:
    """Write every invalid row with its validation errors, header and raw values, so the files can be repaired."""
    return overwrite_table(find_invalid_rows(files).hint("rebalance"), path)


def archive_landing(files: DataFrame, archive_dir: str) -> Archive:
    """Compact the overlapping landing files into one typed table with one row per distinct version of a bar."""
    with cached_lines(files) as lines:
        bars = overwrite_table(
            deduplicate_bar_versions(filter_accepted_bars(lines)), f"{archive_dir}/bars"
        )
        rejections = (
            summarize_file_validation(lines)
            .filter("status = 'rejected'")
            .select("file_name", "reason")
        )
        rejected_files = overwrite_table(
            rejections.hint("rebalance"), f"{archive_dir}/rejected_files"
        )
    log_examples("not archived", rejected_files)
    return Archive(bars, rejected_files)
