"""Transform job: build the daily and monthly marts from the raw table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from barmill.operators.marts import daily_mart_rows, monthly_mart_rows
from barmill.operators.quality import (
    find_daily_blockers,
    run_mart_checks,
    find_monthly_blockers,
    find_duplicate_keys,
    with_overall_check,
)
from barmill.operators.reports import daily_preview, monthly_preview
from barmill.plans.overlap import run_concurrently
from barmill.plans.reporting import (
    ProgressCallback,
    log,
    log_checks,
    log_examples,
    log_progress,
)
from barmill.sources.bucketed import BucketedTable
from barmill.sources.layout import PartitionLayout
from barmill.sources.table import overwrite_table
from barmill.sources.versions import Commit
from barmill.sources.warehouse import Marts

DAILY_REFRESHED = "daily mart refreshed"
MONTHLY_REFRESHED = "monthly mart refreshed"

_SESSIONS_PER_MONTH = 21


@dataclass(frozen=True)
class TransformReport:
    """Transform job results. ``checks`` holds the six mart checks plus an ``overall`` row, which ``passed`` mirrors."""

    daily_rows: int
    monthly_rows: int
    repeated_months: DataFrame
    checks: DataFrame
    passed: bool
    daily_preview: DataFrame
    monthly_preview: DataFrame


@dataclass(frozen=True)
class StrictReport:
    """Strict refresh results. ``blockers`` lists every violation that prevented a mart from being replaced."""

    blockers: DataFrame
    daily_replaced: bool
    monthly_replaced: bool


def refresh_daily(raw: BucketedTable, marts: Marts, run_time: datetime) -> int:
    """Atomically rebuild the daily mart and return its row count."""
    return _refresh(marts.daily, raw, daily_mart_rows, run_time)


def refresh_monthly(marts: Marts, run_time: datetime) -> int:
    """Rebuild the monthly mart from the stored daily mart and return its row count."""
    return _refresh(
        marts.monthly,
        marts.daily,
        monthly_mart_rows,
        run_time,
        shrinkage=_SESSIONS_PER_MONTH,
    )


def report_duplicate_months(marts: Marts) -> DataFrame:
    """Find symbol-months with multiple company names in the monthly mart and write them alongside the marts."""
    duplicates = find_duplicate_keys(marts.monthly.read(), ["symbol", "month_start"])
    report = overwrite_table(
        duplicates.hint("rebalance"), f"{marts.location}/repeated_months"
    )
    if count := report.count():
        log.warning(
            "%d symbol-months occur more than once, under different company names",
            count,
        )
        log_examples("renamed", report)
    return report


def run_transform(
    raw: BucketedTable,
    marts: Marts,
    run_time: datetime,
    preview_symbol: str | None = None,
    on_progress: ProgressCallback = log_progress,
) -> TransformReport:
    """Refresh both marts and validate the written data. Failed checks are reported but do not fail the job.

    The daily preview shows ``preview_symbol``, which defaults to the first symbol in the mart.
    """
    marts.create()
    daily_rows = refresh_daily(raw, marts, run_time)
    on_progress(DAILY_REFRESHED)
    monthly_rows = refresh_monthly(marts, run_time)
    on_progress(MONTHLY_REFRESHED)

    daily = marts.daily.read()
    monthly = marts.monthly.read()
    duplicate_months, checks = run_concurrently(
        raw.spark,
        lambda: report_duplicate_months(marts),
        lambda: overwrite_table(
            with_overall_check(run_mart_checks(raw.read(), daily, monthly)),
            f"{marts.location}/checks",
        ),
    )
    results = checks.collect()
    log_checks("marts", results)

    if preview_symbol is None:
        preview_symbol = monthly.filter("id = 1").selectExpr("min(symbol)").first()[0]
    previews = daily_preview(daily, preview_symbol), monthly_preview(monthly)
    log_examples("daily mart", previews[0])
    log_examples("monthly mart", previews[1])
    passed = all(check.passed for check in results)
    return TransformReport(
        daily_rows, monthly_rows, duplicate_months, checks, passed, *previews
    )


def strict_refresh(
    raw: BucketedTable, marts: Marts, run_time: datetime
) -> StrictReport:
    """Refresh the marts unless blocked by division by zero, numeric overflow or duplicate monthly keys.

    A daily violation leaves both marts unchanged. Monthly violations block only the monthly mart.
    """
    marts.create()
    raw_commit = raw.head()
    bars = raw.read(raw_commit)
    blockers = overwrite_table(
        find_daily_blockers(bars).unionByName(find_monthly_blockers(bars)),
        f"{marts.location}/blockers",
    )
    blocked_marts = {row.mart for row in blockers.select("mart").distinct().collect()}
    report = StrictReport(
        blockers,
        daily_replaced="daily" not in blocked_marts,
        monthly_replaced=not blocked_marts,
    )
    if report.daily_replaced:
        _refresh(marts.daily, raw, daily_mart_rows, run_time, raw_commit)
    if report.monthly_replaced:
        refresh_monthly(marts, run_time)
    log.log(
        logging.WARNING if blocked_marts else logging.INFO,
        "strict refresh: daily mart replaced: %s, monthly mart replaced: %s",
        report.daily_replaced,
        report.monthly_replaced,
    )
    return report


def _refresh(
    mart: BucketedTable,
    source: BucketedTable,
    build_rows: Callable[[DataFrame, datetime, int, int], DataFrame],
    run_time: datetime,
    source_commit: Commit | None = None,
    shrinkage: int = 1,
) -> int:
    """Rebuild a mart, unless an earlier attempt of the same run already built it from the same source version."""
    source_commit = source_commit or source.head()
    lineage = (
        f"{source.folder.uri} version {source_commit.version} at {run_time.isoformat()}"
    )
    if mart.create().head().notes.get("built_from") != lineage:
        source_stats = source.extent(source_commit)
        expected_rows = source_stats.rows // shrinkage
        layout = PartitionLayout.fitting(source_stats, expected_rows)
        # A growing source is rebucketed only occasionally. Until then, each source bucket maps to several mart buckets.
        num_buckets = min(layout.buckets, source.layout(source_commit).buckets)
        mart_df = build_rows(
            source.read(source_commit), run_time, expected_rows, num_buckets
        )
        mart.replace(mart_df, placed_for=layout, built_from=lineage)
    row_count = mart.extent().rows
    log.info("%s holds %d rows", mart.folder.uri, row_count)
    return row_count
