"""Scheduled pipeline: extract, load, record both in the run journal, then transform.

Every stage is idempotent and persists its state in the warehouse, so a retry or a full
process restart produces the same tables as an uninterrupted run.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame

from barmill.operators.extract import LOOK_BACK_YEARS
from barmill.plans.extract import ExtractReport, run_extract
from barmill.plans.journal import record_run
from barmill.plans.load import LoadReport, run_load
from barmill.plans.reporting import ProgressCallback, log, log_progress
from barmill.plans.transform import TransformReport, run_transform
from barmill.sources.warehouse import Warehouse

Report = TypeVar("Report")


@dataclass(frozen=True)
class Retry:
    """Maximum number of retries for a failed stage and the delay between attempts."""

    times: int = 1
    pause_seconds: float = 300

    def run(self, name: str, stage: Callable[[], Report]) -> Report:
        for _ in range(self.times):
            try:
                return stage()
            except Exception as exc:
                log.warning(
                    "%s failed and is retried in %g s: %s",
                    name,
                    self.pause_seconds,
                    exc,
                )
                time.sleep(self.pause_seconds)
        return stage()


@dataclass(frozen=True)
class WeekdayRun:
    """A configured pipeline run. Each stage starts only after the previous one succeeds."""

    warehouse: Warehouse
    landing_dir: str
    run_time: datetime
    look_back_years: int = LOOK_BACK_YEARS
    load_commits: int = 1
    preview_symbol: str | None = None
    retry: Retry = Retry()
    on_progress: ProgressCallback = log_progress

    def run(
        self, quotes: DataFrame, watchlist: DataFrame
    ) -> tuple[ExtractReport, LoadReport, TransformReport]:
        return *self.take_in(quotes, watchlist), self.transform()

    def take_in(
        self, quotes: DataFrame, watchlist: DataFrame
    ) -> tuple[ExtractReport, LoadReport]:
        """Run the ingestion stages (extract, load, journal), which cover all writes to the ``raw`` namespace."""
        extract_report = self.extract(quotes, watchlist)
        load_report = self.load()
        self.retry.run(
            "journal",
            lambda: record_run(
                self.warehouse, extract_report.tickers, self.run_time.date()
            ),
        )
        return extract_report, load_report

    def extract(self, quotes: DataFrame, watchlist: DataFrame) -> ExtractReport:
        return self.retry.run(
            "extract",
            lambda: run_extract(
                quotes,
                watchlist,
                self.landing_dir,
                self.run_time.date(),
                self.look_back_years,
            ),
        )

    def load(self) -> LoadReport:
        load_args = (
            self.run_time,
            self.load_commits,
            self.on_progress,
            self.preview_symbol,
        )
        return self.retry.run(
            "load", lambda: run_load(self.landing_dir, self.warehouse.raw, *load_args)
        )

    def transform(self) -> TransformReport:
        raw = self.warehouse.raw
        marts = self.warehouse.marts
        return self.retry.run(
            "transform",
            lambda: run_transform(
                raw, marts, self.run_time, self.preview_symbol, self.on_progress
            ),
        )


class InjectedFailure(RuntimeError):
    """Raised deliberately to test failure recovery."""


def fail_once_after(*steps: str) -> ProgressCallback:
    """Return a fault-injection progress callback that raises the first time each given step is reported."""
    pending = set(steps)

    def on_progress(step: str) -> None:
        log_progress(step)
        if step in pending:
            pending.remove(step)
            raise InjectedFailure(f"stopped after: {step}")

    return on_progress
