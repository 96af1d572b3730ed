"""Logging helpers for jobs. Only totals and sample rows are logged; full reports remain DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row

log = logging.getLogger("barmill")

# Called with a short description each time a job commits a unit of work.
ProgressCallback = Callable[[str], None]


def log_progress(step: str) -> None:
    log.info("%s", step)


def log_checks(subject: str, checks: Iterable[Row]) -> None:
    """Log one line per check. Failed checks are logged as warnings and do not raise."""
    for check in checks:
        level, status = (
            (logging.INFO, "passed") if check.passed else (logging.WARNING, "FAILED")
        )
        message = "%s: %s %s (observed %s, expected %s)"
        log.log(
            level,
            message,
            subject,
            check.check_name,
            status,
            check.observed,
            check.expected,
        )


def log_examples(title: str, df: DataFrame, max_rows: int = 20) -> None:
    """Log up to ``max_rows`` rows of a DataFrame. Rows are collected only if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        for row in df.take(max_rows):
            log.info(
                "%s: %s",
                title,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
