"""The extract job: vendor quotes to one landing file per watchlist ticker."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from barmill.operators.extract import (
    LOOK_BACK_YEARS,
    extract_bars,
    summarize_extract,
    render_landing_files,
)
from barmill.plans.reporting import log, log_examples
from barmill.sources.landing import LandingZone


@dataclass(frozen=True)
class ExtractReport:
    """Result of an extract. ``tickers`` holds the status, bar count and date range of every watchlist ticker."""

    tickers: DataFrame
    watched: int
    succeeded: int


def run_extract(
    quotes: DataFrame,
    watchlist: DataFrame,
    landing_dir: str,
    run_date: date,
    look_back_years: int = LOOK_BACK_YEARS,
) -> ExtractReport:
    """Write each watchlist ticker's bars to the landing zone as CSV.

    Tickers without bars are reported but do not fail the job. The files are published together, with the full
    report as their manifest. They replace any earlier attempt for the same run date; other dates are unaffected.
    """
    rendered_files = render_landing_files(
        extract_bars(quotes, watchlist, run_date, look_back_years), run_date
    )
    landing = LandingZone(quotes.sparkSession, landing_dir)
    tickers = landing.publish(
        run_date.isoformat(),
        rendered_files,
        lambda files: summarize_extract(files, watchlist),
    )
    return report_extract(tickers)


def report_extract(tickers: DataFrame) -> ExtractReport:
    """Count and log the per-ticker results of :func:`~barmill.operators.extract.summarize_extract`."""
    watched, succeeded = tickers.selectExpr(
        "count(*)", "count_if(status = 'ok')"
    ).first()
    log.info("extracted %d of %d watched tickers", succeeded, watched)
    if succeeded < watched:
        log.warning("%d watched tickers gave no bars", watched - succeeded)
        log_examples("no bars", tickers.filter("status = 'failed'").select("ticker"))
    return ExtractReport(tickers, watched, succeeded)
