"""Machine learning queries. Fit metrics are logged, and any side output is written to the given path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.models.anomalies import score_bars
from barmill.models.factors import fit_return_factors
from barmill.models.forecasts import Forecast, forecast_moves, forecast_volume
from barmill.models.regimes import fit_regimes
from barmill.models.risk_classes import fit_risk_classes
from barmill.models.sector_inference import infer_sectors
from barmill.plans.reporting import log, log_examples
from barmill.queries.settings import FORECAST_START
from barmill.sources.inputs import Inputs
from barmill.sources.scratch import new_scratch_path
from barmill.sources.table import overwrite_table


def risk_clusters(
    spark: SparkSession, data_dir: str, clusters_path: str | None = None
) -> DataFrame:
    """Cluster symbols into five risk and liquidity classes for dashboard filters, and write the centroids and sizes."""
    risk_classes = fit_risk_classes(Inputs(spark, data_dir).bars)
    log_examples(
        "risk class",
        overwrite_table(
            risk_classes.clusters,
            clusters_path or new_scratch_path(spark, "risk-classes"),
        ),
    )
    return risk_classes.symbols


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's volatility over its next seven bars."""
    return _report_forecast(
        "volatility forecast",
        forecast_moves(Inputs(spark, data_dir).bars, FORECAST_START),
    )


def expected_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bar's log volume to help detect partial or anomalous bars."""
    return _report_forecast(
        "expected volume", forecast_volume(Inputs(spark, data_dir).bars, FORECAST_START)
    )


def infer_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for every symbol so that sector rollups can include unclassified symbols."""
    tables = Inputs(spark, data_dir)
    predictions = infer_sectors(tables.bars, tables.sectors)
    log.info(
        "sector test accuracy: model %s, baseline %s",
        predictions.model_accuracy,
        predictions.baseline_accuracy,
    )
    return predictions.symbols


def return_factors(
    spark: SparkSession, data_dir: str, factors_path: str | None = None
) -> DataFrame:
    """Return each symbol's loadings on five common factors of daily returns, and write the factor values per date."""
    factors = fit_return_factors(Inputs(spark, data_dir).bars)
    overwrite_table(
        factors.days.coalesce(1),
        factors_path or new_scratch_path(spark, "return-factors"),
    )
    return factors.symbols


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each stored bar, relative to its symbol's history and peers, for review."""
    tables = Inputs(spark, data_dir)
    return score_bars(tables.bars, tables.sectors)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's probability of being in a low- or high-volatility regime on every date with a bar."""
    regimes = fit_regimes(Inputs(spark, data_dir).bars)
    log.info("volatility regimes: %s", regimes.model)
    return regimes.days


def _report_forecast(name: str, forecast: Forecast) -> DataFrame:
    log.info(
        "%s, mean squared error: model %s, baseline %s",
        name,
        forecast.model_error,
        forecast.baseline_error,
    )
    return forecast.rows
