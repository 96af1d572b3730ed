"""Checkpointing, caching and scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barmill.sources.storage import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the cluster's shared scratch directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared scratch directory and delete it on exit."""
    root = HadoopFolder(spark, get_scratch_root(spark))
    with root.temporary(purpose) as name:
        yield root.path(name)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` once to a reliable checkpoint, freezing their partitioning and order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
