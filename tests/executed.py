"""Capture the physical plans of all queries a job runs, including the steps before a checkpoint or write."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_nodes(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with a description of each physical operator planned in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    nodes = []

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    yield nodes
    for execution in map(
        status_store.execution, range(start_id + 1, run_marker_query())
    ):
        if execution.isDefined():
            nodes += re.split(r"\n\(\d+\) ", execution.get().physicalPlanDescription())[
                1:
            ]


def find_exchanges(nodes: list[str], column: str) -> list[str]:
    """Return the shuffle and broadcast exchanges whose input includes ``column``."""
    return [
        node
        for node in nodes
        if re.match(r"(Broadcast)?Exchange\nInput .*\b" + column + "#", node)
    ]


def find_table_scans(nodes: list[str]) -> list[str]:
    """Return the scans of partitioned and bucketed tables."""
    return [node for node in nodes if node.startswith("Scan parquet spark_catalog.")]
