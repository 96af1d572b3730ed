"""Shuffle helpers that scale the task count with table size to keep each task bounded.

Adaptive query execution only coalesces the session's shuffle partitions and never adds any. A sort
or aggregation that relies on them therefore processes a fixed fraction of the table in each task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

ROWS_PER_TASK = 400_000
MAX_TASKS = 100_000


def compute_task_count(df: DataFrame) -> int:
    """Return a task count targeting ``ROWS_PER_TASK`` rows each, with at least one task per core. Triggers a count."""
    num_tasks = min(math.ceil(df.count() / ROWS_PER_TASK), MAX_TASKS)
    return max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)


def group_within_partitions(
    df: DataFrame, num_tasks: int, key: list[str], dealt_by: list[str]
) -> GroupedData:
    """Hash-partition by ``dealt_by`` and group by ``key`` within each partition, splitting large groups across tasks."""
    with_task_no = df.withColumn("task_no", pmod(F.hash(*dealt_by), lit(num_tasks)))
    return with_task_no.repartitionById(num_tasks, "task_no").groupBy("task_no", *key)
