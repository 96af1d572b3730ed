"""Run a streaming query that writes to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from barmill.sources.table import Table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def run_available_now(
    stream: DataFrame,
    table: Table,
    apply_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
) -> Table:
    """Process all available micro-batches with ``apply_batch``, then stop and return ``table``.

    The checkpoint is stored in the table's directory, so the two stay in sync. Spark replays any batch
    whose completion it did not record; the replay is skipped if the table has already committed it with a
    ``batch_id`` note. A streaming aggregation runs in update mode with ``state_partitions`` state stores.
    """

    def apply_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            apply_batch(batch_df, batch_id)
        elif state_partitions:
            # State stores commit only when their partitions are computed.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = (
        stream.writeStream.foreachBatch(apply_if_uncommitted)
        .outputMode("update" if state_partitions else "append")
        .option("checkpointLocation", table.create().folder.path("_progress"))
        .trigger(availableNow=True)
    )
    # A query copies the session config on start, so the override can be reverted right afterwards.
    conf = stream.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
    conf.set(_SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions)
    try:
        query = writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
    query.awaitTermination()
    return table


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table has committed a write with this ``batch_id`` or a later one."""
    return table.head().notes.get("batch_id", -1) >= batch_id
