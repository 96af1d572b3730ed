"""Replay a table through a streaming job in ordered batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, percentile_approx, size
from pyspark.sql.types import ArrayType, StructType

from barmill.sources.scratch import temporary_dir
from barmill.sources.storage import HadoopFolder
from barmill.sources.table import Table

StreamingJob = Callable[[DataFrame], Table]

# Small row groups allow even a small batch to be read in parallel on all cores.
_ROW_GROUP_BYTES = 4 * 2**20


class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files, which retains every row sent through it."""

    def __init__(self, folder: HadoopFolder, schema: StructType) -> None:
        self._folder, self._schema = folder, schema
        folder.make("arrived")

    def unsent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have not been sent yet."""
        reader = df.sparkSession.read.schema(self._schema)
        sent_df = reader.parquet(self._folder.path("arrived"), recursiveFileLookup=True)
        return df.join(sent_df, self._schema.names, "left_anti")

    def send(
        self, df: DataFrame, order_column: str, job: StreamingJob, batches: int
    ) -> Table:
        """Stream ``df`` to ``job`` in ascending order of ``order_column`` and return the job's table.

        Rows are split at quantiles of the order column, which avoids a shuffle, and the batches
        are moved into the source directory one at a time. The job is restarted for each batch,
        as it would be by a scheduler, and resumes from its checkpoint alone.
        """
        folder = self._folder
        reader = df.sparkSession.readStream.schema(self._schema)
        stream = reader.parquet(folder.path("arrived"), recursiveFileLookup=True)
        with folder.temporary("held") as staging_dir:
            writer = _assign_batches(df, order_column, batches).write.option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            writer.parquet(folder.path(f"{staging_dir}/rows"), partitionBy="piece")
            for batch_index in range(batches):
                if folder.exists(f"{staging_dir}/rows/piece={batch_index}"):
                    folder.move(
                        f"{staging_dir}/rows/piece={batch_index}",
                        f"arrived/{staging_dir}-{batch_index}",
                    )
                table = job(stream)
        return table


def replay(
    archive: DataFrame, order_column: str, job: StreamingJob, batches: int = 3
) -> Table:
    """Backfill a streaming job from historical data and return the job's table."""
    with temporary_dir(archive.sparkSession, "replay") as scratch_dir:
        return ParquetStreamSource(
            HadoopFolder(archive.sparkSession, scratch_dir), archive.schema
        ).send(archive, order_column, job, batches)


def split_into_ordered_batches(
    df: DataFrame, order_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches of similar size, covering ascending ranges of ``order_column``."""
    batched_df = _assign_batches(df, order_column, num_batches)
    return [
        batched_df.filter(f"piece = {batch_index}").drop("piece")
        for batch_index in range(num_batches)
    ]


def _assign_batches(df: DataFrame, order_column: str, num_batches: int) -> DataFrame:
    if num_batches == 1:
        return df.withColumn("piece", lit(0))
    quantiles = percentile_approx(
        order_column, [n / num_batches for n in range(1, num_batches)], 40 * num_batches
    )
    bounds = lit(df.agg(quantiles.cast("array<string>")).first()[0]).cast(
        ArrayType(df.schema[order_column].dataType)
    )
    return df.withColumn(
        "piece",
        greatest(
            size(F.filter(bounds, lambda bound: bound < col(order_column))), lit(0)
        ),
    )
