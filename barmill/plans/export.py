"""The export job: all series to sorted CSV files for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barmill.operators.numbering import RANGE_NO, ROWS_PER_RANGE, number_rows
from barmill.operators.reports import format_series_labels
from barmill.schemas import BAR_KEY
from barmill.sources.versions import VersionedFolder

# Standard CSV that preserves leading and trailing whitespace. Values are never null, so
# nullValue is a sentinel that keeps an empty symbol from being read back as null.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\x00",
    "lineSep": "\n",
}


def export_series(
    bars: DataFrame, path: str, rows_per_file: int = ROWS_PER_RANGE
) -> DataFrame:
    """Publish the bars as CSV with labels and line numbers, and return the data read back from the files.

    Each file holds one range of symbols, so reading the files in name order preserves the global sort order.
    """
    spark = bars.sparkSession
    numbered = number_rows(
        bars.select(*BAR_KEY, "close_price", "volume"),
        BAR_KEY,
        "line_no",
        rows_per_file,
    )
    lines = numbered.sortWithinPartitions(RANGE_NO, *BAR_KEY).select(
        "line_no", "symbol", *format_series_labels()
    )

    export_folder = VersionedFolder(spark, path)
    base_commit = export_folder.head()
    version_name = export_folder.new_name(base_commit)
    lines.write.csv(export_folder.path(version_name), **_CSV_OPTIONS)
    export_folder.publish(base_commit, folders=[version_name])
    return spark.read.csv(
        export_folder.path(version_name), lines.schema, multiLine=True, **_CSV_OPTIONS
    )
