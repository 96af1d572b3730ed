"""Version history (SCD Type 2) of each bar across repeated vendor downloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dense_rank,
    equal_null,
    expr,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from barmill.operators.feed import (
    HOT_TICKER_ROWS,
    QUOTE_KEY,
    RECENCY_COLUMNS,
    find_hot_tickers,
    filter_priced_quotes,
)
from barmill.operators.numbering import MAX_RANGES
from barmill.sources.scratch import checkpoint_reliably


def build_revision_history(
    quotes: DataFrame, hot_rows: int = HOT_TICKER_ROWS
) -> DataFrame:
    """Collapse a bar's consecutive quotes with the same close and volume into one row with a validity interval.

    Most tickers need one shuffle and one sort. To handle skew, quotes for hot tickers are deduplicated and
    range-partitioned evenly, even when many share a timestamp. Versions are built within each partition,
    then merged across partition boundaries.
    """
    priced_quotes = filter_priced_quotes(quotes).select(
        *QUOTE_KEY, *RECENCY_COLUMNS, "close_px", "volume"
    )
    hot_tickers = find_hot_tickers(quotes, hot_rows)
    hot_quote_count = hot_tickers.agg(F.sum("count")).first()[0]
    if not hot_quote_count:
        return _build_versions(priced_quotes, QUOTE_KEY)
    num_partitions = min(2 * hot_quote_count // hot_rows, MAX_RANGES)
    hot_quotes = (
        priced_quotes.join(hot_tickers, "ticker", "left_semi")
        .distinct()
        .repartitionByRange(num_partitions, *QUOTE_KEY, *RECENCY_COLUMNS)
    )
    with_partition_id = checkpoint_reliably(hot_quotes).withColumn(
        "stretch", spark_partition_id()
    )
    hot_versions = _merge_adjacent_versions(
        checkpoint_reliably(_build_versions(with_partition_id, [*QUOTE_KEY, "stretch"]))
    )
    return _build_versions(
        priced_quotes.join(hot_tickers, "ticker", "left_anti"), QUOTE_KEY
    ).unionByName(hot_versions)


def _differs_from_previous(window: WindowSpec) -> Column:
    same_close = equal_null("close_px", lag("close_px").over(window))
    return ~(same_close & equal_null("volume", lag("volume").over(window)))


def _build_versions(quotes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Build versions, each spanning from its first quote until the next version or through the group's last quote."""
    window = Window.partitionBy(*group_keys).orderBy(*RECENCY_COLUMNS)
    marker_columns = {
        # Duplicate quotes share a dense rank, so they are counted once.
        "quote_no": dense_rank().over(window),
        "starts": _differs_from_previous(window),
        "is_last": lead("quote_id").over(window).isNull(),
    }
    lead_columns = {
        f"next_{name}": lead(name).over(window)
        for name in ("quote_no", "starts", "fetched_at")
    }
    return (
        quotes.withColumns(marker_columns)
        .filter("starts or is_last")
        .withColumns(
            {"version_no": row_number().over(window).cast("bigint"), **lead_columns}
        )
        .filter("starts")
        .selectExpr(
            *group_keys,
            "version_no",
            "close_px",
            "volume",
            "coalesce(next_quote_no - quote_no + int(not next_starts), 1L) as quote_count",
            "fetched_at as valid_from",
            "if(next_starts, next_fetched_at, null) as valid_to",
        )
    )


def _merge_adjacent_versions(partition_versions: DataFrame) -> DataFrame:
    """Merge per-partition versions into a single history per ticker and day.

    Only a partition's first and last versions can extend into an adjacent partition, so the
    cross-partition window sees at most two rows per partition, regardless of quote count.
    """
    is_boundary = "(version_no = 1 or valid_to is null)"
    window = Window.partitionBy(*QUOTE_KEY).orderBy("stretch", "version_no")
    version_increment_sum = expr(
        "sum(if(version_no = 1, int(differs), version_no - 1))"
    )
    boundary_versions = (
        partition_versions.filter(is_boundary)
        .withColumns(
            {
                "differs": _differs_from_previous(window),
                "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
            }
        )
        .withColumn("overall_no", version_increment_sum.over(window))
    )
    merged_versions = boundary_versions.groupBy(
        *QUOTE_KEY, expr("overall_no as version_no"), "close_px", "volume"
    ).agg(
        expr("sum(quote_count) as quote_count"),
        expr("min(valid_from) as valid_from"),
        expr("max_by(valid_to, stretch) as valid_to"),
    )
    partition_offsets = boundary_versions.filter("version_no = 1").select(
        *QUOTE_KEY, "stretch", "overall_no"
    )
    interior_versions = (
        partition_versions.filter(f"not {is_boundary}")
        .join(partition_offsets, [*QUOTE_KEY, "stretch"])
        .withColumn("version_no", expr("overall_no + version_no - 1"))
    )
    return merged_versions.unionByName(interior_versions.drop("stretch", "overall_no"))
