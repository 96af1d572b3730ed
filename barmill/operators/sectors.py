"""Sector-level metrics. Listings trade in different currencies, so only returns are averaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lag, struct

from barmill.functions.dates import month_start
from barmill.functions.exact import (
    bigint_sum,
    pct_change,
    rounded_mean,
    to_units,
    decimal_sum,
)
from barmill.operators.ranking import with_rank
from barmill.operators.series import compute_log_returns
from barmill.schemas import RETURN_PCT_TYPE
from barmill.sources.scratch import checkpoint_reliably


def get_sector_memberships(sectors: DataFrame) -> DataFrame:
    """Return the distinct non-null (symbol, sector) pairs. A symbol counts toward each of its sectors."""
    return sectors.select("symbol", "sector").dropna().distinct()


def compute_sector_rollup(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute the symbol count, equal-weighted mean return and total volume per sector and month."""
    avg_return = rounded_mean(
        "(sum(monthly_return_pct) * 10000)",
        "count(monthly_return_pct)",
        RETURN_PCT_TYPE,
    )
    return (
        _monthly_metrics_with_sector(bars, sectors)
        .groupBy("sector", "month_start")
        .agg(
            expr("count(*) as symbols"),
            avg_return.alias("avg_return_pct"),
            bigint_sum("volume").alias("total_volume"),
        )
    )


def sector_index(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute a daily equal-weighted index per sector with a base value of 100."""
    sector_returns = (
        compute_log_returns(bars)
        .join(get_sector_memberships(sectors), "symbol")
        .groupBy("sector", "trade_date")
        .agg(expr("count(*) as symbols"), expr("avg(log_return) as move"))
    )
    cumulative_log_return = F.sum("move").over(
        Window.partitionBy("sector").orderBy("trade_date")
    )
    return sector_returns.select(
        "sector",
        "trade_date",
        "symbols",
        (100 * exp(cumulative_log_return)).alias("index_level"),
    )


def monthly_sector_ranks(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Rank symbols within each sector by monthly return and include the previous month's rank."""
    returns = (
        _monthly_metrics_with_sector(bars, sectors)
        .drop("volume")
        .filter("monthly_return_pct is not null")
    )
    scored = checkpoint_reliably(
        returns.withColumn("score", to_units("monthly_return_pct"))
    )
    previous_row = lag(struct("month_start", "rank")).over(
        Window.partitionBy("symbol", "sector").orderBy("month_start")
    )
    return (
        with_rank(scored, ["sector", "month_start"], "score")
        .withColumn("earlier", previous_row)
        .selectExpr(
            "sector",
            "month_start",
            "symbol",
            "monthly_return_pct",
            "rank as sector_rank",
            "group_size as sector_size",
            "if(add_months(earlier.month_start, 1) = month_start, earlier.rank, null) as previous_rank",
        )
    )


def _monthly_metrics_with_sector(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    monthly_return = pct_change(
        "max_by(close_price, trade_date)", "min_by(close_price, trade_date)"
    )
    monthly = bars.groupBy("symbol", month_start()).agg(
        monthly_return.alias("monthly_return_pct"),
        decimal_sum("volume").alias("volume"),
    )
    return monthly.join(get_sector_memberships(sectors), "symbol")
