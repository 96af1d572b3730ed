"""Predict each symbol's sector from its returns.

After removing the market factor, a symbol's residual returns still track its sector. Labelled
symbols provide a daily residual series per sector, and each symbol is assigned to the sector
whose series correlates best with its own residuals. Every training sector is a candidate, however
rare. Near-ties, such as between a sector name and its misspelling, go to the more frequent label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    try_divide,
)

from barmill.functions.labels import infer_market
from barmill.operators.joins import broadcast_if_small
from barmill.operators.keys import last_per_key
from barmill.operators.series import compute_capped_returns
from barmill.sources.scratch import checkpoint_reliably

# Clip returns at this multiple of the symbol's mean absolute return so that outliers do not dominate.
_CLIP = 4
# Shrink each sector's daily mean as if it had this many extra members with a zero residual.
_SHRINKAGE = 5


@dataclass(frozen=True)
class SectorPredictions:
    """Each symbol's fold, known sector and predicted sector, plus accuracy on the test fold.

    The baseline always predicts the most frequent training sector.
    """

    symbols: DataFrame
    model_accuracy: float | None
    baseline_accuracy: float | None


def infer_sectors(
    bars: DataFrame, sectors: DataFrame, min_bars: int = 60
) -> SectorPredictions:
    """Predict a sector for each symbol with at least ``min_bars`` bars, using only training labels."""
    symbols = checkpoint_reliably(_assign_folds(bars, sectors, min_bars))
    labels = symbols.filter("fold = 'train'").selectExpr(
        "symbol", "known_sector as label"
    )
    label_counts = labels.groupBy(expr("label as sector")).agg(
        expr("count(*) as labels")
    )
    majority_sector = (
        label_counts.orderBy(desc("labels"), "sector").select("sector").first()
    )
    majority_sector = lit(majority_sector and majority_sector.sector).cast("string")

    residuals = checkpoint_reliably(
        _compute_residuals(bars).join(labels, "symbol", "left")
    )
    best_matches = last_per_key(
        _compute_sector_log_odds(residuals, label_counts),
        ["symbol"],
        ["affinity", "sector"],
    )
    predicted = coalesce("sector", majority_sector).alias("predicted_sector")
    predictions = checkpoint_reliably(
        symbols.join(best_matches, "symbol", "left").select(*symbols.columns, predicted)
    )

    accuracies = (
        avg((col("known_sector") == pred).cast("int"))
        for pred in (col("predicted_sector"), majority_sector)
    )
    return SectorPredictions(
        predictions, *predictions.filter("fold = 'test'").agg(*accuracies).first()
    )


def _assign_folds(bars: DataFrame, sectors: DataFrame, min_bars: int) -> DataFrame:
    """Split symbols with exactly one sector into train and test (3/16) by hash, and mark the rest unlabelled."""
    labels = sectors.groupBy("symbol").agg(
        expr("if(min(sector) = max(sector), min(sector), null) as known_sector")
    )
    fold = "case when known_sector is null then 'unlabelled' when md5(symbol) < '3' then 'test' else 'train' end"
    eligible = bars.groupBy("symbol").count().filter(f"count >= {min_bars}")
    return eligible.join(labels, "symbol", "left").selectExpr(
        "symbol", f"{fold} as fold", "known_sector"
    )


def _compute_residuals(bars: DataFrame) -> DataFrame:
    """Regress the market factor out of the scaled returns. Market returns, two rows per day, are broadcast."""
    by_symbol = Window.partitionBy("symbol")
    scaled_return = expr(
        f"greatest(-{_CLIP}, least({_CLIP}, log_return / usual)) as move"
    )
    returns = (
        compute_capped_returns(bars)
        .withColumn("usual", avg(F.abs("log_return")).over(by_symbol))
        .filter("usual > 0")
        .select("symbol", "trade_date", infer_market(), scaled_return)
    )
    market_returns = returns.groupBy("market", "trade_date").agg(
        expr("sum(move) / (count(*) + 1) as market_move")
    )
    beta = try_divide(
        expr("sum(move * market_move)").over(by_symbol),
        expr("sum(market_move * market_move)").over(by_symbol),
    )
    return (
        returns.join(broadcast(market_returns), ["market", "trade_date"])
        .withColumn("beta", beta)
        .selectExpr(
            "symbol",
            "market",
            "trade_date",
            "move - coalesce(beta, 0) * market_move as residual",
        )
    )


def _compute_sector_log_odds(
    residuals: DataFrame, label_counts: DataFrame
) -> DataFrame:
    """Compute the log odds that each symbol tracks each sector's leave-one-out residual series.

    Scores for sectors with few symbols are discounted, since their series are mostly idiosyncratic noise.
    """
    sector_series = (
        residuals.filter("label is not null")
        .groupBy("market", "trade_date", expr("label as sector"))
        .agg(expr("sum(residual) as total"), expr("count(*) as members"))
        .join(label_counts, "sector")
    )
    is_member = "int(label <=> sector)"
    return (
        residuals.join(broadcast_if_small(sector_series), ["market", "trade_date"])
        .withColumn(
            "others",
            expr(
                f"(total - {is_member} * residual) / (members - {is_member} + {_SHRINKAGE})"
            ),
        )
        .groupBy("symbol", "sector", "labels")
        .agg(
            expr(
                "try_divide(sum(residual * others), sqrt(sum(others * others))) as fit"
            )
        )
        .filter("fit is not null")
        .withColumn(
            "affinity",
            expr(f"fit * abs(fit) / 2 * labels / (labels + {_SHRINKAGE}) + ln(labels)"),
        )
        .select("symbol", "sector", "affinity")
    )
