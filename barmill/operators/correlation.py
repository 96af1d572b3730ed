"""Correlation of symbol returns with a benchmark, with peers and across markets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, expr, lead

from barmill.functions.labels import infer_market
from barmill.operators.components import connected_components
from barmill.operators.series import (
    collect_series,
    to_dense_returns,
    slice_batches,
    compute_log_returns,
    build_return_vectors,
)
from barmill.operators.tiles import TILE_KEY, replicate_to_tiles

# Minimum number of overlapping days for a meaningful comparison of two series.
MIN_SHARED_DAYS = 60
PEER_BLOCK_SIZE = 256


def compute_rolling_beta(
    bars: DataFrame, benchmark: str, days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Compute beta and correlation against the benchmark over a rolling window of ``days`` overlapping returns.

    The benchmark is broadcast, since it has only one row per day. Spark's sliding window frames
    recompute three moments for every row, which is several times slower than using NumPy.
    """
    is_benchmark = col("symbol") == benchmark
    benchmark_returns = compute_log_returns(bars.filter(is_benchmark)).selectExpr(
        "trade_date", "log_return as index_return"
    )
    paired_returns = compute_log_returns(bars.filter(~is_benchmark)).join(
        broadcast(benchmark_returns), "trade_date"
    )

    def regress_batch(histories: pa.RecordBatch) -> pa.RecordBatch:
        # The histories are concatenated, so drop windows that cross a symbol boundary.
        dates, *returns = histories["series"].flatten().flatten()
        symbol_idx = histories["series"].value_parent_indices().to_numpy()
        starts = np.flatnonzero(
            symbol_idx[: len(symbol_idx) - days + 1] == symbol_idx[days - 1 :]
        )
        y, x = (
            _center_rows(sliding_window_view(column.to_numpy(), days)[starts])
            for column in returns
        )
        sum_xy = _row_dot_products(y, x)
        sum_yy = _row_dot_products(y, y)
        sum_xx = _row_dot_products(x, x)
        return pa.record_batch(
            {
                "symbol": histories["symbol"].take(symbol_idx[starts]),
                "trade_date": dates.take(starts + days - 1),
                "beta": _safe_divide(sum_xy, sum_xx),
                "correlation": _safe_divide(sum_xy, np.sqrt(sum_yy * sum_xx)),
            }
        )

    return (
        collect_series(paired_returns, "log_return", "index_return")
        .filter(f"size(series) >= {days}")
        .mapInArrow(
            lambda batches: map(regress_batch, slice_batches(batches, symbols=16)),
            "symbol string, trade_date date, beta double, correlation double",
        )
    )


def compute_cross_market_correlation(
    bars: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Correlate each Indian listing's returns with the mean US return of the previous session.

    US returns are forward-filled over the following days, which turns the as-of join into
    an equi-join against a broadcast table with one row per calendar day.
    """
    returns = compute_log_returns(bars).select("*", infer_market())
    us_returns = (
        returns.filter("market = 'US'")
        .groupBy("market", "trade_date")
        .agg(expr("avg(log_return) as us_move"))
    )
    lagged_us_returns = us_returns.withColumn(
        "next_date",
        lead("trade_date").over(Window.partitionBy("market").orderBy("trade_date")),
    ).selectExpr(
        "us_move",
        f"explode(sequence(trade_date + 1, least(next_date, trade_date + {max_lag_days}))) as trade_date",
    )
    correlation = """
        case when min(log_return) < max(log_return) and min(us_move) < max(us_move)
             then try_divide(covar_pop(log_return, us_move), sqrt(var_pop(log_return) * var_pop(us_move)))
        end"""
    return (
        returns.filter("market = 'IN'")
        .join(broadcast(lagged_us_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            expr("int(count(*)) as paired_days"), expr(f"{correlation} as correlation")
        )
        .filter(f"paired_days >= {MIN_SHARED_DAYS}")
    )


def peer_correlations(
    bars: DataFrame, sectors: DataFrame, block_size: int = PEER_BLOCK_SIZE
) -> DataFrame:
    """Compute pairwise return correlations for symbols in the same peer group with enough overlapping days."""

    def correlate_pairs(tile: pa.Table) -> pa.Table:
        symbols, a, b, shared_days, correlation = _correlate_tile(tile)
        return pa.table(
            {
                "symbol_a": symbols.take(a),
                "symbol_b": symbols.take(b),
                "shared_days": shared_days.astype(np.int32),
                "correlation": pa.array(correlation, mask=np.isnan(correlation)),
            }
        )

    schema = "symbol_a string, symbol_b string, shared_days int, correlation double"
    return (
        _apply_per_peer_tile(bars, sectors, block_size, correlate_pairs, schema)
        .groupBy("symbol_a", "symbol_b")
        .agg(
            expr("min(shared_days) as shared_days"),
            expr("min(correlation) as correlation"),
        )
    )


def comovement_clusters(
    bars: DataFrame,
    sectors: DataFrame,
    threshold: float = 0.6,
    block_size: int = PEER_BLOCK_SIZE,
) -> DataFrame:
    """Cluster symbols into connected components, linking peers whose correlation is at least ``threshold``."""

    def build_spanning_edges(tile: pa.Table) -> pa.Table:
        """Return one edge per symbol, to the minimum symbol of its component within the tile."""
        symbols, a, b, _, correlation = _correlate_tile(tile)
        a = a[correlation >= threshold]
        b = b[correlation >= threshold]
        labels = np.arange(len(symbols))
        while (labels[a] != labels[b]).any():
            min_labels = np.minimum(labels[a], labels[b])
            np.minimum.at(labels, a, min_labels)
            np.minimum.at(labels, b, min_labels)
        return pa.table({"symbol": symbols, "reaches": symbols.take(labels)})

    edges = _apply_per_peer_tile(
        bars, sectors, block_size, build_spanning_edges, "symbol string, reaches string"
    )
    non_root_members = connected_components(edges).toDF("symbol", "cluster_symbol")
    return (
        bars.select("symbol")
        .distinct()
        .join(non_root_members, "symbol", "left")
        .withColumn("cluster_symbol", coalesce("cluster_symbol", "symbol"))
        .join(
            non_root_members.groupBy("cluster_symbol").count(), "cluster_symbol", "left"
        )
        .selectExpr(
            "symbol", "cluster_symbol", "1 + coalesce(count, 0) as cluster_size"
        )
    )


def _apply_per_peer_tile(
    bars: DataFrame,
    sectors: DataFrame,
    block_size: int,
    tile_func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to the return vectors in each tile of each peer group.

    Each history is shuffled as a single row and each tile is processed with matrix products,
    which avoids materialising a row per pair and day.
    """
    members = sectors.select("symbol", "peer_group").dropna().distinct()
    vectors = build_return_vectors(compute_log_returns(bars), MIN_SHARED_DAYS)
    tiled = vectors.join(
        replicate_to_tiles(members, ["peer_group"], block_size), "symbol"
    )
    return tiled.groupBy("peer_group", *TILE_KEY).applyInArrow(tile_func, schema)


def _correlate_tile(
    tile: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's sorted symbols, then each pair's indices (a < b), shared day count and correlation."""
    tile = tile.sort_by("symbol")
    _, returns = to_dense_returns(tile, fill=np.nan)
    observed = (~np.isnan(returns)).astype(float)
    centred = np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
    low_block, high_block = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in TILE_KEY
    )

    shared_days = observed[low_block] @ observed[high_block].T
    pair_mask = shared_days >= MIN_SHARED_DAYS
    if np.array_equal(low_block, high_block):
        pair_mask = np.triu(pair_mask, 1)
    i, j = np.nonzero(pair_mask)
    a = low_block[i]
    b = high_block[j]
    n = shared_days[i, j]

    def sum_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left[low_block] @ right[high_block].T)[i, j]

    sum_a = sum_products(centred, observed)
    sum_b = sum_products(observed, centred)
    sum_sq_a = sum_products(centred**2, observed)
    sum_sq_b = sum_products(observed, centred**2)
    sq_dev_a = sum_sq_a - sum_a**2 / n
    sq_dev_b = sum_sq_b - sum_b**2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (sum_products(centred, centred) - sum_a * sum_b / n) / np.sqrt(
            sq_dev_a * sq_dev_b
        )
    # The sums lose precision when a series is nearly constant on the shared days, so recompute those pairs directly.
    for k in np.flatnonzero(
        (sq_dev_a <= 1e-4 * sum_sq_a) | (sq_dev_b <= 1e-4 * sum_sq_b)
    ):
        correlation[k] = _pearson(returns[a[k]], returns[b[k]])
    return tile["symbol"], np.minimum(a, b), np.maximum(a, b), n, correlation


def _center_rows(windows: np.ndarray) -> np.ndarray:
    """Subtract each row's mean. Shifting by the first value beforehand makes constant rows exactly zero."""
    shifted = windows - windows[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
    undefined = denominator == 0
    return pa.array(numerator / np.where(undefined, 1, denominator), mask=undefined)


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    valid_mask = ~(np.isnan(x) | np.isnan(y))
    x, y = x[valid_mask], y[valid_mask]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
