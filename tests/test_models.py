"""Model tests: holdout accuracy, agreement with brute-force references, and absence of look-ahead bias."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from barmill.models.anomalies import score_bars, with_market_and_peer_moves
from barmill.models.forecasts import forecast_moves, forecast_volume
from barmill.models.moments import fit_linear
from barmill.models.regimes import fit_regimes
from barmill.models.risk_classes import fit_risk_classes
from barmill.models.sector_inference import infer_sectors
from barmill.queries import models
from barmill.queries.settings import FORECAST_START
from barmill.queries.sql import load_statements
from barmill.sources.inputs import Inputs
from barmill.sources.versions import VersionedFolder
from tests.comparing import assert_same_rows, run_sql, run_sql_as_tuples
from tests.histories import (
    returns_to_prices,
    build_return_matrix,
    load_returns_by_symbol,
)
from tests.rows import (
    make_bars_df,
    make_input_df,
    series,
    collect_tuples,
    make_weekdays,
)


def read_side_output(spark, path):
    return spark.read.parquet(*VersionedFolder(spark, str(path)).current())


def test_least_squares_recovers_weights_or_falls_back_to_prior(spark):
    train_df = (
        spark.range(5000)
        .selectExpr("sin(id) as a", "cos(3 * id) as b")
        .selectExpr("*", "2 * a - b + 5 as y")
    )
    prior = {"a": 1.0, "b": 0.0, "1": 0.0}
    assert fit_linear(train_df, "y", prior) == pytest.approx(
        {"a": 2, "b": -1, "1": 5}, rel=1e-3
    )
    assert fit_linear(train_df.limit(0), "y", prior) == prior


@pytest.mark.parametrize("query", [models.volatility_forecast, models.expected_volume])
def test_forecasts_beat_baselines_on_holdout_period(spark, data_dir, sample_dir, query):
    forecasts_df = query(spark, data_dir)
    assert_same_rows(
        forecasts_df.drop("forecast"),
        run_sql(load_statements("partial")[query.__name__], data_dir),
    )
    pdf = forecasts_df.toPandas()
    assert np.isfinite(pdf.forecast).all() and (pdf.forecast >= 0).all()
    if data_dir == sample_dir:
        assert ((pdf.forecast - pdf.actual) ** 2).mean() < 0.8 * (
            (pdf.baseline - pdf.actual) ** 2
        ).mean()


@pytest.mark.parametrize(
    ("model", "unaffected"), [(forecast_moves, "<"), (forecast_volume, "<=")]
)
def test_forecasts_have_no_look_ahead_bias(spark, sample_dir, model, unaffected):
    bars_df = Inputs(spark, sample_dir).bars
    factor = expr("if(trade_date >= '2024-10-03', 2 + id % 9, 1)")
    perturbed_columns = {name: col(name) * factor for name in ("close_price", "volume")}
    original_df, perturbed_df = (
        model(df, FORECAST_START)
        .rows.where(f"trade_date {unaffected} '2024-10-03'")
        .drop("actual")
        for df in (bars_df, bars_df.withColumns(perturbed_columns))
    )
    assert not original_df.isEmpty()
    assert_same_rows(perturbed_df, original_df)


def test_risk_class_inertia_is_close_to_best_reference_kmeans_run(
    spark, data_dir, tmp_path
):
    clusters_pdf = (
        models.risk_clusters(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("symbol")
    )
    volumes = dict(
        run_sql_as_tuples(
            "SELECT symbol, avg(greatest(volume, 0)) FROM stock_prices_raw GROUP BY 1",
            data_dir,
        )
    )
    features = {
        symbol: [
            np.log(0.001 + np.abs(list(returns.values())).clip(max=0.2).mean()),
            np.log1p(volumes[symbol]),
        ]
        for symbol, returns in load_returns_by_symbol(data_dir).items()
        if len(returns) >= 60
    }
    points = np.array([features[symbol] for symbol in clusters_pdf.index])
    assert len(clusters_pdf) == len(features) and clusters_pdf[
        ["log_move", "log_volume"]
    ].to_numpy() == pytest.approx(points)
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
            for k in set(labels)
        )

    def run_reference_kmeans(seed: int) -> float:
        centroids = np.random.default_rng(seed).permutation(points)[:5]
        for _ in range(50):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        return compute_inertia(labels)

    assert compute_inertia(clusters_pdf.cluster_no.to_numpy()) <= 1.05 * min(
        map(run_reference_kmeans, range(30))
    )
    assert dict(
        collect_tuples(read_side_output(spark, tmp_path), "cluster_no", "symbols")
    ) == Counter(clusters_pdf.cluster_no)
    assert set(clusters_pdf.cluster_no) == set(range(5))


@pytest.mark.parametrize(
    ("volumes", "clusters"),
    [([5, 5, 5], 1), ([5, 5, 70, 900], 3), ([0, *range(10**9, 10**9 + 7)], 5)],
)
def test_risk_class_count_is_capped_by_distinct_points(spark, volumes, clusters):
    bars_df = make_bars_df(
        spark,
        *(series(f"S{n}", [3] * 61, volume=volume) for n, volume in enumerate(volumes)),
    )
    assignments = set(
        collect_tuples(fit_risk_classes(bars_df).symbols, "log_volume", "cluster_no")
    )
    assert len(assignments) == len(set(volumes)) and {
        cluster_no for _, cluster_no in assignments
    } == set(range(clusters))


def test_return_factors_match_svd_explained_variance(spark, data_dir, tmp_path):
    symbols, days, returns = build_return_matrix(data_dir)
    actual_symbols, total_ss, explained_ss, loadings = zip(
        *collect_tuples(models.return_factors(spark, data_dir, str(tmp_path)))
    )
    factor_days, factors = zip(*collect_tuples(read_side_output(spark, tmp_path)))
    loadings = np.array(loadings)
    factors = np.array(factors)

    assert (list(actual_symbols), list(factor_days)) == (symbols, days)
    assert factors.T @ factors == pytest.approx(np.eye(5), abs=1e-9)
    assert loadings == pytest.approx(returns @ factors, abs=1e-9)
    assert total_ss == pytest.approx(
        (returns**2).sum(axis=1)
    ) and explained_ss == pytest.approx((loadings**2).sum(axis=1))
    assert (np.diff((loadings**2).sum(axis=0)) <= 0).all()
    assert sum(explained_ss) == pytest.approx(
        (np.linalg.svd(returns, compute_uv=False)[:5] ** 2).sum(), rel=0.005
    )


def test_sector_inference_beats_majority_class_baseline(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    result = infer_sectors(inputs.bars, inputs.sectors)
    holdout_matches = collect_tuples(
        result.symbols.where("fold = 'test'"), "known_sector = predicted_sector"
    )
    assert len(holdout_matches) > 50 and result.model_accuracy == pytest.approx(
        np.mean(holdout_matches)
    )
    assert result.model_accuracy > 0.9 and result.baseline_accuracy < 0.3


def test_sector_inference_distinguishes_hundreds_of_small_sectors(spark):
    symbol_days_df = spark.range(300 * 8 * 80).selectExpr(
        "id div 80 as member", "int(id % 80) as day"
    )
    log_price_expr = "(hash(member % 300, day) + hash(day, member, 1) / 5) / 1e11"
    close_expr = f"cast(100 * exp({log_price_expr}) as decimal(15,4)) as close_price"
    bars_df = symbol_days_df.selectExpr(
        "string(member) as symbol",
        "date_add('2024-01-01', day) as trade_date",
        close_expr,
    )
    sectors_df = spark.range(300 * 8).selectExpr(
        "string(id) as symbol", "string(id % 300) as sector"
    )
    result = infer_sectors(bars_df, sectors_df)
    assert result.model_accuracy > 0.99 and result.baseline_accuracy < 0.02


def test_holdout_labels_and_peer_groups_do_not_leak_into_predictions(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    original_df = models.infer_sector(spark, data_dir)
    rows = original_df.collect()
    assert (
        len(rows) == inputs.bars.groupBy("symbol").count().where("count >= 60").count()
    )
    assert {row.predicted_sector for row in rows} <= {
        row.known_sector for row in rows if row.fold == "train"
    }
    for row in rows:
        is_holdout = hashlib.md5(row.symbol.encode()).hexdigest()[0] in "012"
        assert row.fold == (
            "unlabelled"
            if row.known_sector is None
            else "test" if is_holdout else "train"
        )

    relabelled_df = inputs.sectors.selectExpr(
        "symbol", "if(md5(symbol) < '3', 'Other', sector) as sector"
    )
    perturbed_df = infer_sectors(inputs.bars, relabelled_df).symbols
    assert collect_tuples(perturbed_df, "symbol", "predicted_sector") == collect_tuples(
        original_df, "symbol", "predicted_sector"
    )


def test_injected_anomalies_score_higher_than_peer_group_crash(spark):
    rng = np.random.default_rng(2)
    group_returns = rng.normal(0, 0.015, (4, 200))
    group_returns[0, 150] = -0.08
    histories = []
    for n in range(24):
        returns = group_returns[n % 4] + rng.normal(0, 0.005, 200)
        returns[120] -= 0.08 * (n == 1)
        histories.append(series(f"S{n:02d}", returns_to_prices(returns)))
        for prev_bar, bar in zip(histories[-1], histories[-1][1:]):
            bar.update(
                open_price=prev_bar["close_price"], volume=int(rng.lognormal(10, 0.3))
            )
            bar.update(high_price=max(bar["open_price"], bar["close_price"]) + 40)
            bar.update(low_price=min(bar["open_price"], bar["close_price"]) - 40)
    histories[2][90]["volume"] *= 200
    histories[3][60]["high_price"] -= 60
    sectors_df = make_input_df(
        spark, "symbol_sectors", [(f"S{n:02d}", "All", n % 4) for n in range(24)]
    )

    top_anomalies_df = (
        score_bars(make_bars_df(spark, *histories), sectors_df)
        .orderBy(desc("anomaly_score"))
        .limit(3)
    )
    days = make_weekdays(200)
    assert collect_tuples(top_anomalies_df, "symbol", "trade_date", "main_cause") == [
        ("S01", days[120], "move"),
        ("S02", days[90], "volume"),
        ("S03", days[60], "impossible"),
    ]


def test_peer_move_is_leave_one_out_mean(spark):
    moves_df = spark.sql(
        "select *, date'2024-01-02' as trade_date "
        "from values ('A', 3D), ('B', 3D), ('C', 3D), ('D', 1D), ('E', 4D), ('F', null), ('G', 2D) as t(symbol, move)"
    )
    sectors_df = make_input_df(
        spark,
        "symbol_sectors",
        [(symbol, "All", index // 3) for index, symbol in enumerate("ABCDEFG")],
    )
    peer_moves = collect_tuples(
        with_market_and_peer_moves(moves_df, sectors_df), "symbol", "peer_move"
    )
    assert [move for _, move in peer_moves] == [3, 3, 3, 4, 1, 2.5, 0]


def test_flat_price_is_anomalous_only_for_normally_active_symbol(spark):
    active_closes = returns_to_prices(np.random.default_rng(3).normal(0, 0.01, 100))
    illiquid_closes = [1000 + n // 10 for n in range(100)]
    bars_df = make_bars_df(
        spark,
        series("FROZEN", active_closes + active_closes[-1:] * 8),
        series("SLUGGISH", illiquid_closes),
    )
    scores_df = (
        score_bars(bars_df, make_input_df(spark, "symbol_sectors", []))
        .groupBy("symbol")
        .max("stillness_surprise")
    )
    assert [score > 6 for _, score in collect_tuples(scores_df)] == [True, False]


def test_every_bar_gets_one_finite_anomaly_score(spark, data_dir):
    scores_pdf = models.bar_anomaly_scores(spark, data_dir).toPandas()
    assert (
        len(scores_pdf) == Inputs(spark, data_dir).bars.count()
        and not scores_pdf.duplicated(["symbol", "trade_date"]).any()
    )
    assert (
        np.isfinite(scores_pdf.select_dtypes(float)).all(axis=None)
        and scores_pdf.anomaly_score.median() < 2.5
    )


def test_hidden_regimes_are_recovered(spark):
    rng = np.random.default_rng(6)
    is_turbulent = np.zeros((30, 500), dtype=bool)
    for day in range(1, 500):
        is_turbulent[:, day] = is_turbulent[:, day - 1] ^ (
            rng.random(30) < np.where(is_turbulent[:, day - 1], 0.03, 0.01)
        )
    returns = rng.normal(
        0, np.where(is_turbulent, 3, 1) * rng.uniform(0.003, 0.015, (30, 1))
    )
    histories = [
        series(f"S{n:02d}", returns_to_prices(symbol_returns))
        for n, symbol_returns in enumerate(returns)
    ]
    regimes = fit_regimes(make_bars_df(spark, *histories))

    regimes_pdf = regimes.days.toPandas().sort_values(["symbol", "trade_date"])
    true_states = is_turbulent.ravel()
    assert (
        ((regimes_pdf.regime == "turbulent") == true_states).mean()
        > ((regimes_pdf.p_turbulent_live > 0.5) == true_states).mean()
        > 0.9
    )
    assert regimes.model.leave == pytest.approx((0.01, 0.03), rel=0.4)
    assert regimes.model.variance[1] / regimes.model.variance[0] == pytest.approx(
        9, rel=0.25
    )


def test_every_bar_gets_regime_probabilities(spark, data_dir):
    regimes_pdf = models.volatility_regimes(spark, data_dir).toPandas()
    assert sorted(zip(regimes_pdf.symbol, regimes_pdf.trade_date)) == collect_tuples(
        Inputs(spark, data_dir).bars, "symbol", "trade_date"
    )
    assert regimes_pdf.p_turbulent.between(0, 1).all() and np.allclose(
        regimes_pdf.p_calm + regimes_pdf.p_turbulent, 1
    )


def test_bar_without_return_gets_predicted_regime_probability(spark):
    closes = [*returns_to_prices(np.random.default_rng(4).normal(0, 0.01, 60)), 0]
    regimes = fit_regimes(
        make_bars_df(spark, series("AAA", closes), series("ONCE", [5]))
    )
    *_, p_previous, p_no_return, p_single_bar = (
        row[-1]
        for row in collect_tuples(
            regimes.days, "symbol", "trade_date", "p_turbulent_live"
        )
    )
    p_to_turbulent, p_to_calm = regimes.model.leave
    assert p_no_return == pytest.approx(
        p_previous * (1 - p_to_calm) + (1 - p_previous) * p_to_turbulent
    )
    assert p_single_bar == pytest.approx(p_to_turbulent / (p_to_turbulent + p_to_calm))
