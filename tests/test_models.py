"""Compare models with NumPy reference implementations and evaluate forecasts on holdout data."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from barmart.models import clusters, factors, forecasts, queries
from barmart.sources.inputs import read_core_history
from tests.compare import (
    assert_rows_equal,
    build_return_matrix,
    to_sorted_rows,
    run_sql_to_pandas,
)
from tests.samples import bar, make_core_df, make_df, parse_date, make_price_history

KEYS = ["ticker", "trade_date"]


def area_under_curve(scores, labels):
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def held_out(forecast_df, history, column):
    """Outer-join forecasts to the ``actual`` and ``previous`` values of ``column`` on holdout days."""
    history = history.sort_values(KEYS)
    history = history[KEYS].assign(
        actual=history[column], previous=history.groupby("ticker")[column].shift()
    )
    predictions = forecast_df.toArrow().to_pandas()
    return predictions.merge(
        history[history.trade_date >= queries.CUTOFF], "outer", KEYS
    )


def test_direction_forecast_on_held_out_days(spark, large_market_dir):
    forecast_df = queries.next_day_direction(spark, large_market_dir)
    holdout = held_out(
        forecast_df, run_sql_to_pandas("kept_returns", large_market_dir), "r"
    )
    assert (holdout.went_up == (holdout.actual > 0)).all() and holdout.prob_up.between(
        0, 1
    ).all()
    baseline_auc = area_under_curve(holdout.previous.fillna(0), holdout.went_up)
    assert area_under_curve(holdout.prob_up, holdout.went_up) >= max(
        0.5, baseline_auc - 0.01
    )
    assert ((holdout.prob_up - holdout.went_up) ** 2).mean() < 0.255


def test_volume_forecast_on_held_out_days(spark, market_dir):
    history = run_sql_to_pandas("kept_history", market_dir).query("day_volume > 0")
    holdout = held_out(
        queries.next_day_volume(spark, market_dir), history, "day_volume"
    )
    assert (holdout.predicted_volume.isna() == holdout.previous.isna()).all()
    model_errors, naive_errors = (
        np.log(holdout[name] / holdout.actual)
        for name in ("predicted_volume", "previous")
    )
    assert (model_errors**2).mean() <= 0.85 * (naive_errors**2).mean()


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_direction, forecasts.forecast_volume]
)
def test_forecast_does_not_leak_same_day_or_future_data(
    spark, market_dir, tmp_path, forecast
):
    core_df = read_core_history(spark, market_dir)
    day = parse_date("2025-01-15")
    factor = when(col("day") >= day, 3).otherwise(1)
    perturbed_df = core_df.withColumns(
        {name: col(name) * factor for name in ("day_close", "day_volume")}
    )
    predictions = []
    for history_df in (core_df, perturbed_df):
        forecast_df = forecast(history_df, queries.CUTOFF, str(tmp_path / "model"))
        as_of_df = forecast_df.where(col("trade_date") <= day)
        predictions.append(
            to_sorted_rows(as_of_df.select(*KEYS, forecast_df.columns[-1]))
        )
    assert predictions[0]
    assert_rows_equal(*predictions, tolerance=1e-6)


def test_forecasts_without_training_history_are_neutral(spark, tmp_path):
    core_df = make_core_df(
        spark, make_price_history("A", [0.01, 0.02, -0.5], start="2025-02-01")
    )
    direction_df = forecasts.forecast_direction(
        core_df, queries.CUTOFF, str(tmp_path / "direction")
    )
    assert_rows_equal(direction_df.select("prob_up"), [(0.5,)] * 3)
    volume_df = forecasts.forecast_volume(
        core_df, queries.CUTOFF, str(tmp_path / "volume")
    )
    assert_rows_equal(volume_df.select("predicted_volume"), [(1000.0,)] * 3)


def reference_garch(returns, alpha, beta):
    long_run_variance = variance = sum(r * r for r in returns) / len(returns)
    log_likelihood = 0.0
    for r in returns:
        log_likelihood -= (math.log(variance) + r * r / variance) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * r * r + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(spark, data_dir):
    matrix = build_return_matrix(data_dir, min_returns=60)
    fits = queries.volatility_forecast(spark, data_dir).collect()
    assert sorted(fit.ticker for fit in fits) == sorted(matrix.index)
    grid = [(a / 20, b / 20) for a, b in product(range(20), repeat=2) if a + b < 20]
    for fit in fits:
        returns = matrix.loc[fit.ticker].dropna().tolist()
        assert fit.return_count == len(returns)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit[-2:] == pytest.approx(reference_garch(returns, fit.alpha, fit.beta))
        assert (
            fit.log_likelihood
            >= max(reference_garch(returns, *params)[0] for params in grid) - 1e-6
        )


def test_factors_match_exact_svd(spark, data_dir, tmp_path):
    returns = build_return_matrix(data_dir, min_returns=30)
    matrix = returns.fillna(0).to_numpy()
    u, singular_values, vh = np.linalg.svd(matrix, full_matrices=False)
    explained_ratios = ((u * singular_values) ** 2).cumsum(axis=1) / (matrix**2).sum(
        axis=1, keepdims=True
    )
    expected = zip(
        returns.index,
        returns.count(axis=1),
        explained_ratios[:, 0],
        explained_ratios[:, 2],
        strict=True,
    )
    assert_rows_equal(queries.return_factors(spark, data_dir, str(tmp_path)), expected)

    def read_model_table(name, index_col):
        return (
            spark.read.parquet(f"{tmp_path}/models/{name}")
            .toArrow()
            .to_pandas()
            .set_index(index_col)
        )

    series = (
        read_model_table("factor_series", "trade_date").loc[returns.columns].to_numpy()
    )
    loadings = (
        read_model_table("factor_loadings", "ticker")
        .loc[returns.index]
        .filter(like="loading_")
    )
    rank3_approximation = u[:, :3] * singular_values[:3] @ vh[:3]
    assert loadings.to_numpy() @ series.T == pytest.approx(
        rank3_approximation, abs=1e-9
    )


def test_singular_vectors_converge_when_history_far_exceeds_block_size(spark):
    rng = np.random.default_rng(0)
    low_rank_signal = rng.normal(size=(80, 3)) * [3, 2, 1] @ rng.normal(size=(3, 5000))
    matrix = low_rank_signal + rng.normal(size=low_rank_signal.shape)
    vectors_df = spark.createDataFrame(
        [(row,) for row in matrix.tolist()], "returns ARRAY<DOUBLE>"
    )
    actual = factors.compute_top_singular_vectors(
        vectors_df, size=5000, rank=3, block=8
    )
    expected = np.linalg.svd(matrix, full_matrices=False).Vh[:3]
    assert (
        np.abs(actual.T * np.sign(np.diag(expected @ actual))[:, None] - expected).max()
        < 1e-9
    )


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir):
    history = run_sql_to_pandas("kept_history", data_dir)
    values = history[["day_open", "day_close", "high", "low", "day_volume"]]
    expected = []
    for ticker, rows in history[
        (np.isfinite(values) & (values > 0)).all(axis=1)
    ].groupby("ticker"):
        if len(rows) >= 30:
            close_open_ratio = rows.day_close / rows.day_open
            high_low_ratio = rows.high / rows.low
            features = np.log([close_open_ratio, high_low_ratio, rows.day_volume])
            centered = features - features.mean(axis=1, keepdims=True)
            precision_weighted = np.linalg.solve(
                np.cov(features) + 1e-9 * np.eye(3), centered
            )
            scores = np.sqrt((centered * precision_weighted).sum(axis=0)).tolist()
            for day, score in zip(rows.trade_date, scores, strict=True):
                expected.append((ticker, day, score, score > 4))
    assert_rows_equal(queries.anomalous_days(spark, data_dir), expected, tolerance=1e-8)


def converged_cost(points, centroids):
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


@pytest.mark.parametrize("tables", ["market_dir", "large_market_dir", "awkward_dir"])
def test_clusters_converge_near_best_random_restart_cost(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    bars = run_sql_to_pandas("clean_bars", data_dir).assign(
        hour=lambda pdf: pdf.ts.dt.hour
    )
    session_bars = bars.query("volume > 0 and 4 <= hour < 20")
    hourly_volume = session_bars.pivot_table(
        "volume", "ticker", "hour", "sum", fill_value=0
    )
    actual = queries.volume_profile_clusters(spark, data_dir, str(tmp_path))
    actual = actual.toArrow().to_pandas().set_index("ticker").sort_index()
    assert actual.volume.to_dict() == hourly_volume.sum(axis=1).to_dict()
    assert spark.read.parquet(f"{tmp_path}/models/mean_profiles").count() == 4

    points = hourly_volume.div(hourly_volume.sum(axis=1), axis=0).to_numpy()
    labels = actual.cluster.to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    rng = np.random.default_rng(4)
    best_cost = min(
        converged_cost(points, rng.choice(points, 4, replace=False)) for _ in range(50)
    )
    assert (actual.distance**2).sum() <= 1.1 * best_cost


@pytest.mark.parametrize("kinds", [1, 4])
def test_cluster_count_matches_distinct_profile_count(spark, kinds):
    hours = [10] * 30 + list(range(10, 10 + kinds))
    bars_df = make_df(
        spark, "bars", [bar(f"T{n}", f"2024-01-04 {h}:00") for n, h in enumerate(hours)]
    )
    assert (
        clusters.cluster_profiles(clusters.build_hourly_profiles(bars_df)).means.count()
        == kinds
    )
