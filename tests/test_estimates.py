"""Compare sketch estimates and approximate similarity search with exact results."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from barmart.analytics import queries, similarity
from barmart.runtime import create_local_df
from barmart.schemas import DOUBLE, STRING, schema
from tests.compare import build_return_matrix, run_sql, run_sql_to_pandas


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    bars = run_sql_to_pandas("clean_bars", data_dir)
    groups = {
        ("ticker", ticker): rows.volume for ticker, rows in bars.groupby("ticker")
    }
    groups["market", ""] = bars.volume
    actual = queries.approx_volume_quantiles(spark, data_dir).collect()
    assert sorted((row.scope, row.ticker) for row in actual) == sorted(groups)
    for row in actual:
        volumes = groups[row.scope, row.ticker].to_numpy()
        assert row.bar_count == len(volumes)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in volumes
            assert (volumes < estimate).sum() <= (quantile + 0.001) * len(volumes) + 1
            assert (volumes <= estimate).sum() >= (quantile - 0.001) * len(volumes) - 1


@pytest.mark.parametrize("tables", ["large_market_dir", "awkward_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """
        SELECT grain, date_trunc(grain, ts)::DATE AS start, count(*), count(DISTINCT ticker),
               count(DISTINCT (ticker, date_trunc('minute', ts)))
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM bars WHERE ts IS NOT NULL)
        GROUP BY grain, start"""
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
    )
    actual = sorted(queries.approx_distinct_coverage(spark, data_dir).collect())
    for approx_row, exact_row in zip(actual, expected, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def assert_finds_close_pairs(actual, tickers, matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    similar_indices = np.argwhere(cosines >= 0.9)
    expected_pairs = {
        (tickers[i], tickers[j]): cosines[i, j]
        for i, j in similar_indices
        if tickers[i] < tickers[j]
    }
    actual_pairs = {(row.ticker_a, row.ticker_b): row.similarity for row in actual}
    assert len(actual_pairs) == len(actual) >= 0.97 * len(expected_pairs) > 0
    assert actual_pairs == pytest.approx(
        {pair: expected_pairs[pair] for pair in actual_pairs}
    )


@pytest.mark.parametrize("tables", ["large_market_dir", "awkward_dir"])
def test_similar_tickers_recall_against_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns = build_return_matrix(data_dir, min_returns=30).fillna(0)
    actual = queries.approx_similar_tickers(spark, data_dir).collect()
    assert_finds_close_pairs(actual, returns.index, returns.to_numpy())


def test_skewed_lsh_bucket_is_fully_searched(spark):
    rng = np.random.default_rng(3)
    dense_cluster = rng.normal(size=40) + rng.normal(0, 0.3, (150, 40))
    matrix = np.vstack(
        [dense_cluster, dense_cluster[:5] * 3, rng.normal(size=(300, 40))]
    )
    tickers = [f"T{n:03}" for n in range(len(matrix))]
    vector_schema = schema(ticker=STRING, returns=ArrayType(DOUBLE))
    vectors_df = create_local_df(
        spark, zip(tickers, matrix.tolist(), strict=True), vector_schema
    )
    actual = similarity.find_similar_vectors(
        vectors_df, 40, 0.9, block_size=32
    ).collect()
    assert_finds_close_pairs(actual, tickers, matrix)


def test_lsh_buckets_stay_small_as_ticker_count_grows():
    small, large = (
        similarity.Banding.for_search(n, 0.9, 0.005) for n in (5_000, 5_000_000)
    )
    assert 5_000_000 / 2**large.bits <= 128
    assert small.bands < large.bands < 100
