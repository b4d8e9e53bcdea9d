"""Co-movement analytics: market betas, watchlist indexes, correlations and correlated groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    product,
    regr_intercept,
    regr_slope,
    when,
)

from barmart.analytics.series import compute_daily_returns, build_return_vectors
from barmart.functions.prices import correlation, varies
from barmart.operators.components import connected_components
from barmart.operators.skew import salted_join, tile_groups
from barmart.operators.watchlists import join_watchlists, members, get_watched_tickers
from barmart.runtime import collect_distinct_dates, materialize, get_shuffle_partitions

MIN_RETURNS = 30

# Each joined pair holds two full return vectors, so hot tickers are salted at a low row count.
_PAIRS_PER_SHARD = 5_000


def compute_betas(core_df: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on the equal-weighted market return."""
    returns = materialize(compute_daily_returns(core_df))
    market_returns = returns.groupBy("trade_date").agg(
        expr("avg(day_return) AS market_return")
    )
    market_has_variance = varies("market_return")
    return (
        # Market returns have one row per date, so they are small enough to broadcast.
        returns.join(broadcast(market_returns), "trade_date")
        .groupBy("ticker")
        .agg(
            expr("count(*) AS return_count"),
            when(market_has_variance, regr_slope("day_return", "market_return")).alias(
                "beta"
            ),
            when(
                market_has_variance, regr_intercept("day_return", "market_return")
            ).alias("alpha"),
            correlation("day_return", "market_return").alias("correlation"),
        )
        .filter(f"return_count >= {min_returns}")
    )


def compute_watchlist_returns(core_df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute ``mean_return`` and the count of ``members`` with a return per watchlist and date."""
    return (
        join_watchlists(compute_daily_returns(core_df), watchlists)
        .groupBy("watchlist_id", "trade_date")
        .agg(expr("count(*) AS members"), expr("avg(day_return) AS mean_return"))
    )


def build_equal_weight_indexes(core_df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Build a base-100 index per watchlist by compounding its members' mean daily return."""
    cumulative_window = Window.partitionBy("watchlist_id").orderBy("trade_date")
    index_level = 100 * product(expr("1 + mean_return")).over(cumulative_window)
    return compute_watchlist_returns(core_df, watchlists).withColumn(
        "index_level", index_level
    )


def find_watchlist_pairs(memberships: DataFrame, block_size: int = 256) -> DataFrame:
    """Return the ticker pairs that share a watchlist, with their ``shared_lists`` count.

    The analysis needs every pair, so none can be pruned. Large watchlists are split into tiles
    to limit each self-join task to about ``block_size`` squared pairs per watchlist.
    """
    tiled = tile_groups(memberships, ["watchlist_id"], "ticker", block_size)
    tile_keys = ["watchlist_id", "block_a", "block_b"]
    num_partitions = get_shuffle_partitions(memberships.sparkSession)
    left = tiled.select("ticker", "watchlist_id", "block", "other_block").toDF(
        "ticker_a", *tile_keys
    )
    right = tiled.select("ticker", "watchlist_id", "other_block", "block").toDF(
        "ticker_b", *tile_keys
    )
    return (
        left.repartition(num_partitions, *tile_keys)
        .join(right.repartition(num_partitions, *tile_keys), tile_keys)
        .filter("ticker_a < ticker_b")
        .groupBy("ticker_a", "ticker_b")
        .agg(expr("count(*) AS shared_lists"))
    )


def _build_watchlist_vectors(core_df: DataFrame, watchlists: DataFrame) -> DataFrame:
    vectors = build_return_vectors(
        compute_daily_returns(core_df),
        collect_distinct_dates(core_df, "day"),
        min_returns=1,
    )
    return materialize(vectors.join(get_watched_tickers(watchlists), "ticker"))


def _correlate(vectors: DataFrame, watchlists: DataFrame, min_days: int) -> DataFrame:
    """Join each pair to its return vectors, then explode and correlate them without a shuffle."""
    vectors = vectors.filter(f"return_count >= {min_days}")
    eligible_tickers = vectors.select("ticker")
    memberships = salted_join(
        members(watchlists), eligible_tickers, ["ticker"], ["watchlist_id"]
    )
    # Pairs are small but expensive to process, so spread them across all shuffle partitions.
    pairs = materialize(find_watchlist_pairs(materialize(memberships))).repartition(
        get_shuffle_partitions(vectors.sparkSession), "ticker_a", "ticker_b"
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        side_vectors = vectors.selectExpr(
            f"ticker AS ticker_{side}", f"returns AS returns_{side}"
        )
        pairs = salted_join(
            pairs,
            side_vectors,
            [f"ticker_{side}"],
            [f"ticker_{other_side}"],
            rows_per_shard=_PAIRS_PER_SHARD,
        )
    return (
        pairs.selectExpr("* EXCEPT (returns_a)", "posexplode(returns_a) AS (slot, a)")
        .withColumn("b", expr("returns_b[slot]"))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("ticker_a", "ticker_b", "shared_lists")
        .agg(
            expr("count(*) AS common_days"), correlation("a", "b").alias("correlation")
        )
        .filter(f"common_days >= {min_days}")
    )


def compute_pair_correlations(
    core_df: DataFrame, watchlists: DataFrame, min_days: int = MIN_RETURNS
) -> DataFrame:
    """Compute return correlations over overlapping days for tickers that share a watchlist."""
    return _correlate(
        _build_watchlist_vectors(core_df, watchlists), watchlists, min_days
    )


def find_correlated_groups(
    core_df: DataFrame,
    watchlists: DataFrame,
    threshold: float = 0.8,
    min_days: int = MIN_RETURNS,
) -> DataFrame:
    """Group watchlist tickers into connected components of the correlation graph.

    Edges are the pairs from `compute_pair_correlations` with a correlation >= ``threshold``.
    """
    vectors = _build_watchlist_vectors(core_df, watchlists)
    correlated_pairs = _correlate(vectors, watchlists, min_days).filter(
        f"correlation >= {threshold}D"
    )
    edges = materialize(correlated_pairs.select("ticker_a", "ticker_b"))
    degrees = (
        edges.selectExpr("explode(array(ticker_a, ticker_b)) AS ticker")
        .groupBy("ticker")
        .agg(expr("count(*) AS links"))
    )
    groups = connected_components(edges, "ticker_a", "ticker_b").toDF(
        "ticker", "group_ticker"
    )
    group_sizes = groups.groupBy("group_ticker").agg(expr("count(*) AS group_size"))
    connected_tickers = salted_join(
        groups, group_sizes, ["group_ticker"], ["ticker"]
    ).join(degrees, "ticker")
    return vectors.join(connected_tickers, "ticker", "left").selectExpr(
        "ticker",
        "coalesce(group_ticker, ticker) AS group_ticker",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(links, 0) AS links",
    )
