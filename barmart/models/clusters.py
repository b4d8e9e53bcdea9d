"""K-means clustering of tickers by hourly volume profile."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, hour, lit
from pyspark.util import inheritable_thread_target

from barmart.operators.bars import without_repeats
from barmart.operators.ticker_days import by_ticker_day
from barmart.runtime import materialize

SESSION_HOURS = range(4, 20)
_MAX_CONCURRENT_FITS = 6


class ClusteringResult(NamedTuple):
    """The result of `cluster_profiles`."""

    means: DataFrame
    """One row per ``cluster``, with its centroid in ``mean_profile``."""
    members: DataFrame
    """The input profiles with their assigned ``cluster``."""


def build_hourly_profiles(archive: DataFrame) -> DataFrame:
    """Compute each ticker's total ``volume`` and hourly ``profile`` within `SESSION_HOURS`.

    The profile holds the fraction of that volume traded in each hour.
    """
    in_session = f"hour(ts) BETWEEN {SESSION_HOURS[0]} AND {SESSION_HOURS[-1]}"
    fractions = ", ".join(
        f"sum(IF(hour = {h}, volume, 0)) / sum(volume)" for h in SESSION_HOURS
    )

    def aggregate_profiles(bars: DataFrame) -> DataFrame:
        return (
            without_repeats(bars.filter(f"volume > 0 AND {in_session}"))
            .withColumn("hour", hour("ts"))
            .groupBy("ticker")
            .agg(expr("sum(volume) AS volume"), expr(f"array({fractions}) AS profile"))
        )

    return by_ticker_day(archive, aggregate_profiles)


def cluster_profiles(
    profiles: DataFrame, k: int = 4, n_init: int = 12
) -> ClusteringResult:
    """Cluster the output of `build_hourly_profiles`, keeping the best of ``n_init`` k-means runs.

    Thinly traded tickers are outliers that make about half of the runs converge to a poor local
    optimum.
    """
    points = materialize(profiles).withColumn("features", array_to_vector("profile"))
    if points.isEmpty():
        members = points.withColumn("cluster", lit(0))
    else:
        members = _fit_best_kmeans(points, k, n_init).transform(points)
    means_sql = ", ".join(
        f"avg(profile[{index}])" for index in range(len(SESSION_HOURS))
    )
    centroids = members.groupBy("cluster").agg(
        expr(f"array({means_sql}) AS mean_profile")
    )
    return ClusteringResult(centroids, members.drop("features"))


def with_centroid_distance(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each profile's Euclidean ``distance`` from its cluster centroid."""
    squared_diffs = "zip_with(profile, mean_profile, (a, b) -> (a - b) * (a - b))"
    distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    # The centroids are small enough to broadcast: one row per cluster.
    return members.join(broadcast(centroids), "cluster").withColumn(
        "distance", distance
    )


def _fit_best_kmeans(points: DataFrame, k: int, n_init: int) -> KMeansModel:
    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=100, predictionCol="cluster").fit(points)

    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        return min(
            pool.map(fit, range(n_init)), key=lambda model: model.summary.trainingCost
        )
