"""Entry points that fit each model to a directory of input tables.

Model artifacts, if any, are written under ``out_dir``, which defaults to a new scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmart.models import anomalies, clusters, factors, forecasts, volatility
from barmart.runtime import resolve_output_dir
from barmart.sources.inputs import read_bars, read_core_history
from barmart.sources.tables import overwrite_table

# Forecast models train on data before this date and score data on or after it.
CUTOFF = date(2025, 1, 1)


def next_day_direction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each ticker's daily probability of closing higher from its prior history."""
    model_path = f"{resolve_output_dir(spark, out_dir)}/models/direction"
    return forecasts.forecast_direction(
        read_core_history(spark, data_dir), cutoff, model_path
    )


def next_day_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast each ticker's daily volume from its prior history."""
    model_path = f"{resolve_output_dir(spark, out_dir)}/models/volume"
    return forecasts.forecast_volume(
        read_core_history(spark, data_dir), cutoff, model_path
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each ticker's daily returns and forecast next-day volatility."""
    return volatility.forecast_volatility(read_core_history(spark, data_dir))


def volume_profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group tickers into four clusters by hourly volume profile and save the centroids."""
    result = clusters.cluster_profiles(
        clusters.build_hourly_profiles(read_bars(spark, data_dir))
    )
    centroids = overwrite_table(
        result.means, f"{resolve_output_dir(spark, out_dir)}/models/mean_profiles"
    )
    members = clusters.with_centroid_distance(result.members, centroids)
    return members.select("ticker", "volume", "cluster", "distance")


def return_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a three-factor model of returns, and report the explained ratios per ticker."""
    model_dir = f"{resolve_output_dir(spark, out_dir)}/models"
    model = factors.fit_factors(read_core_history(spark, data_dir), rank=3)
    overwrite_table(model.series.coalesce(1), f"{model_dir}/factor_series")
    loadings = overwrite_table(model.loadings, f"{model_dir}/factor_loadings")
    return loadings.select("ticker", "return_count", "explained_1", "explained_3")


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day by Mahalanobis distance from its ticker's mean return, range and volume."""
    return anomalies.score_days(read_core_history(spark, data_dir))
