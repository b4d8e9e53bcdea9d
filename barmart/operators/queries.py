"""Read-only queries over the data layers. Each takes a Spark session and the input directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barmart.operators import daily
from barmart.operators.bars import (
    filter_complete_bars,
    count_deliveries,
    deduplicate_bars,
    without_repeats,
)
from barmart.operators.mart import get_daily_as_of_records, summarise_latest_days
from barmart.operators.ticker_days import Routes, by_ticker_day
from barmart.operators.watchlists import (
    join_watchlists,
    filter_watched_bars,
    get_watched_tickers,
)
from barmart.runtime import materialize
from barmart.schemas import MART, SUMMARY, TICKER_DAY
from barmart.sources.inputs import (
    read_bars,
    read_core_history,
    read_trading_days,
    read_watchlists,
)


def dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct bar with its delivery count and first and last load times."""
    return count_deliveries(read_bars(spark, data_dir))


def bar_day_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its day's totals, open, close and extremes."""
    return daily.with_day_statistics(read_bars(spark, data_dir))


def extreme_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every minute in which a ticker reached its daily peak volume, high or low."""
    bars = read_bars(spark, data_dir)
    return by_ticker_day(
        bars, daily.extreme_times, crowded_transform=daily.crowded_extreme_times
    )


def daily_summary_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily summaries with one row for each combination of tied extreme minutes."""
    summaries = daily.summarise_archive(read_bars(spark, data_dir), daily.TiePolicy.ALL)
    return summaries.drop("day")


def daily_summary_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily summaries as legacy loaders stored them, matching peak volumes across days."""
    summaries = daily.summarise_archive(
        read_bars(spark, data_dir), daily.TiePolicy.COMPAT
    )
    return summaries.drop("day")


def watchlist_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest trading day of each ticker in each watchlist."""
    watchlists = read_watchlists(spark, data_dir)
    latest = summarise_latest_days(
        read_bars(spark, data_dir), get_watched_tickers(watchlists)
    )
    metric_cols = [name for name in MART.names if name not in ("ticker", "company")]
    return join_watchlists(latest, watchlists).selectExpr(
        "watchlist_id", "ticker", *metric_cols
    )


def mart_as_of_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the mart's metrics as of each past trading day, since loads overwrite them."""
    core = read_core_history(spark, data_dir).drop("company")
    metric_cols = ["date", "day_volume", "day_open", "day_close", "diff_exchange"]
    as_of_records = get_daily_as_of_records(core, read_trading_days(spark, data_dir))
    return as_of_records.selectExpr(
        "as_of", "ticker", *metric_cols, "datediff(as_of, day) AS age_days"
    )


def filter_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, deduplicated bars of tickers on any watchlist."""
    watched_bars = filter_watched_bars(
        read_bars(spark, data_dir), read_watchlists(spark, data_dir)
    )
    return deduplicate_bars(watched_bars).drop("day")


def filter_previous_day(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Preview a daily load: summarise the day before ``run_date``, or the latest day if omitted."""
    bars = filter_complete_bars(read_bars(spark, data_dir))
    day = (
        run_date - timedelta(days=1)
        if run_date
        else bars.selectExpr("max(day)").first()[0]
    )
    return daily.summarise(without_repeats(bars), day=day).selectExpr(*SUMMARY.names)


def join_peak_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes legacy loaders report as volume peaks, flagging true same-day peaks."""
    archive = read_bars(spark, data_dir)
    peaks = (
        filter_complete_bars(archive)
        .groupBy(*TICKER_DAY)
        .agg(expr("max(volume) AS max_volume"))
    )
    daily_peaks = materialize(peaks)
    routes = Routes.of(archive)
    matches = daily.find_peak_volume_matches(
        routes.thinned(), daily_peaks, routes.width
    ).join(daily_peaks, TICKER_DAY)
    return matches.selectExpr(
        *TICKER_DAY, "ts", "volume", "volume = max_volume AS own_peak"
    )
