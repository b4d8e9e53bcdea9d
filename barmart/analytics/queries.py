"""Entry points that run each analytics query against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from barmart.analytics import (
    comovement,
    indicators,
    intraday,
    market,
    risk,
    similarity,
    sketches,
    trends,
)
from barmart.operators.bars import filter_complete_bars
from barmart.operators.daily import summarise_days
from barmart.operators.ticker_days import transform_across_days, by_ticker_day
from barmart.runtime import resolve_output_dir
from barmart.sources.inputs import (
    read_bars,
    read_companies,
    read_core_history,
    read_trading_days,
    read_watchlists,
)
from barmart.sources.tables import overwrite_table


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute bars to 5-, 15-, 30- and 60-minute bars."""
    return by_ticker_day(read_bars(spark, data_dir), intraday.resample)


def latest_100_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest 100 archived bars, matching the source's compact view."""
    return intraday.get_latest_bars(
        filter_complete_bars(read_bars(spark, data_dir)), 100
    )


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, turnover and VWAP for pre-market, regular and after-hours trading."""
    return by_ticker_day(read_bars(spark, data_dir), intraday.vwap_by_phase)


def running_day_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative daily metrics at each traded minute."""
    return by_ticker_day(read_bars(spark, data_dir), intraday.running_totals)


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all tickers to an hourly grid, forward-filling the last known price."""
    bars = filter_complete_bars(read_bars(spark, data_dir))
    return intraday.resample_hourly_prices(bars, read_trading_days(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per ticker and day."""
    return by_ticker_day(
        read_bars(spark, data_dir),
        intraday.realized_moves,
        crowded_transform=intraday.crowded_realized_moves,
    )


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volume distribution across half-hour slots of the day."""
    return transform_across_days(read_bars(spark, data_dir), intraday.volume_by_slot)


def extreme_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-wide distribution of daily highs, lows and volume peaks by hour."""
    # Duplicates do not affect minima or maxima, so deduplication is unnecessary.
    return market.count_extremes_by_hour(
        summarise_days(filter_complete_bars(read_bars(spark, data_dir)))
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers, losers and most active tickers."""
    summaries = market.summarise_priced_bars(read_bars(spark, data_dir))
    return market.build_leaderboards(summaries, read_companies(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and volumes of advancing and declining tickers."""
    return market.compute_market_breadth(
        market.summarise_priced_bars(read_bars(spark, data_dir))
    )


def weekly_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily summaries into weekly and monthly series."""
    return trends.roll_up_by_period(read_core_history(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's overnight gap, close-to-close return and cumulative return."""
    return trends.compute_daily_changes(read_core_history(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20- and 50-day moving averages of the close, with two-sigma Bollinger Bands."""
    return trends.compute_bollinger_bands(read_core_history(spark, data_dir))


def new_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that break out of the range of the previous 90 days."""
    return trends.detect_breakouts(read_core_history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and whether the price recovered."""
    return trends.compute_max_drawdowns(read_core_history(spark, data_dir))


def price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's streaks of three or more consecutive up days or down days."""
    return trends.detect_streaks(read_core_history(spark, data_dir))


def unusual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a ticker traded at least three times its baseline volume."""
    return trends.detect_volume_surges(read_core_history(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close, the MACD line and its signal line."""
    return indicators.compute_macd(read_core_history(spark, data_dir))


def minute_relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period RSI over each ticker's full minute series."""
    return indicators.compute_rsi(read_bars(spark, data_dir))


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's peaks and troughs confirmed by a 10% reversal."""
    return indicators.detect_swings(read_core_history(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the equal-weighted market return."""
    return comovement.compute_betas(read_core_history(spark, data_dir))


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted, base-100 index for each watchlist."""
    core_df = read_core_history(spark, data_dir)
    return comovement.build_equal_weight_indexes(
        core_df, read_watchlists(spark, data_dir)
    )


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's one-day 95% VaR and expected shortfall, and flag VaR breaches."""
    return risk.compute_value_at_risk(
        read_core_history(spark, data_dir), read_watchlists(spark, data_dir)
    )


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest six moving-average crossover strategies per ticker against buy-and-hold."""
    return risk.backtest_crossovers(read_core_history(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations for ticker pairs that share a watchlist."""
    core_df = read_core_history(spark, data_dir)
    return comovement.compute_pair_correlations(
        core_df, read_watchlists(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist tickers linked directly or transitively by highly correlated returns."""
    core_df = read_core_history(spark, data_dir)
    return comovement.find_correlated_groups(core_df, read_watchlists(spark, data_dir))


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs across the market with near-identical returns, such as share classes."""
    return similarity.find_similar_tickers(read_core_history(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate minute-volume quantiles per ticker and market-wide, for alert thresholds."""
    return sketches.estimate_volume_quantiles(read_bars(spark, data_dir))


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct tickers and ticker-minutes per day/week/month."""
    sketch_path = f"{resolve_output_dir(spark, out_dir)}/daily_sketches"
    daily_sketches = overwrite_table(
        sketches.build_daily_sketches(read_bars(spark, data_dir)), sketch_path
    )
    return sketches.estimate_coverage_by_period(daily_sketches)
