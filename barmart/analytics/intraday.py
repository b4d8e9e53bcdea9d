"""Intraday analytics per ticker.

All functions take complete bars that may contain duplicates, and deduplicate them before applying
any window. Those that group by ticker and day need only one shuffle when they are applied with
`barmart.operators.ticker_days.by_ticker_day`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

from barmart.functions.prices import diff_exchange
from barmart.functions.times import at_minute, to_day, floor_time, minute_of_day
from barmart.operators.bars import (
    ohlcv_aggregates,
    aggregate_minute_prices,
    get_latest_bar_versions,
    merge_bars_by_timestamp,
    filter_priced_bars,
    without_repeats,
)
from barmart.operators.ordering import with_global_row_number, top_n_per_key
from barmart.operators.ticker_days import filter_by_ticker_days
from barmart.runtime import materialize
from barmart.schemas import PRICES, TICKER_DAY

# The coarser intervals that the price source offers, in minutes.
INTERVALS = (5, 15, 30, 60)

# Regular trading hours, in minutes after midnight.
REGULAR_OPEN = 9 * 60 + 30
REGULAR_CLOSE = 16 * 60


def resample(bars: DataFrame, intervals: Sequence[int] = INTERVALS) -> DataFrame:
    """Resample minute bars to each of ``intervals`` (in minutes), aligned to midnight.

    The minute bars are pre-aggregated once to the greatest common divisor of the intervals, and
    every interval is rolled up from that result.
    """
    base_bars = (
        without_repeats(bars)
        .groupBy(*TICKER_DAY, minute_of_day("ts", math.gcd(*intervals)).alias("minute"))
        .agg(expr("min(ts) AS ts"), *ohlcv_aggregates(), expr("count(*) AS bar_count"))
    )
    return (
        base_bars.withColumn("interval_minutes", explode(lit(list(intervals))))
        .withColumn("bucket_start", expr("minute - minute % interval_minutes"))
        .groupBy(*TICKER_DAY, "interval_minutes", "bucket_start")
        .agg(*ohlcv_aggregates(), expr("sum(bar_count) AS bar_count"))
        .withColumn("bucket_start", at_minute("day", "bucket_start"))
        .drop("day")
    )


def get_latest_bars(bars: DataFrame, num_bars: int) -> DataFrame:
    """Return each ticker's latest ``num_bars`` bars after corrections; ``recency`` 1 is the latest.

    A first pass prunes days that cannot contain those bars. It maps each day's minutes to a 64-bit
    bitmap, whose bit count is a lower bound on distinct timestamps and is unaffected by duplicates.
    """
    min_distinct_count = expr(
        "bit_count(bit_or(shiftleft(1L, int(minute % 64)))) AS times"
    )
    newer_count = expr(
        "sum(times) OVER (PARTITION BY ticker ORDER BY day DESC) - times"
    )
    daily_counts = (
        bars.withColumn("minute", minute_of_day("ts"))
        .groupBy(*TICKER_DAY)
        .agg(min_distinct_count)
    )
    candidate_days = (
        daily_counts.withColumn("newer", newer_count)
        .filter(f"newer < {num_bars}")
        .select(*TICKER_DAY)
    )
    corrected_bars = get_latest_bar_versions(
        filter_by_ticker_days(bars, candidate_days)
    )
    latest_bars = top_n_per_key(
        corrected_bars, ["ticker"], "ts DESC", num_bars, "recency"
    )
    return latest_bars.select("ticker", "ts", "recency", *PRICES, "volume")


def vwap_by_phase(bars: DataFrame) -> DataFrame:
    """Compute daily volume, turnover and VWAP for 'pre', 'regular', 'post' and 'all' hours."""
    phase_expr = f"""CASE WHEN minute < {REGULAR_OPEN} THEN 'pre'
                     WHEN minute < {REGULAR_CLOSE} THEN 'regular'
                     ELSE 'post' END AS phase"""
    phase_totals = (
        without_repeats(filter_priced_bars(bars).filter("volume >= 0"))
        .withColumn("minute", minute_of_day("ts"))
        .groupBy(*TICKER_DAY, expr(phase_expr))
        .agg(
            expr("count(*) AS bar_count"),
            expr("sum(volume) AS volume"),
            expr(
                "sum(volume * (high_price + low_price + close_price) / 3) AS turnover"
            ),
        )
    )
    return (
        phase_totals.withColumn("phase", expr("explode(array(phase, 'all'))"))
        .groupBy(*TICKER_DAY, "phase")
        .agg(*(expr(f"sum({c}) AS {c}") for c in ("bar_count", "volume", "turnover")))
        .withColumn("vwap", expr("try_divide(turnover, volume)"))
    )


def running_totals(bars: DataFrame) -> DataFrame:
    """Compute the day's cumulative volume, high, low and price change at each traded minute."""
    cumulative_window = (
        "(PARTITION BY ticker, day ORDER BY ts ROWS UNBOUNDED PRECEDING)"
    )
    running_metrics = merge_bars_by_timestamp(without_repeats(bars)).selectExpr(
        "ticker",
        "ts",
        "close_price AS price",
        f"sum(volume) OVER {cumulative_window} AS volume_so_far",
        f"max(high_price) OVER {cumulative_window} AS high_so_far",
        f"min(low_price) OVER {cumulative_window} AS low_so_far",
        f"first(open_price) OVER {cumulative_window} AS day_open",
    )
    return running_metrics.withColumn(
        "diff_so_far", diff_exchange("day_open", "price")
    ).drop("day_open")


def resample_hourly_prices(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill each ticker's price to every full hour of the sessions that its bars span.

    Only the last price of each hour can appear in the output, so the as-of join runs over at most
    24 prices per ticker and day.
    """
    hourly_quotes = (
        filter_priced_bars(bars)
        .groupBy("ticker", floor_time("timestampadd(HOUR, 1, ts)", 60).alias("mark"))
        .agg(expr("max(struct(ts, close_price)) AS quote"))
    )
    date_ranges = hourly_quotes.groupBy("ticker").agg(
        to_day("min(quote.ts)").alias("first_day"),
        to_day("max(quote.ts)").alias("last_day"),
    )
    hourly_grid = (
        date_ranges.selectExpr(
            "ticker", "explode(sequence(first_day, last_day)) AS trade_date"
        )
        .join(broadcast(trading_days), "trade_date")
        .selectExpr(
            "*", "explode(sequence(1, hour(closes_at) - hour(opens_at))) AS hours"
        )
        .selectExpr("ticker", "timestampadd(HOUR, hours, opens_at) AS mark")
    )
    # The default RANGE frame includes peer rows, so a grid point gets the quote for the hour
    # ending at the same `mark`.
    last_quote_expr = "max(quote) OVER (PARTITION BY ticker ORDER BY mark) AS known"
    return (
        hourly_quotes.unionByName(hourly_grid, allowMissingColumns=True)
        .selectExpr("*", last_quote_expr)
        .filter("quote IS NULL")
        .selectExpr(
            "ticker",
            "mark",
            "known.close_price AS price",
            "known.ts AS price_ts",
            "(timestampadd(HOUR, 1, known.ts) < mark) IS TRUE AS carried",
        )
    )


def realized_moves(bars: DataFrame) -> DataFrame:
    """Compute daily realized volatility and the max absolute log return between traded minutes."""
    previous_price_expr = (
        "lag(price) OVER (PARTITION BY ticker, day ORDER BY ts) AS previous"
    )
    return _aggregate_log_returns(
        aggregate_minute_prices(filter_priced_bars(bars)).selectExpr(
            "*", previous_price_expr
        )
    )


def crowded_realized_moves(bars: DataFrame) -> DataFrame:
    """Compute `realized_moves` for skewed ticker-days with too many timestamps for one task.

    A distributed sort assigns global row numbers, then a self-join finds each previous price.
    """
    prices = materialize(aggregate_minute_prices(filter_priced_bars(bars)))
    numbered_prices = with_global_row_number(prices, [*TICKER_DAY, "ts"], "position")
    previous_prices = numbered_prices.selectExpr(
        *TICKER_DAY, "position + 1 AS position", "price AS previous"
    )
    # Force a sort-merge join: materialized prices compress so well that Spark might otherwise
    # broadcast millions of rows.
    return _aggregate_log_returns(
        numbered_prices.join(previous_prices.hint("merge"), [*TICKER_DAY, "position"])
    )


def _aggregate_log_returns(price_pairs: DataFrame) -> DataFrame:
    return (
        price_pairs.selectExpr(*TICKER_DAY, "ln(price / previous) AS move")
        .filter("move IS NOT NULL")
        .groupBy(*TICKER_DAY)
        .agg(
            expr("count(*) AS return_count"),
            expr("sqrt(sum(move * move)) AS realized_vol"),
            expr("max(abs(move)) AS largest_move"),
        )
    )


def volume_by_slot(bars: DataFrame, minutes: int = 30) -> DataFrame:
    """Compute each ticker's volume profile by wall-clock time slot, aggregated over all days."""
    slot_volumes = (
        without_repeats(bars.filter("volume > 0"))
        .groupBy("ticker", minute_of_day("ts", minutes).alias("start"))
        .agg(expr("sum(volume) AS volume"), expr("count(DISTINCT day) AS active_days"))
    )
    total_volume = "sum(volume) OVER (PARTITION BY ticker)"
    return slot_volumes.selectExpr(
        "ticker",
        "format_string('%02d:%02d', start DIV 60, start % 60) AS slot",
        "volume",
        "active_days",
        f"volume / {total_volume} AS share",
        f"sum(volume) OVER (PARTITION BY ticker ORDER BY start) / {total_volume} AS cumulative_share",
    )
