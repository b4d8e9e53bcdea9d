"""Clean the raw archive: handle incomplete bars, duplicate deliveries and corrections.

Hot tickers are delivered many times. All deduplication here uses aggregation, so duplicates can
be combined map-side, before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barmart.functions.prices import first_open, is_finite, is_positive, last_close
from barmart.functions.times import to_day
from barmart.schemas import BAR, PRICES, TICKER_DAY


def is_complete() -> Column:
    """Return whether a bar has a timestamp, a volume and four finite prices. Never null."""
    return expr("ts IS NOT NULL AND volume IS NOT NULL") & is_finite(*PRICES)


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Filter to complete bars and add a ``day`` column."""
    return bars.filter(is_complete()).withColumn("day", to_day("ts"))


def filter_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Filter to incomplete bars and add a rejection ``reason``."""
    has_null = " OR ".join(f"{column} IS NULL" for column in BAR.names)
    reason = f"IF({has_null}, 'missing_value', 'non_finite_price') AS reason"
    return bars.filter(~is_complete()).selectExpr("*", reason)


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Filter to bars whose prices are all positive, as required for ratios and logarithms."""
    return bars.filter(is_positive(*PRICES))


def without_repeats(complete: DataFrame) -> DataFrame:
    """Drop exact duplicates from complete bars, keeping distinct bars that share a timestamp."""
    return complete.selectExpr(*BAR.names, "day").distinct()


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Filter an archive to complete bars and drop exact duplicates."""
    return without_repeats(filter_complete_bars(bars))


def count_deliveries(bars: DataFrame) -> DataFrame:
    """Return each distinct bar, complete or not, with its delivery count and load time range."""
    return bars.groupBy(*BAR.names).agg(
        expr("count(*) AS copies"),
        expr("min(loaded_at) AS first_loaded_at"),
        expr("max(loaded_at) AS last_loaded_at"),
    )


def with_delivery_delay(complete: DataFrame) -> DataFrame:
    """Deduplicate complete bars and add ``delay_days``, the days until their first delivery."""
    delay = expr("datediff(CAST(min(loaded_at) AS DATE), day) AS delay_days")
    return complete.groupBy(*BAR.names, "day").agg(delay)


def get_latest_bar_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per ticker and timestamp; ``versions`` counts the candidate rows.

    Ties on load time are broken by the bar's values, so the result is independent of row order.
    """
    latest_version = expr(
        f"max(struct(loaded_at, volume, {', '.join(PRICES)})) AS newest"
    )
    return (
        deliveries.groupBy(*TICKER_DAY, "ts")
        .agg(latest_version, expr("count(*) AS versions"))
        .select(*TICKER_DAY, "ts", "newest.*", "versions")
    )


def aggregate_minute_prices(complete: DataFrame) -> DataFrame:
    """Aggregate complete bars to one ``price``, the highest close, per ticker and timestamp.

    This bounds a ticker-day's size by the timestamps in a day, regardless of duplicate deliveries.
    """
    return complete.groupBy(*TICKER_DAY, "ts").agg(expr("max(close_price) AS price"))


def merge_bars_by_timestamp(distinct_bars: DataFrame) -> DataFrame:
    """Merge distinct bars per ticker and timestamp; ``peak_volume`` is their maximum volume.

    This bounds a ticker-day's size by the timestamps in a day, regardless of corrections.
    """
    return distinct_bars.groupBy(*TICKER_DAY, "ts").agg(
        expr("min(open_price) AS open_price"),
        expr("max(high_price) AS high_price"),
        expr("min(low_price) AS low_price"),
        expr("max(close_price) AS close_price"),
        expr("sum(volume) AS volume"),
        expr("max(volume) AS peak_volume"),
    )


def ohlcv_aggregates() -> list[Column]:
    """Return the aggregate expressions that resample distinct bars to a longer interval."""
    return [
        first_open().alias("open_price"),
        expr("max(high_price) AS high_price"),
        expr("min(low_price) AS low_price"),
        last_close().alias("close_price"),
        expr("sum(volume) AS volume"),
    ]
