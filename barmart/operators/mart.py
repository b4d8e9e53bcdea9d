"""Build the mart, which holds each ticker's latest trading day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, greatest, least, lit

from barmart.functions.keys import surrogate_key
from barmart.operators.bars import filter_complete_bars, without_repeats
from barmart.operators.core import get_latest_day, deduplicate_ticker_days
from barmart.operators.daily import summarise_days
from barmart.operators.ticker_days import filter_by_ticker_days
from barmart.schemas import MART, TICKER_DAY


class KeyCollisionError(ValueError):
    """Raised when different tickers have the same surrogate key."""


def build_mart(core: DataFrame) -> DataFrame:
    """Select the mart columns from each ticker's latest core row."""
    return get_latest_day(core).selectExpr(*MART.names)


def get_latest_days(df: DataFrame) -> DataFrame:
    """Return the latest ``day`` per ``ticker``, reading only those two columns."""
    return df.groupBy("ticker").agg(expr("max(day) AS day"))


def summarise_latest_days(
    archive: DataFrame, tickers: DataFrame | None = None
) -> DataFrame:
    """Summarise each ticker's latest day from the raw archive, optionally only for ``tickers``.

    A first pass finds the latest days to avoid shuffling the bars of all other days.
    """
    bars = filter_complete_bars(archive)
    latest_days = (
        get_latest_days(bars)
        if tickers is None
        else get_latest_days(bars).join(tickers, "ticker")
    )
    return summarise_days(without_repeats(filter_by_ticker_days(bars, latest_days)))


def get_daily_as_of_records(core: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return the core row that was current for each ticker on each trading day (``as_of``).

    Each row is forward-filled by exploding the dates until the next row, avoiding a range join.
    """
    calendar = trading_days.selectExpr("trade_date AS as_of")
    start_date, end_date = calendar.selectExpr("min(as_of)", "max(as_of)").first()
    valid_until = expr("lead(day) OVER (PARTITION BY ticker ORDER BY day) - 1")
    validity_ranges = deduplicate_ticker_days(core).withColumns(
        {
            "since": greatest("day", lit(start_date)),
            "until": least(valid_until, lit(end_date)),
        }
    )
    return (
        validity_ranges.filter("since <= until")
        .selectExpr(
            "* EXCEPT (since, until)", "explode(sequence(since, until)) AS as_of"
        )
        .join(broadcast(calendar), "as_of")
    )


def with_ticker_key(df: DataFrame) -> DataFrame:
    """Add the surrogate ``ticker_key`` as the first column."""
    return df.select(surrogate_key("ticker").alias("ticker_key"), "*")


def build_ticker_dimension(
    archive: DataFrame, core: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return every ticker in the lookup, archive or core, with its key, name and date range."""
    ticker_days = (
        filter_complete_bars(archive)
        .select(*TICKER_DAY)
        .union(core.select(*TICKER_DAY))
    )
    date_ranges = ticker_days.groupBy("ticker").agg(
        expr("min(day) AS first_day"), expr("max(day) AS last_day")
    )
    lookup = companies.withColumn("listed", lit(True))
    dimension = date_ranges.join(lookup, "ticker", "full").selectExpr(
        "ticker", "company", "listed IS NOT NULL AS known", "first_day", "last_day"
    )
    return with_ticker_key(dimension)


def check_ticker_keys(df: DataFrame) -> None:
    """Raise `KeyCollisionError` if two tickers share a ``ticker_key``."""
    collision = (
        df.groupBy("ticker_key")
        .agg(expr("min(ticker) AS one"), expr("max(ticker) AS other"))
        .filter("one != other")
        .first()
    )
    if collision:
        raise KeyCollisionError(
            f"{collision.one!r} and {collision.other!r} share key {collision.ticker_key}"
        )
