"""Operators that filter bars to watched tickers and join results to watchlists."""

from pyspark.sql import DataFrame

from barmart.operators.skew import salted_join
from barmart.operators.ticker_days import filter_by_tickers

# Each watchlist entry fans out to all of its ticker's rows, so the salting threshold is low.
_LISTS_PER_SHARD = 2_000


def members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct watchlist entries with a non-null ticker."""
    return watchlists.filter("ticker IS NOT NULL").distinct()


def get_watched_tickers(watchlists: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers across all watchlists."""
    return watchlists.filter("ticker IS NOT NULL").select("ticker").distinct()


def filter_watched_bars(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the bars whose ticker is on any watchlist, using a skew-safe semi join."""
    return filter_by_tickers(bars, get_watched_tickers(watchlists))


def join_watchlists(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Join each row to every watchlist that contains its ticker, adding ``watchlist_id``."""
    return salted_join(
        members(watchlists),
        df,
        ["ticker"],
        ["watchlist_id"],
        rows_per_shard=_LISTS_PER_SHARD,
    )
