"""Daily time series per ticker, used by the multi-day analytics and models.

The core table is first deduplicated to one row per ticker and day. This limits each ticker to about
250 rows a year regardless of duplicate loads, so per-ticker windows and arrays are safe.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barmart.functions.prices import is_positive
from barmart.operators.core import deduplicate_ticker_days
from barmart.runtime import create_local_df
from barmart.schemas import DATE, DAILY_METRICS, INT, schema

TICKER_DATE_WINDOW = "PARTITION BY ticker ORDER BY trade_date"


def get_daily_records(core_df: DataFrame, through: str) -> DataFrame:
    """Return deduplicated metrics per ``ticker`` and ``trade_date``, up to the column ``through``.

    Later columns cannot affect the result, so they are pruned from the scan and the shuffle.
    """
    metric_columns = DAILY_METRICS.names[: DAILY_METRICS.names.index(through) + 1]
    deduplicated_df = deduplicate_ticker_days(
        core_df.selectExpr("ticker", "day", *metric_columns)
    )
    return deduplicated_df.withColumnRenamed("day", "trade_date")


def get_valid_close_days(core_df: DataFrame) -> DataFrame:
    """Return the daily records with a valid, positive closing price."""
    return get_daily_records(core_df, through="day_close").filter(
        is_positive("day_close")
    )


def get_valid_volume_days(core_df: DataFrame, through: str = "date_end") -> DataFrame:
    """Return the daily records with a positive volume."""
    return get_daily_records(core_df, through).filter("day_volume > 0")


def compute_daily_returns(core_df: DataFrame) -> DataFrame:
    """Compute ``day_return`` as the simple return since the ticker's previous valid close."""
    return_expr = (
        f"day_close / lag(day_close) OVER ({TICKER_DATE_WINDOW}) - 1 AS day_return"
    )
    returns = get_valid_close_days(core_df).selectExpr(
        "ticker", "trade_date", return_expr
    )
    return returns.filter("day_return IS NOT NULL")


def collect_ticker_series(daily_df: DataFrame, *columns: str) -> DataFrame:
    """Collect ``columns`` into a ``days`` struct array per ticker, sorted by the first column."""
    series_expr = f"sort_array(collect_list(struct({', '.join(columns)}))) AS days"
    return daily_df.groupBy("ticker").agg(expr(series_expr))


def build_return_vectors(
    returns: DataFrame, dates: Sequence[date], min_returns: int
) -> DataFrame:
    """Build a ``returns`` array per ticker, aligned with ``dates`` and null for missing returns.

    Tickers whose ``return_count`` is below ``min_returns`` are dropped.
    """
    date_index = create_local_df(
        returns.sparkSession, enumerate(dates), schema(slot=INT, trade_date=DATE)
    )
    padding_template = "array_repeat(double(NULL), {})"
    gap_padding = padding_template.format(
        "d.slot - coalesce(get(days, i - 1).slot, -1) - 1"
    )
    trailing_padding = padding_template.format(
        f"{len(dates) - 1} - element_at(days, -1).slot"
    )
    aligned_returns = f"flatten(transform(days, (d, i) -> concat({gap_padding}, array(d.day_return))))"
    return (
        collect_ticker_series(
            returns.join(broadcast(date_index), "trade_date"), "slot", "day_return"
        )
        .filter(f"array_size(days) >= {min_returns}")
        .selectExpr(
            "ticker",
            "bigint(array_size(days)) AS return_count",
            f"concat({aligned_returns}, {trailing_padding}) AS returns",
        )
    )


def build_nonzero_return_vectors(
    returns: DataFrame, dates: Sequence[date], min_returns: int
) -> DataFrame:
    """Like `build_return_vectors`, but fill missing returns with 0 and drop all-zero vectors."""
    return (
        build_return_vectors(returns, dates, min_returns)
        .filter("exists(returns, r -> r != 0)")
        .withColumn("returns", expr("transform(returns, r -> coalesce(r, 0D))"))
    )
