"""Data quality checks for the raw bar archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    regexp_replace,
    upper,
)

from barmart.functions.prices import percent_change
from barmart.functions.times import to_day, floor_time, minutes_between
from barmart.operators.bars import (
    filter_complete_bars,
    is_complete,
    aggregate_minute_prices,
    with_delivery_delay,
)
from barmart.operators.ordering import with_row_number_per_key
from barmart.runtime import materialize
from barmart.schemas import PRICES, TICKER_DAY
from barmart.sources.tables import overwrite_table
from barmart.sources.warehouse import Warehouse

_IN_SESSION = "ts >= opens_at AND ts < closes_at"

# Rules for complete bars. Each SQL predicate is true when its rule is violated.
QUALITY_RULES = {
    "non_positive_price": f"least({', '.join(PRICES)}) <= 0",
    "bad_range": """high_price < greatest(open_price, close_price, low_price)
                    OR low_price > least(open_price, close_price)""",
    "negative_volume": "volume < 0",
    "off_minute": "extract(SECOND FROM ts) != 0",
    "off_session": f"({_IN_SESSION}) IS NOT TRUE",
}
VIOLATION_TYPES = ["incomplete", *QUALITY_RULES]


class AuditCountMismatchError(RuntimeError):
    """Clean and quarantined row counts do not reconcile because the input changed mid-audit."""


def _with_session(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    sessions = trading_days.withColumnRenamed("trade_date", "day")
    return bars.withColumn("day", to_day("ts")).join(broadcast(sessions), "day", "left")


def flag_violations(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Add a boolean column for each of `VIOLATION_TYPES`, plus a ``clean`` flag.

    Incomplete bars are flagged only as ``incomplete``; the other rules do not apply to them.
    """
    return (
        _with_session(bars, trading_days)
        .withColumn("incomplete", ~is_complete())
        .selectExpr(
            *bars.columns,
            "incomplete",
            *(
                f"NOT incomplete AND ({predicate}) AS {rule}"
                for rule, predicate in QUALITY_RULES.items()
            ),
        )
        .withColumn("clean", expr(f"NOT ({' OR '.join(VIOLATION_TYPES)})"))
    )


def audit_bars(
    warehouse: Warehouse, bars: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Quarantine invalid rows with all their violations; write and return the counts per ticker."""
    flagged = flag_violations(bars, trading_days)
    reasons_sql = ", ".join(
        f"IF({violation}, '{violation}', NULL)" for violation in VIOLATION_TYPES
    )
    invalid_bars = flagged.filter("NOT clean").selectExpr(
        *bars.columns, f"array_compact(array({reasons_sql})) AS reasons"
    )
    quarantined = overwrite_table(
        invalid_bars, f"{warehouse.root}/quarantine/faulty_bars"
    )
    counts = flagged.groupBy("ticker").agg(
        expr("count(*) AS bar_rows"),
        *(expr(f"count_if({flag}) AS {flag}") for flag in [*VIOLATION_TYPES, "clean"]),
    )
    report = warehouse.report("bar_quality", counts)
    reconciliation = report.selectExpr("bar_rows - clean AS rows").union(
        quarantined.selectExpr("-1L")
    )
    if row_count_diff := reconciliation.selectExpr("sum(rows)").first()[0]:
        raise AuditCountMismatchError(
            f"{row_count_diff} rows are neither clean nor quarantined."
        )
    return report


def compute_freshness(
    bars: DataFrame, companies: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Compute how many trading days each ticker lags behind the latest bar in the archive."""
    latest = materialize(
        filter_complete_bars(bars).groupBy("ticker").agg(expr("max(ts) AS last_ts"))
    )
    latest_day = latest.select(to_day("max(last_ts)")).scalar()
    past_days = trading_days.filter(col("trade_date") <= latest_day)
    elapsed_days = past_days.agg(collect_list("trade_date"))
    days_behind_sql = "array_size(filter(elapsed, day -> day > CAST(last_ts AS DATE)))"
    return (
        latest.join(companies.selectExpr("ticker", "true AS listed"), "ticker", "full")
        .withColumn("elapsed", elapsed_days.scalar())
        .withColumn(
            "days_behind", expr(f"IF(last_ts IS NULL, NULL, {days_behind_sql})")
        )
        .selectExpr(
            "ticker",
            "listed IS NOT NULL AS known",
            "last_ts",
            "days_behind",
            """CASE WHEN last_ts IS NULL THEN 'no_data'
                    WHEN days_behind = 0 THEN 'fresh'
                    ELSE 'stale' END AS status""",
        )
    )


def find_intraday_gaps(
    bars: DataFrame, trading_days: DataFrame, min_minutes: int = 60
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` without a bar, in sessions where the ticker traded.

    Bars are grouped into buckets of ``min_minutes``. A gap that long cannot fall between two bars
    in the same bucket, so only each bucket's first and last minute are shuffled.
    """
    buckets = (
        _with_session(filter_complete_bars(bars), trading_days)
        .filter(_IN_SESSION)
        .withColumn("bucket", floor_time("ts", min_minutes))
        .groupBy(*TICKER_DAY, "opens_at", "closes_at", "bucket")
        .agg(
            floor_time("min(ts)", 1).alias("busy_from"),
            floor_time("max(ts)", 1).alias("busy_to"),
        )
    )
    day_window = "(PARTITION BY ticker, day ORDER BY bucket)"
    gaps = buckets.selectExpr(
        "*",
        f"IF(row_number() OVER {day_window} = 1, opens_at, busy_from) AS quiet_since",
        f"coalesce(lead(busy_from) OVER {day_window}, closes_at) AS quiet_until",
    ).selectExpr(
        *TICKER_DAY,
        """stack(2, quiet_since, busy_from,
                    timestampadd(MINUTE, 1, busy_to), quiet_until) AS (gap_start, gap_end)""",
    )
    return gaps.withColumn("minutes", minutes_between("gap_start", "gap_end")).filter(
        f"minutes >= {min_minutes}"
    )


def spikes(
    complete: DataFrame, tolerance: float = 0.2, min_prices: int = 5
) -> DataFrame:
    """Find outlier close prices in complete bars.

    An outlier deviates from its ticker-day's median by more than the fraction ``tolerance``.
    """
    day_window = "(PARTITION BY ticker, day)"
    prices = aggregate_minute_prices(complete).selectExpr(
        "*",
        f"count(*) OVER {day_window} AS prices",
        f"median(price) OVER {day_window} AS day_median",
    )
    return _filter_median_outliers(prices, tolerance, min_prices)


def crowded_spikes(
    complete: DataFrame, tolerance: float = 0.2, min_prices: int = 5
) -> DataFrame:
    """Like `spikes`, for a few ticker-days that each have too many timestamps for one task.

    Prices are ranked in one distributed sort, and the middle rows give the exact median.
    """
    prices = materialize(aggregate_minute_prices(complete))
    medians = (
        with_row_number_per_key(
            prices, TICKER_DAY, ["price", "ts"], "position", "prices"
        )
        .filter("abs(2 * position - prices - 1) <= 1")
        .groupBy(*TICKER_DAY, "prices")
        .agg(expr("median(price) AS day_median"))
    )
    return _filter_median_outliers(
        prices.join(broadcast(medians), TICKER_DAY), tolerance, min_prices
    )


def _filter_median_outliers(
    prices: DataFrame, tolerance: float, min_prices: int
) -> DataFrame:
    return (
        prices.filter(f"prices >= {min_prices} AND day_median > 0")
        .filter(f"abs(price - day_median) > {tolerance}D * day_median")
        .select("ticker", "ts", "price", "day_median")
        .withColumn("deviation_pct", percent_change("price", "day_median"))
    )


def compute_arrival_delays(bars: DataFrame) -> DataFrame:
    """Count each day's bars by first-arrival delay (``delay_days``), with the cumulative share."""
    delays = (
        with_delivery_delay(filter_complete_bars(bars))
        .groupBy("day", "delay_days")
        .agg(expr("count(*) AS bar_count"))
    )
    running_total = "sum(bar_count) OVER (PARTITION BY day ORDER BY delay_days)"
    day_total = "sum(bar_count) OVER (PARTITION BY day)"
    return delays.withColumn("arrived_share", expr(f"{running_total} / {day_total}"))


def find_misspelled_tickers(
    bars: DataFrame, watchlists: DataFrame, companies: DataFrame
) -> DataFrame:
    """Find tickers that fail the lookup only due to case or padding, with their ``known_ticker``.

    Padding is any leading or trailing whitespace or invisible character.
    """
    padding = r"[\p{Z}\p{Cc}\p{Cf}]+"
    trimmed = regexp_replace("ticker", rf"^{padding}|{padding}\z", "")
    canonical = upper(trimmed).alias("canonical")
    watchlist_entries = watchlists.selectExpr("ticker", "false AS is_bar")
    occurrences = bars.selectExpr("ticker", "true AS is_bar").union(watchlist_entries)
    known_tickers = companies.groupBy(canonical).agg(
        expr("min(ticker) AS known_ticker")
    )
    return (
        occurrences.groupBy("ticker")
        .agg(
            expr("count_if(is_bar) AS bar_rows"),
            expr("count_if(NOT is_bar) AS list_entries"),
        )
        .join(companies, "ticker", "left_anti")
        .select("*", canonical)
        .join(known_tickers, "canonical")
        .select("ticker", "known_ticker", "bar_rows", "list_entries")
    )
