"""Data quality checks for the core layer, which does not enforce constraints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from barmart.functions.prices import is_finite
from barmart.functions.times import is_on_days
from barmart.operators.core import count_row_copies, deduplicate_ticker_days
from barmart.operators.daily import summarise_archive
from barmart.runtime import collect_distinct_dates
from barmart.schemas import DAILY_METRICS, TICKER_DAY

# Maps each issue to a SQL aggregate over a ticker-day's distinct rows that counts affected rows.
INTEGRITY_CHECKS = {
    "repeated": "sum(copies) - count(*)",
    "conflicting": "IF(count(*) > 1, count(*), 0L)",
    "missing_value": "count_if(NOT filled)",
    "price_range": """count_if(filled AND (low <= 0
                                           OR least(day_open, day_close) < low
                                           OR greatest(day_open, day_close) > high))""",
    "volume_range": "count_if(filled AND (max_volume < 0 OR max_volume > day_volume))",
}


def find_integrity_issues(core: DataFrame) -> DataFrame:
    """Run `INTEGRITY_CHECKS` and return the ``affected`` row count per ticker-day and issue."""
    has_all_metrics = is_finite(
        "day_volume", "max_volume", "day_open", "day_close", "high", "low"
    )
    return (
        count_row_copies(core)
        .withColumn("filled", has_all_metrics)
        .groupBy("ticker", col("day").alias("trade_date"))
        .agg(
            *(
                expr(f"{count_sql} AS {issue}")
                for issue, count_sql in INTEGRITY_CHECKS.items()
            )
        )
        .unpivot(["ticker", "trade_date"], list(INTEGRITY_CHECKS), "issue", "affected")
        .filter("affected > 0")
    )


def find_missing_day_ranges(core: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing trading days within each ticker's stored history."""
    calendar = broadcast(
        trading_days.selectExpr("trade_date AS day", "true AS trading")
    )
    ticker_window = "(PARTITION BY ticker ORDER BY day)"
    # A row stored for a weekend or holiday does not split a gap.
    stored_days = (
        core.select(*TICKER_DAY)
        .distinct()
        .join(calendar, "day", "left")
        .selectExpr(
            *TICKER_DAY,
            f"lead(day) OVER {ticker_window} AS next_day",
            f"count(trading) OVER {ticker_window} AS stretch",
        )
    )
    missing_days = stored_days.filter("datediff(next_day, day) > 1").selectExpr(
        "ticker", "stretch", "explode(sequence(day + 1, next_day - 1)) AS day"
    )
    return (
        missing_days.join(calendar, "day")
        .groupBy("ticker", "stretch")
        .agg(
            expr("min(day) AS gap_start"),
            expr("max(day) AS gap_end"),
            expr("int(count(*)) AS missing_days"),
        )
        .drop("stretch")
    )


def detect_summary_drift(core: DataFrame, archive: DataFrame) -> DataFrame:
    """Find stored summaries that do not match the archive, listing the ``differing`` columns.

    Only ticker-days present in both are compared, and only the days in core are summarised.
    """
    rebuilt = summarise_archive(
        archive.filter(is_on_days("ts", collect_distinct_dates(core, "day")))
    )
    mismatch_sql = ", ".join(
        f"IF(stored.{n} <=> rebuilt.{n}, NULL, '{n}')" for n in DAILY_METRICS.names
    )
    return (
        deduplicate_ticker_days(core)
        .alias("stored")
        .join(rebuilt.alias("rebuilt"), TICKER_DAY)
        .selectExpr(
            *TICKER_DAY,
            f"concat_ws(',', {mismatch_sql}) AS differing",
            "stored.date_end < rebuilt.date_end AS stored_early",
            "rebuilt.day_volume - stored.day_volume AS missing_volume",
        )
        .filter("differing != ''")
    )
