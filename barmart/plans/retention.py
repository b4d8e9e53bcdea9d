"""Retention for the bar delivery archive. Days are summarised into core before they expire."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmart.functions.times import to_day
from barmart.operators.daily import summarise_archive
from barmart.runtime import collect_distinct_dates, materialized
from barmart.schemas import BAR_DELIVERIES, STRING, TICKER_DAY, schema
from barmart.sources.tables import Table
from barmart.sources.warehouse import Warehouse

KEEP_DAYS = 30


def deliveries_table(warehouse: Warehouse) -> Table:
    """Return the archive that `expire_deliveries` prunes, partitioned using `with_archive_day`."""
    return warehouse.daily_table("deliveries", BAR_DELIVERIES)


def _summarised_table(warehouse: Warehouse) -> Table:
    return warehouse.daily_table("summarised_on_expiry", schema(ticker=STRING))


def with_archive_day(bars: DataFrame) -> DataFrame:
    """Add the ``day`` partition column from ``ts``, falling back to ``loaded_at`` if it is null."""
    return bars.withColumn("day", to_day("coalesce(ts, loaded_at)"))


def expire_deliveries(
    warehouse: Warehouse, today: date, keep_days: int = KEEP_DAYS
) -> list[date]:
    """Truncate archive partitions more than ``keep_days`` before ``today`` and return their dates.

    Missing summaries for these days are appended to core first; its existing rows are unchanged.
    Only the expiring partitions of both tables are read.
    """
    archive = deliveries_table(warehouse)
    core = warehouse.core
    cutoff_date = today - timedelta(days=keep_days)
    expired_days = collect_distinct_dates(
        archive.read(day for day in archive.dates() if day < cutoff_date), "day"
    )
    if not expired_days:
        return expired_days
    core.recover()
    missing_summaries = summarise_archive(archive.read(expired_days)).join(
        core.read(expired_days), TICKER_DAY, "left_anti"
    )
    with materialized(
        missing_summaries.join(warehouse.companies.read(), "ticker", "left")
    ) as new_summaries:
        _summarised_table(warehouse).append_unseen(
            new_summaries, TICKER_DAY, expired_days
        )
        core.append(new_summaries)
    warehouse.refresh_mart()
    archive.empty_dates(expired_days)
    return expired_days


def build_retention_report(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Report the action, row counts and any added summary for each ticker-day in ``deliveries``."""
    before = with_archive_day(deliveries).selectExpr(*TICKER_DAY, "true AS before")
    after = deliveries_table(warehouse).read().selectExpr(*TICKER_DAY, "false")
    ticker_days = before.union(after).groupBy(*TICKER_DAY)
    counts = ticker_days.agg(
        expr("count_if(before) AS rows_before"),
        expr("count_if(NOT before) AS rows_after"),
    )
    summarised = _summarised_table(warehouse)
    new_summaries = warehouse.core.read(summarised.dates()).join(
        summarised.read(), TICKER_DAY, "semi"
    )
    return counts.join(new_summaries, TICKER_DAY, "left").selectExpr(
        *TICKER_DAY,
        """CASE WHEN rows_after > 0 THEN 'kept'
                WHEN date IS NOT NULL THEN 'summarised'
                ELSE 'dropped' END AS action""",
        *(
            "rows_before",
            "rows_after",
            "day_volume",
            "day_open",
            "day_close",
            "high",
            "low",
        ),
    )
