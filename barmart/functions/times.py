"""Wall-clock arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
give incorrect results around DST transitions. These expressions are time zone independent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def to_day(ts_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return expr(f"CAST({ts_col} AS DATE)")


def is_on_days(ts_col: str, days: Sequence[date]) -> Column:
    """Check if a timestamp is on one of ``days``. The range filter enables predicate pushdown."""
    if not days:
        return lit(False)
    return to_day(ts_col).between(min(days), max(days)) & to_day(ts_col).isin(
        list(days)
    )


def start_of_day(date_col: str) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return expr(f"CAST({date_col} AS TIMESTAMP_NTZ)")


def previous_calendar_day(date_col: str) -> Column:
    """Return the previous calendar date, whether or not it was a trading day."""
    return expr(f"date_sub({date_col}, 1)")


def minute_of_day(ts_col: str, step: int = 1) -> Column:
    """Return the minutes since midnight, rounded down to a multiple of ``step``."""
    return expr(f"(hour({ts_col}) * 60 + minute({ts_col})) DIV {step} * {step}")


def at_minute(date_col: str, minute_col: str) -> Column:
    """Return the timestamp ``minute_col`` minutes after the start of a date."""
    return expr(
        f"timestampadd(MINUTE, {minute_col}, CAST({date_col} AS TIMESTAMP_NTZ))"
    )


def floor_time(ts_col: str, bucket_minutes: int) -> Column:
    """Round a timestamp down to the start of its time bucket.

    Buckets are aligned to midnight if ``bucket_minutes`` divides a day evenly.
    """
    origin = "TIMESTAMP_NTZ '0001-01-01'"
    interval = f"INTERVAL {bucket_minutes} MINUTE"
    return expr(f"{origin} + (({ts_col} - {origin}) DIV {interval}) * {interval}")


def minutes_between(start: str, end: str) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return expr(f"CAST(CAST({end} - {start} AS INTERVAL MINUTE) AS INT)")


def to_utc_instant(ts_col: str) -> Column:
    """Interpret a wall-clock time as UTC, to the second. Watermarks require ``TIMESTAMP``."""
    return expr(
        f"timestamp_seconds(CAST({ts_col} - TIMESTAMP_NTZ '1970-01-01' AS BIGINT))"
    )


def explode_periods(date_col: str, *grains: str) -> Column:
    """Generate a ``(grain, period_start)`` row per requested grain: 'day', 'week' or 'month'.

    Weeks start on Monday.
    """
    period_starts = {
        "day": date_col,
        "week": f"trunc({date_col}, 'week')",
        "month": f"trunc({date_col}, 'month')",
    }
    stack_args = ", ".join(f"'{grain}', {period_starts[grain]}" for grain in grains)
    return expr(f"stack({len(grains)}, {stack_args}) AS (grain, period_start)")
