"""Deduplicate stored summaries.

An append-only loader leaves several rows per ticker and day: reruns, tied extremes, and partial
days stored alongside complete ones. The same priority rule selects the canonical row everywhere.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmart.operators.ordering import first_row_per_key
from barmart.schemas import CORE, DAILY_METRICS, TICKER_DAY

_TIE_BREAKERS = [*DAILY_METRICS.names, "company"]


def _dedup_priority_sql(df: DataFrame) -> str:
    """Build the SQL ordering for deduplication: latest ``date_end`` first, then tie-breakers.

    Tie-breakers only make the result deterministic. They are compared in schema order, so a caller
    can drop any number of trailing ones and still get the same values in the remaining columns.
    """
    tie_breakers = [
        name for name in _TIE_BREAKERS if name in df.columns and name != "date_end"
    ]
    return ", ".join(
        ["date_end DESC", *(f"{name} NULLS LAST" for name in tie_breakers)]
    )


def deduplicate_ticker_days(core: DataFrame) -> DataFrame:
    """Return the canonical row for each ticker and day."""
    return first_row_per_key(core, TICKER_DAY, _dedup_priority_sql(core))


def get_latest_day(core: DataFrame) -> DataFrame:
    """Return the canonical row for each ticker's latest day, regardless of its age."""
    return first_row_per_key(core, ["ticker"], f"day DESC, {_dedup_priority_sql(core)}")


def count_row_copies(core: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return core.groupBy("day", *CORE.names).agg(expr("count(*) AS copies"))


def find_duplicate_days(core: DataFrame) -> DataFrame:
    """Return duplicated ticker-days with their ``stored_rows`` and ``distinct_rows`` counts."""
    return (
        count_row_copies(core)
        .groupBy(*TICKER_DAY)
        .agg(expr("sum(copies) AS stored_rows"), expr("count(*) AS distinct_rows"))
        .filter("stored_rows > 1")
    )
