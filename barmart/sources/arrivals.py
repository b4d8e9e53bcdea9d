"""Split an archive into batches by arrival date."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barmart.functions.times import to_day
from barmart.runtime import collect_distinct_dates


def batch_by_arrival_date(
    df: DataFrame, arrival_col: str, batches: int
) -> dict[date, DataFrame]:
    """Split ``df`` into at most ``batches`` consecutive arrival date ranges, oldest first.

    ``arrival_col`` must be a non-null date or timestamp column. Each batch is keyed by its last
    date and uses a range filter on that column, which is pushed down to the scan.
    """
    arrival_day = to_day(arrival_col)
    days = collect_distinct_dates(df.select(arrival_day.alias("day")), "day")
    boundaries = sorted({len(days) * index // batches for index in range(batches + 1)})
    return {
        days[end - 1]: df.filter(
            arrival_day.between(lit(days[start]), lit(days[end - 1]))
        )
        for start, end in pairwise(boundaries)
    }
