"""Sessionize each ticker's bars into trading bursts separated by inactivity gaps.

``session_window`` would need a watermark, which drops late bars and withholds open sessions.
Here a bar can arrive arbitrarily late and may merge two existing bursts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from barmart.functions.times import to_day, floor_time
from barmart.operators.bars import deduplicate_bars
from barmart.runtime import cached
from barmart.schemas import (
    BAR,
    BAR_DELIVERIES,
    DOUBLE,
    LONG,
    STRING,
    TICKER_DAY,
    TIMESTAMP_NTZ,
    schema,
)
from barmart.sources.tables import Table
from barmart.sources.warehouse import Warehouse
from barmart.streaming.runner import Inbox

MAX_GAP_MINUTES = 15
BURSTS = schema(
    ticker=STRING,
    burst_start=TIMESTAMP_NTZ,
    burst_end=TIMESTAMP_NTZ,
    bar_count=LONG,
    volume=LONG,
    high=DOUBLE,
    low=DOUBLE,
)

# Aggregate function per column, used to merge both individual bars and partial bursts.
_MERGE_AGGREGATES = {
    "burst_start": "min",
    "burst_end": "max",
    "bar_count": "sum",
    "volume": "sum",
    "high": "max",
    "low": "min",
}


def bursts_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `start_bursts`, partitioned by burst end date."""
    return warehouse.daily_table("bursts", BURSTS)


def _merge(partials: DataFrame, group_col: str) -> DataFrame:
    agg_exprs = (
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _MERGE_AGGREGATES.items()
    )
    return partials.groupBy("ticker", group_col).agg(*agg_exprs).drop(group_col)


def burst_parts(bars: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated bars into `MAX_GAP_MINUTES` buckets.

    No gap within a bucket can exceed the limit, so all its bars belong to the same burst.
    """
    single_bar_bursts = bars.selectExpr(
        "ticker",
        "ts AS burst_start",
        "ts AS burst_end",
        "1L AS bar_count",
        "volume",
        "high_price AS high",
        "low_price AS low",
    )
    bucket = floor_time("burst_start", MAX_GAP_MINUTES)
    return _merge(single_bar_bursts.withColumn("bucket", bucket), "bucket")


def merge_partial_bursts(partials: DataFrame) -> DataFrame:
    """Merge the output of `burst_parts` into bursts.

    Each ticker has at most one row per time bucket, which bounds the window partition size.
    """
    window_spec = "(PARTITION BY ticker ORDER BY burst_start)"
    gap_cutoff = (
        f"timestampadd(MINUTE, {MAX_GAP_MINUTES}, lag(burst_end) OVER {window_spec})"
    )
    numbered = partials.selectExpr(
        "*", f"(burst_start > {gap_cutoff}) IS TRUE AS starts"
    ).selectExpr("*", f"sum(int(starts)) OVER {window_spec} AS burst")
    return _merge(numbered, "burst").withColumn("day", to_day("burst_end"))


def update_bursts(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Recompute and upsert bursts within `MAX_GAP_MINUTES` of each ticker's range in the batch.

    Bars are re-aggregated only for the batch's ticker-days; the rest reuses stored partial bursts.
    """
    partials_table = warehouse.daily_table("burst_parts", BURSTS)
    bursts = bursts_table(warehouse)
    archive = warehouse.daily_table("burst_bars", BAR)
    bursts.recover()
    bars = deduplicate_bars(batch_df.filter("volume > 0"))
    with archive.extended(bars, TICKER_DAY) as affected:
        if not affected.dates:
            return
        partials = burst_parts(affected.rows).withColumn("day", to_day("burst_start"))
        partials_table.replace_groups(partials, affected)
        ranges = bars.groupBy("ticker").agg(
            expr(f"timestampadd(MINUTE, -{MAX_GAP_MINUTES}, min(ts)) AS since"),
            expr(f"timestampadd(MINUTE, {MAX_GAP_MINUTES}, max(ts)) AS until"),
        )
        lookback_day = affected.dates[0] - timedelta(days=1)
        recent = bursts.read(day for day in bursts.dates() if day >= lookback_day)
        overlapping = recent.join(ranges, "ticker").filter(
            "burst_end >= since AND burst_start <= until"
        )
        with cached(overlapping) as superseded:
            expanded_ranges = ranges.union(
                superseded.select("ticker", "burst_start", "burst_end")
            )
            recomputed = _get_bursts_in_range(partials_table, expanded_ranges)
            bursts.upsert(recomputed, ["ticker", "burst_start"], retract=superseded)


def _get_bursts_in_range(partials_table: Table, ranges: DataFrame) -> DataFrame:
    """Merge stored partial bursts between each ticker's earliest ``since`` and latest ``until``."""
    bounds = [expr("min(since) AS since"), expr("max(until) AS until")]
    since, until = ranges.agg(*bounds).first()
    partials = partials_table.read(
        day for day in partials_table.dates() if since.date() <= day <= until.date()
    )
    candidates = partials.join(ranges.groupBy("ticker").agg(*bounds), "ticker")
    return merge_partial_bursts(
        candidates.filter("burst_start BETWEEN since AND until")
    )


def start_bursts(inbox: Inbox, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that maintains every ticker's bursts, including those still open."""
    writer = inbox.writer(
        inbox.read(warehouse.spark, BAR_DELIVERIES), warehouse, "bursts"
    )
    return writer.foreachBatch(
        lambda batch_df, _: update_bursts(warehouse, batch_df)
    ).start()
