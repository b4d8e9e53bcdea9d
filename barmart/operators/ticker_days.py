"""Skew-aware ticker-day processing that minimises the number and size of shuffles."""

from collections.abc import Callable
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from barmart.functions.times import to_day, is_on_days
from barmart.operators.bars import filter_complete_bars, without_repeats
from barmart.operators.skew import MAX_HOT_KEYS, salted_join
from barmart.runtime import (
    LIGHT_WORK_FACTOR,
    shuffle_buffers_in_memory,
    fits_one_task,
    materialize,
    sized_shuffle,
    sized_tasks,
    measure_task_row_counts,
    estimate_num_partitions,
)
from barmart.schemas import BAR, TICKER_DAY

# A day has 1,440 minutes. A ticker that exceeds this row count on any day is busy (a hot key).
BUSY_ROWS_PER_DAY = 20_000
MAX_BROADCAST_BYTES = 64 * 2**20

Transform = Callable[[DataFrame], DataFrame]


class Routes(NamedTuple):
    """An archive's complete bars, split into ordinary and busy (hot-key) tickers.

    Attributes:
        ordinary: Bars of the non-skewed tickers, or None if this route is unused.
        busy: Bars of the busy tickers, or None if this route is unused.
        size: Estimated number of rows in a shuffle of these bars.
        width: Number of partitions needed for that shuffle.
        deliveries: Row count of the archive, including duplicates.
        busy_deliveries: Row count of the busy tickers, including duplicates.
        largest_read: Maximum rows read by one scan task under the session's settings.
        largest_day: Upper bound on the row count of any ticker-day.
        busy_times: Ticker, day and timestamp of every delivery for a busy ticker.
    """

    ordinary: DataFrame | None
    busy: DataFrame | None
    size: int
    width: int
    deliveries: int
    busy_deliveries: int
    largest_read: int
    largest_day: int
    busy_times: DataFrame

    @classmethod
    def of(cls, bars: DataFrame) -> "Routes":
        """Detect busy tickers from daily row counts. Above `MAX_HOT_KEYS`, treat all as busy."""
        spark = bars.sparkSession
        deliveries, largest_read = measure_task_row_counts(bars)
        daily_counts = bars.groupBy("ticker", to_day("ts")).count()
        route_counts = (
            daily_counts.groupBy("ticker")
            .agg(
                expr(f"max(count) > {BUSY_ROWS_PER_DAY} AS busy"),
                # Rows above the threshold are mostly duplicates, merged before the shuffle.
                expr(f"sum(least(count, {BUSY_ROWS_PER_DAY})) AS rows"),
                expr("sum(count) AS deliveries"),
                expr("max(count) AS largest_day"),
            )
            .groupBy("busy", expr("IF(busy, ticker, NULL) AS ticker"))
            .agg(
                expr("sum(rows) AS rows"),
                expr("sum(deliveries) AS deliveries"),
                expr("max(largest_day) AS largest_day"),
            )
            .orderBy("busy")
        )
        effective_rows = deliveries // LIGHT_WORK_FACTOR
        with sized_tasks(spark, effective_rows, scanned=effective_rows):
            totals = route_counts.take(MAX_HOT_KEYS + 2)
        busy_tickers = [total.ticker for total in totals if total.busy]
        complete = filter_complete_bars(bars)
        timestamps = bars.select("ticker", to_day("ts").alias("day"), "ts")
        if len(busy_tickers) > MAX_HOT_KEYS:
            # The collected totals may be truncated, so they can omit other busy tickers.
            size = deliveries
            width = estimate_num_partitions(spark, deliveries)
            return cls(
                None, complete, size, width, size, size, largest_read, size, timestamps
            )
        size = sum(total.rows for total in totals)
        busy_deliveries = sum(total.deliveries for total in totals if total.busy)
        is_busy = col("ticker").isin(busy_tickers)
        routes = complete.filter(~is_busy), (
            complete.filter(is_busy) if busy_tickers else None
        )
        largest_day = max((total.largest_day for total in totals), default=0)
        row_counts = deliveries, busy_deliveries, largest_read, largest_day
        return cls(
            *routes,
            size,
            estimate_num_partitions(spark, size),
            *row_counts,
            timestamps.filter(is_busy),
        )

    def by_ticker_day(
        self,
        transform: Transform,
        for_busy: Transform | None = None,
        for_crowded: Transform | None = None,
    ) -> DataFrame:
        """Transform each route and union the results. See the module-level `by_ticker_day`."""
        for_busy = for_busy or transform
        if for_crowded and not fits_one_task(self.largest_day):
            for_busy = partial(self._with_crowded_days_apart, for_busy, for_crowded)
        return self._apply(
            lambda bars: self._after_one_shuffle(transform, bars),
            lambda bars: self._in_sized_tasks(for_busy, bars),
        )

    def thinned(self) -> DataFrame:
        """Return the bars with busy tickers deduplicated, so duplicates cannot create hot keys."""
        return self._apply(
            lambda bars: bars.select(*BAR.names, "day"),
            lambda bars: self._in_sized_tasks(without_repeats, bars),
        )

    def _after_one_shuffle(
        self, transform: Transform, ordinary_bars: DataFrame
    ) -> DataFrame:
        """Shuffle and transform ``ordinary_bars``, limiting the rows each scan task buffers."""
        spark = ordinary_bars.sparkSession
        result = transform(sized_shuffle(ordinary_bars, self.size, TICKER_DAY))
        # Shrinking the input splits by less than half is not worth the cost of materializing.
        has_small_splits = fits_one_task(self.largest_read // LIGHT_WORK_FACTOR // 2)
        if has_small_splits or not shuffle_buffers_in_memory(spark, self.width):
            return result
        # Splits are planned when a job starts, so a lazy result would use the session's split size.
        with sized_tasks(
            spark, self.size, scanned=self.deliveries // LIGHT_WORK_FACTOR
        ):
            return materialize(result)

    def _in_sized_tasks(self, transform: Transform, busy_bars: DataFrame) -> DataFrame:
        """Transform ``busy_bars`` with a bounded task size, even if there are no duplicates."""
        if fits_one_task(self.busy_deliveries):
            return transform(busy_bars)
        with sized_tasks(
            busy_bars.sparkSession, self.busy_deliveries, scanned=self.deliveries
        ):
            return materialize(transform(busy_bars))

    def _with_crowded_days_apart(
        self, transform: Transform, for_crowded: Transform, busy_bars: DataFrame
    ) -> DataFrame:
        """Transform ``busy_bars``, using ``for_crowded`` for ticker-days too large for one task."""
        timestamp_counts = self.busy_times.distinct().groupBy(*TICKER_DAY).count()
        crowded_days = materialize(
            timestamp_counts.filter(~fits_one_task(col("count")))
        )
        if crowded_days.isEmpty():
            return transform(busy_bars)
        other_bars, crowded_bars = (
            busy_bars.join(broadcast(crowded_days), TICKER_DAY, how)
            for how in ("anti", "semi")
        )
        return _union_all([transform(other_bars), for_crowded(crowded_bars)])

    def _apply(self, *transforms: Transform) -> DataFrame:
        routes = zip(transforms, (self.ordinary, self.busy), strict=True)
        return _union_all(
            [transform(bars) for transform, bars in routes if bars is not None]
        )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def by_ticker_day(
    bars: DataFrame,
    transform: Transform,
    busy_transform: Transform | None = None,
    crowded_transform: Transform | None = None,
) -> DataFrame:
    """Apply ``transform`` to an archive's complete bars. It must treat each ticker independently.

    Ordinary tickers are repartitioned once by ticker and day. Any deduplication, aggregation or
    window whose keys include both columns then needs no further shuffle. The task count scales
    with the input, keeping task size bounded. If the session's input splits are too large for that
    many shuffle partitions, the result is eagerly materialized to a scratch table using smaller
    splits.

    Busy (hot-key) tickers would skew those partitions, so they are passed to ``transform`` (or
    ``busy_transform``) without repartitioning. Its aggregations merge duplicates map-side and
    distribute the remaining rows by finer-grained keys. If their bars do not fit in one task, the
    result is eagerly materialized to a scratch table, with the task count scaled to the row count.

    Timestamps are not always minute-aligned, so one day of a busy ticker may have too many distinct
    timestamps for a task. These oversized (crowded) days use ``crowded_transform``, if given, which
    must not put a whole day in one window partition. There are fewer such days than tasks, so it
    may broadcast a few rows for each.
    """
    return Routes.of(bars).by_ticker_day(transform, busy_transform, crowded_transform)


def transform_across_days(bars: DataFrame, transform: Transform) -> DataFrame:
    """Like `by_ticker_day`, for a ``transform`` that also aggregates across each ticker's days.

    Downstream shuffle partitions also scale with the input. The result is materialized to a
    scratch table.
    """
    routes = Routes.of(bars)
    result = routes.by_ticker_day(transform)
    with sized_tasks(bars.sparkSession, routes.size):
        return materialize(result)


def _estimate_broadcast_bytes() -> Column:
    return expr("coalesce(sum(octet_length(ticker) + 64), 0)")


def filter_by_ticker_days(bars: DataFrame, ticker_days: DataFrame) -> DataFrame:
    """Return only the bars matching ``ticker_days``, pruning other dates from the scan.

    The dates with the fewest tickers use a broadcast semi join, with up to `MAX_BROADCAST_BYTES`
    of join keys in total. Only the remaining dates, if any, need a shuffle join.
    """
    join_keys = materialize(ticker_days)
    bytes_per_day = join_keys.groupBy("day").agg(_estimate_broadcast_bytes()).collect()
    sizes = sorted((size, day) for day, size in bytes_per_day)
    num_broadcast_days = sum(
        total <= MAX_BROADCAST_BYTES for total in accumulate(size for size, _ in sizes)
    )
    days = [day for _, day in sizes]
    broadcast_days = days[:num_broadcast_days]
    shuffle_days = days[num_broadcast_days:]
    broadcast_keys = broadcast(join_keys.filter(is_on_days("day", broadcast_days)))
    parts = [
        bars.filter(is_on_days("ts", broadcast_days)).join(
            broadcast_keys, TICKER_DAY, "semi"
        )
    ]
    if shuffle_days:
        shuffle_bars = bars.filter(is_on_days("ts", shuffle_days))
        shuffle_keys = join_keys.filter(is_on_days("day", shuffle_days))
        num_partitions = estimate_num_partitions(
            bars.sparkSession, shuffle_bars.count()
        )
        parts.append(
            salted_join(
                shuffle_bars,
                shuffle_keys,
                TICKER_DAY,
                ["ts"],
                "semi",
                width=num_partitions,
            )
        )
    return _union_all(parts)


def filter_by_tickers(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the bars matching ``tickers``, broadcasting a small list to avoid a shuffle."""
    join_keys = materialize(tickers)
    if join_keys.select(_estimate_broadcast_bytes()).first()[0] <= MAX_BROADCAST_BYTES:
        return bars.join(broadcast(join_keys), "ticker", "semi")
    return salted_join(bars, join_keys, ["ticker"], bars.columns, "semi")
