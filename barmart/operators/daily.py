"""Aggregate minute bars into the core layer's summaries per ticker and day.

Unless noted otherwise, functions expect distinct, complete bars with a ``day`` column: the
output of `barmart.operators.bars.deduplicate_bars`, or the bars of one payload per ticker.
"""

from collections.abc import Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr

from barmart.functions.prices import diff_exchange
from barmart.functions.times import start_of_day
from barmart.operators.bars import merge_bars_by_timestamp, without_repeats
from barmart.operators.ordering import with_row_number_per_key
from barmart.operators.skew import salted_join
from barmart.operators.ticker_days import Routes, by_ticker_day
from barmart.runtime import materialize, get_shuffle_partitions
from barmart.schemas import BAR, SUMMARY, TICKER_DAY

# Maps each daily extreme to its aggregate function and `merge_bars_by_timestamp` output column.
EXTREMES = {
    "max_volume": ("max", "peak_volume"),
    "high": ("max", "high_price"),
    "low": ("min", "low_price"),
}

# Pack each value in a struct with its timestamp to avoid joining the aggregates back to the bars.
_TOTAL_AGGREGATES = {
    "day_volume": "sum(volume)",
    "opening": "min(struct(ts, open_price))",
    "closing": "max(struct(ts, close_price))",
}
_STATISTIC_AGGREGATES = {
    **_TOTAL_AGGREGATES,
    "max_volume": "max(volume)",
    "high": "max(high_price)",
    "low": "min(low_price)",
}
# Use bitwise NOT on the volume because negating the minimum bigint would overflow.
_EARLIEST_TIMES = {
    "max_volume_interval": "min(struct(~volume, ts)).ts",
    "high_interval": "min(struct(-high_price, ts)).ts",
    "low_interval": "min(struct(low_price, ts)).ts",
}


class TiePolicy(StrEnum):
    """How to handle several minutes tying for a day's peak volume, high or low."""

    EARLIEST = "earliest"
    """One row per ticker and day, using the earliest tied minute."""
    ALL = "all"
    """One row for every combination of tied minutes."""
    COMPAT = "compat"
    """Like ``ALL``, but a bar also counts as a volume peak if it matches the ticker's peak on
    another day. This reproduces legacy loaders; use it only to reconcile with their output."""


def _aggregate(
    bars: DataFrame, keys: Sequence[str], aggregates: dict[str, str]
) -> DataFrame:
    return bars.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def _to_core_columns(daily_stats: DataFrame) -> DataFrame:
    """Derive the core layer's columns from ``day``, ``opening`` and ``closing``."""
    flattened = daily_stats.selectExpr(
        "* EXCEPT (opening, closing)",
        "opening.ts AS date_start",
        "opening.open_price AS day_open",
        "closing.ts AS date_end",
        "closing.close_price AS day_close",
    )
    return flattened.withColumns(
        {
            "date": start_of_day("day"),
            "diff_exchange": diff_exchange("day_open", "day_close"),
        }
    )


def summarise_days(
    bars: DataFrame, keys: Sequence[str] = ("ticker",), **extra_aggs: str
) -> DataFrame:
    """Return one summary per ``keys`` and day, with the earliest minute of each extreme.

    Runs as a single aggregation; ``extra_aggs`` maps additional column names to SQL aggregates.
    """
    return _to_core_columns(
        _aggregate(
            bars, [*keys, "day"], _STATISTIC_AGGREGATES | _EARLIEST_TIMES | extra_aggs
        )
    )


def summarise(
    bars: DataFrame, tie_policy: TiePolicy = TiePolicy.EARLIEST, day: date | None = None
) -> DataFrame:
    """Summarise all days, or a single ``day``, using the given tie policy."""
    if tie_policy == TiePolicy.EARLIEST:
        summaries = summarise_days(bars)
    else:
        daily_stats = _collect_tied_times(_with_day_extremes(bars))
        if tie_policy == TiePolicy.COMPAT:
            daily_stats = _with_cross_day_peak_times(
                daily_stats, bars, get_shuffle_partitions(bars.sparkSession)
            )
        summaries = _explode_tie_combinations(daily_stats)
    # Spark pushes this filter down to the scan, except where other days' peaks are needed.
    return summaries if day is None else summaries.filter(col("day") == day)


def summarise_archive(
    archive: DataFrame, tie_policy: TiePolicy = TiePolicy.EARLIEST
) -> DataFrame:
    """Like `summarise`, but accept raw input with duplicates, corrections and incomplete bars."""
    routes = Routes.of(archive)
    if tie_policy == TiePolicy.EARLIEST:
        return routes.by_ticker_day(lambda bars: summarise_days(without_repeats(bars)))
    daily_stats = routes.by_ticker_day(
        lambda bars: _collect_tied_times(_with_day_extremes(without_repeats(bars))),
        for_crowded=lambda bars: _collect_tied_times(
            _join_skewed_day_extremes(without_repeats(bars))
        ),
    )
    if tie_policy == TiePolicy.COMPAT:
        daily_stats = _with_cross_day_peak_times(
            daily_stats, routes.thinned(), routes.width
        )
    return _explode_tie_combinations(daily_stats)


def with_day_statistics(archive: DataFrame) -> DataFrame:
    """Return each distinct bar of an archive with its day's totals, open, close and extremes."""

    def add_stats_by_window(complete: DataFrame) -> DataFrame:
        window = "(PARTITION BY ticker, day)"
        window_exprs = (
            f"{sql} OVER {window} AS {name}"
            for name, sql in _STATISTIC_AGGREGATES.items()
        )
        return without_repeats(complete).selectExpr("*", *window_exprs)

    def add_stats_by_join(complete: DataFrame) -> DataFrame:
        bars = without_repeats(complete)
        return salted_join(
            bars,
            _aggregate(bars, TICKER_DAY, _STATISTIC_AGGREGATES),
            TICKER_DAY,
            BAR.names,
        )

    metric_cols = [
        name for name in SUMMARY.names if name not in ("ticker", *_EARLIEST_TIMES)
    ]
    return _to_core_columns(
        by_ticker_day(archive, add_stats_by_window, add_stats_by_join)
    ).selectExpr(*BAR.names, *metric_cols)


def _with_day_extremes(bars: DataFrame) -> DataFrame:
    """Merge bars by timestamp and add their day's `EXTREMES`."""
    extremes = (
        f"{agg_func}({column}) OVER (PARTITION BY ticker, day) AS {kind}"
        for kind, (agg_func, column) in EXTREMES.items()
    )
    return merge_bars_by_timestamp(bars).selectExpr("*", *extremes)


def _join_skewed_day_extremes(bars: DataFrame) -> DataFrame:
    """Like `_with_day_extremes` for a few skewed days; a broadcast join keeps bars distributed."""
    merged_bars = merge_bars_by_timestamp(bars)
    extremes = {
        kind: f"{agg_func}({column})" for kind, (agg_func, column) in EXTREMES.items()
    }
    return merged_bars.join(
        broadcast(_aggregate(merged_bars, TICKER_DAY, extremes)), TICKER_DAY
    )


def _find_extreme_times(bars_with_extremes: DataFrame) -> DataFrame:
    """Unpivot `_with_day_extremes` to one row per timestamp and ``kind`` of extreme reached."""
    stack_args = ", ".join(
        f"'{k}', double({k}), {k} = {column}" for k, (_, column) in EXTREMES.items()
    )
    return (
        bars_with_extremes.selectExpr(
            "*",
            f"stack({len(EXTREMES)}, {stack_args}) AS (kind, extreme_value, reached)",
        )
        .filter("reached")
        .select(*TICKER_DAY, "kind", "ts", "extreme_value")
    )


def extreme_times(bars: DataFrame) -> DataFrame:
    """Return the timestamps at which a ticker reached a daily extreme. Duplicate bars are allowed.

    For each day and ``kind`` of extreme, ``tie_rank`` ranks the timestamps and ``ties`` counts them.
    """
    partition_by = "PARTITION BY ticker, day, kind"
    return _find_extreme_times(_with_day_extremes(bars)).selectExpr(
        "*",
        f"row_number() OVER ({partition_by} ORDER BY ts) AS tie_rank",
        f"int(count(*) OVER ({partition_by})) AS ties",
    )


def crowded_extreme_times(bars: DataFrame) -> DataFrame:
    """Like `extreme_times` for a few skewed days with too many timestamps or ties for one task."""
    extremes = materialize(_find_extreme_times(_join_skewed_day_extremes(bars)))
    ranked = with_row_number_per_key(
        extremes, [*TICKER_DAY, "kind"], ["ts"], "tie_rank", "ties"
    )
    return ranked.selectExpr(
        *extremes.columns, "int(tie_rank) AS tie_rank", "int(ties) AS ties"
    )


def find_peak_volume_matches(
    bars: DataFrame, daily_stats: DataFrame, num_partitions: int
) -> DataFrame:
    """Return distinct timestamps and volumes that match the ticker's ``max_volume`` on any day.

    Both the join and the result use ``num_partitions``; the result is partitioned by ticker and day.
    """
    join_keys = ["ticker", "volume"]
    volumes = bars.select(*TICKER_DAY, "ts", "volume")
    # Bars are shuffled to match the peaks. Spark would push the join below a repartition of the bars.
    peaks = daily_stats.selectExpr("ticker", "max_volume AS volume").repartition(
        num_partitions, *join_keys
    )
    return (
        volumes.join(peaks, join_keys, "semi")
        .repartition(num_partitions, *TICKER_DAY)
        .distinct()
    )


def _collect_tied_times(bars_with_extremes: DataFrame) -> DataFrame:
    """Aggregate `_with_day_extremes` to daily statistics with a timestamp array per extreme."""
    aggregates = dict(_TOTAL_AGGREGATES)
    for kind, (agg_func, column) in EXTREMES.items():
        aggregates[kind] = f"{agg_func}({column})"
        aggregates[f"{kind}_times"] = (
            f"collect_list(ts) FILTER (WHERE {column} = {kind})"
        )
    return _to_core_columns(_aggregate(bars_with_extremes, TICKER_DAY, aggregates))


def _with_cross_day_peak_times(
    daily_stats: DataFrame, bars: DataFrame, num_partitions: int
) -> DataFrame:
    """Replace the peak volume times from `_collect_tied_times` with `find_peak_volume_matches`."""
    daily_stats = materialize(daily_stats.drop("max_volume_times"))
    matches = find_peak_volume_matches(bars, daily_stats, num_partitions)
    peak_times = _aggregate(
        matches, TICKER_DAY, {"max_volume_times": "collect_set(ts)"}
    )
    return daily_stats.join(peak_times, TICKER_DAY)


def _explode_tie_combinations(daily_stats: DataFrame) -> DataFrame:
    """Explode the arrays from `_collect_tied_times` into one summary per combination.

    A flat trading day produces a very large Cartesian product, so rows are repartitioned across
    all tasks after the first of the three explodes.
    """
    return (
        daily_stats.withColumn("max_volume_interval", explode("max_volume_times"))
        .drop("max_volume_times")
        .repartition(
            get_shuffle_partitions(daily_stats.sparkSession),
            "ticker",
            "max_volume_interval",
        )
        .withColumn("high_interval", explode("high_times"))
        .withColumn("low_interval", explode("low_times"))
        .selectExpr("day", *SUMMARY.names)
    )
