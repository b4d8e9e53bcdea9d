"""Approximate aggregates from mergeable sketches, whose size is nearly independent of bar count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmart.functions.times import to_day, explode_periods
from barmart.operators.bars import without_repeats
from barmart.operators.ticker_days import transform_across_days

# A KLL sketch of this size has a rank error under 0.0004, with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14


def estimate_volume_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate bar volume `QUANTILES` per ticker (``scope`` 'ticker') and overall ('market').

    The market sketch is merged from the per-ticker sketches, so the bars need only one pass.
    """
    ticker_sketches = transform_across_days(bars, _build_volume_sketches)
    market_sketch = ticker_sketches.selectExpr(
        "'market' AS scope",
        "'' AS ticker",
        "coalesce(sum(bar_count), 0) AS bar_count",
        f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch",
    )
    quantile_exprs = (
        f"IF(bar_count > 0, kll_sketch_get_quantile_bigint(sketch, {level}D), NULL) AS {name}"
        for name, level in QUANTILES.items()
    )
    all_sketches = ticker_sketches.selectExpr("'ticker' AS scope", "*").unionByName(
        market_sketch
    )
    return all_sketches.selectExpr("scope", "ticker", "bar_count", *quantile_exprs)


def _build_volume_sketches(complete: DataFrame) -> DataFrame:
    sketch = expr(f"kll_sketch_agg_bigint(volume, {QUANTILE_SKETCH_SIZE}) AS sketch")
    return (
        without_repeats(complete)
        .groupBy("ticker")
        .agg(expr("count(*) AS bar_count"), sketch)
    )


def build_daily_sketches(bars: DataFrame) -> DataFrame:
    """Aggregate each day to a row count and HLL sketches of its tickers and ticker-minutes."""
    sketch_template = f"hll_sketch_agg(xxhash64({{}}), {DISTINCT_PRECISION})"
    return (
        bars.filter("ts IS NOT NULL")
        .withColumn("day", to_day("ts"))
        .groupBy("day")
        .agg(
            expr("count(*) AS bar_rows"),
            expr(sketch_template.format("ticker")).alias("tickers"),
            expr(sketch_template.format("ticker, day, hour(ts), minute(ts)")).alias(
                "ticker_minutes"
            ),
        )
    )


def estimate_coverage_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and ticker-minutes per day, week and month.

    Only the output of `build_daily_sketches` is needed.
    """
    return (
        daily_sketches.select("*", explode_periods("day", "day", "week", "month"))
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(bar_rows) AS bar_rows"),
            expr("hll_sketch_estimate(hll_union_agg(tickers)) AS tickers"),
            expr(
                "hll_sketch_estimate(hll_union_agg(ticker_minutes)) AS ticker_minutes"
            ),
        )
    )
