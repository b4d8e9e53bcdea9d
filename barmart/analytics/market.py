"""Market-wide daily analytics, computed from one summary per ticker and day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barmart.operators.bars import filter_priced_bars, without_repeats
from barmart.operators.daily import EXTREMES, summarise_days
from barmart.operators.ordering import with_global_row_number, top_n_per_key
from barmart.operators.ticker_days import by_ticker_day
from barmart.runtime import materialize, sized_tasks
from barmart.schemas import TICKER_DAY


def summarise_priced_bars(raw_bars: DataFrame) -> DataFrame:
    """Summarise bars with positive prices by day, so the percentage change is always defined."""
    return by_ticker_day(
        raw_bars, lambda bars: summarise_days(without_repeats(filter_priced_bars(bars)))
    )


def count_extremes_by_hour(summaries: DataFrame) -> DataFrame:
    """Count ticker-days by the hour in which their peak volume, high and low first occur."""
    stack_args = ", ".join(f"'{kind}', hour({kind}_interval)" for kind in EXTREMES)
    return (
        summaries.selectExpr(
            "ticker", f"stack({len(EXTREMES)}, {stack_args}) AS (kind, hour_of_day)"
        )
        .groupBy("kind", "hour_of_day")
        .agg(expr("count(*) AS ticker_days"), expr("count(DISTINCT ticker) AS tickers"))
        .withColumn(
            "share", expr("ticker_days / sum(ticker_days) OVER (PARTITION BY kind)")
        )
    )


def build_leaderboards(
    summaries: DataFrame, companies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` tickers for 'gainers', 'losers' and 'most_active'.

    Ranking parallelism scales with the number of summaries. The top-N result is bounded by the
    number of days, so it is broadcast to filter ``companies`` without shuffling the lookup table.
    """
    metrics = materialize(summaries.select(*TICKER_DAY, "diff_exchange", "day_volume"))
    board_expr = """explode(array_compact(array(
        'most_active',
        CASE WHEN diff_exchange < 0 THEN 'gainers' WHEN diff_exchange > 0 THEN 'losers' END)))"""
    candidates = metrics.withColumn("board", expr(board_expr))
    order_by = """IF(board = 'most_active', day_volume, NULL) DESC,
               IF(board = 'most_active', NULL, abs(diff_exchange)) DESC,
               ticker"""
    row_count = metrics.count()
    with sized_tasks(metrics.sparkSession, row_count, scanned=row_count):
        top_tickers = materialize(
            top_n_per_key(candidates, ["day", "board"], order_by, top_n, "place")
        )
    company_names = companies.join(broadcast(top_tickers), "ticker", "semi")
    return top_tickers.join(broadcast(company_names), "ticker", "left").select(
        "day", "board", "place", "ticker", "company", "diff_exchange", "day_volume"
    )


def compute_market_breadth(summaries: DataFrame) -> DataFrame:
    """Compute daily advance/decline counts and volumes, and the exact median price change.

    Each day includes every ticker, so its median is not computed in a single task. Instead, a
    distributed sort assigns global row numbers and each day's middle rows are selected.
    """
    metrics = summaries.select(
        *TICKER_DAY, "diff_exchange", "day_open", "day_close", "day_volume"
    )
    # Range partitioning reads its input twice, so materialize to avoid recomputing the summaries.
    materialized_metrics = materialize(metrics)
    with sized_tasks(materialized_metrics.sparkSession, materialized_metrics.count()):
        ranked = with_global_row_number(
            materialized_metrics, ["day", "diff_exchange", "ticker"], "position"
        )
    daily_totals = ranked.groupBy("day").agg(
        expr("count_if(day_close > day_open) AS advancers"),
        expr("count_if(day_close < day_open) AS decliners"),
        expr("count_if(day_close = day_open) AS unchanged"),
        expr("sum(IF(day_close > day_open, day_volume, 0)) AS up_volume"),
        expr("sum(IF(day_close < day_open, day_volume, 0)) AS down_volume"),
        expr("min(position) + max(position) AS twice_middle"),
    )
    group_columns = [name for name in daily_totals.columns if name != "twice_middle"]
    # The broadcast and the unpartitioned window are safe: both handle only one row per day.
    return (
        ranked.join(broadcast(daily_totals), "day")
        .filter("abs(2 * position - twice_middle) <= 1")
        .groupBy(*group_columns)
        .agg(expr("avg(diff_exchange) AS median_diff"))
        .withColumn(
            "breadth_line", expr("sum(advancers - decliners) OVER (ORDER BY day)")
        )
    )
