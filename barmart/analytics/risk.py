"""Strategy backtests and historical risk metrics for watchlists.

Every window partition here has one row per trading day for a ticker or watchlist.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barmart.analytics.comovement import compute_watchlist_returns
from barmart.analytics.series import TICKER_DATE_WINDOW, get_valid_close_days

# Tolerances that stop floating-point error from making equal values compare as different.
_MIN_CROSSOVER_RATIO = 1.000000001
_EXCEEDANCE_TOLERANCE = 1e-12


def backtest_crossovers(
    core_df: DataFrame,
    fast_days: Sequence[int] = (5, 10, 20),
    slow_days: Sequence[int] = (30, 50),
) -> DataFrame:
    """Backtest a moving-average crossover strategy per ticker and pair of fast and slow periods.

    A position is held from close to close while the fast average is above the slow one. All
    strategies and the buy-and-hold benchmark (``hold_growth``) start on the first day the longest
    average is available. A trade is one continuous holding period; an open position exits at the
    last close.
    """
    periods = sorted({*fast_days, *slow_days})
    strategies = list(product(fast_days, slow_days))
    sma_exprs = (
        f"avg(day_close) OVER ({TICKER_DATE_WINDOW} ROWS {n - 1} PRECEDING) AS mean_{n}"
        for n in periods
    )
    signals = ", ".join(
        f"{f}, {s}, mean_{f} > {_MIN_CROSSOVER_RATIO}D * mean_{s}"
        for f, s in strategies
    )
    strategy_window = "(PARTITION BY ticker, fast_days, slow_days ORDER BY trade_date)"
    daily_positions = (
        get_valid_close_days(core_df)
        .selectExpr(
            "ticker",
            "trade_date",
            "day_close",
            f"row_number() OVER ({TICKER_DATE_WINDOW}) AS day_number",
            f"lead(day_close) OVER ({TICKER_DATE_WINDOW}) AS next_close",
            *sma_exprs,
        )
        .filter(f"day_number >= {periods[-1]} AND next_close IS NOT NULL")
        .selectExpr(
            "*", f"stack({len(strategies)}, {signals}) AS (fast_days, slow_days, held)"
        )
        .selectExpr(
            "*",
            f"held AND NOT lag(held, 1, false) OVER {strategy_window} AS buys",
            f"held AND NOT lead(held, 1, false) OVER {strategy_window} AS sells",
        )
        .selectExpr(
            "*",
            f"last(IF(buys, day_close, NULL), true) OVER {strategy_window} AS bought_at",
        )
    )
    return daily_positions.groupBy("ticker", "fast_days", "slow_days").agg(
        expr("count_if(sells) AS trades"),
        expr("count_if(sells AND next_close > bought_at) AS winning_trades"),
        expr("count_if(held) AS days_held"),
        F.product(expr("IF(sells, next_close / bought_at, 1D)")).alias(
            "strategy_growth"
        ),
        expr(
            "max_by(next_close, trade_date) / min_by(day_close, trade_date) AS hold_growth"
        ),
    )


def compute_value_at_risk(
    core_df: DataFrame,
    watchlists: DataFrame,
    lookback_days: int = 60,
    tail_size: int = 3,
) -> DataFrame:
    """Compute each watchlist's one-day historical value at risk (VaR) and expected shortfall.

    The tail consists of the ``tail_size`` worst of the previous ``lookback_days`` returns.
    ``value_at_risk`` is the smallest tail loss and ``expected_shortfall`` is the mean tail loss.
    ``breached`` flags days on which the realized loss exceeded the VaR.
    """
    lookback_window = f"""PARTITION BY watchlist_id ORDER BY trade_date
                 ROWS BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"""
    return (
        compute_watchlist_returns(core_df, watchlists)
        .selectExpr(
            "*", f"collect_list(mean_return) OVER ({lookback_window}) AS earlier"
        )
        .filter(f"array_size(earlier) = {lookback_days}")
        .selectExpr("*", f"slice(sort_array(earlier), 1, {tail_size}) AS worst")
        .selectExpr(
            "watchlist_id",
            "trade_date",
            "mean_return AS list_return",
            "-array_max(worst) AS value_at_risk",
            f"aggregate(worst, 0D, (loss, change) -> loss - change) / {tail_size} AS expected_shortfall",
            f"array_max(worst) - mean_return > {_EXCEEDANCE_TOLERANCE} AS breached",
        )
    )
