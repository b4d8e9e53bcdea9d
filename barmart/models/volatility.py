"""Per-ticker GARCH(1,1) models, with the long-run variance fixed at the mean squared return."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from barmart.analytics.series import collect_ticker_series, compute_daily_returns
from barmart.runtime import get_shuffle_partitions

MAX_PERSISTENCE = 0.999
_COARSE_STEP = 0.05
_FINE_STEP = 0.01
_FIT_COLUMNS = ("alpha", "beta", "log_likelihood", "next_volatility")


def _grid_search(
    sq_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, ...]:
    """Return the `_FIT_COLUMNS` values of the maximum-likelihood feasible (alpha, beta) pair."""
    alpha, beta = (
        axis.ravel() for axis in np.meshgrid(alphas.round(6), betas.round(6))
    )
    feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
    alpha = np.abs(alpha[feasible])
    beta = np.abs(beta[feasible])
    long_run_variance = sq_returns.mean()
    variance = np.empty((len(sq_returns) + 1, len(alpha)))
    variance[0] = long_run_variance
    variance[1:] = (1 - alpha - beta) * long_run_variance + np.outer(sq_returns, alpha)
    for previous, current in zip(variance, variance[1:], strict=False):
        current += beta * previous
    log_likelihood = (
        -(np.log(variance[:-1]) + sq_returns[:, None] / variance[:-1]).sum(axis=0) / 2
    )
    best = log_likelihood.argmax()
    return alpha[best], beta[best], log_likelihood[best], np.sqrt(variance[-1, best])


def fit_garch(returns: np.ndarray) -> tuple[float, ...]:
    """Fit GARCH(1,1) to one series and return alpha, beta, log-likelihood and next-day volatility.

    The likelihood can have several local maxima, so this searches a coarse grid over the whole
    parameter space first, then a fine grid around the best point.
    """
    sq_returns = returns**2
    coarse_grid = np.arange(0, 1, _COARSE_STEP)
    alpha, beta, *_ = _grid_search(sq_returns, coarse_grid, coarse_grid)
    fine_offsets = np.arange(-_COARSE_STEP, _COARSE_STEP + _FINE_STEP / 2, _FINE_STEP)
    return _grid_search(sq_returns, alpha + fine_offsets, beta + fine_offsets)


def _fit_garch_batch(histories: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(fit_garch, histories), columns=_FIT_COLUMNS)


def forecast_volatility(core: DataFrame, min_returns: int = 60) -> DataFrame:
    """Return the fitted GARCH parameters and next-day volatility for each ticker.

    Tickers with fewer than ``min_returns`` returns, or with only zero returns, are excluded.
    """
    fit_udf = pandas_udf(
        _fit_garch_batch, ", ".join(f"{name} DOUBLE" for name in _FIT_COLUMNS)
    )
    histories = (
        collect_ticker_series(compute_daily_returns(core), "trade_date", "day_return")
        .selectExpr("ticker", "days.day_return AS returns")
        .selectExpr("*", "bigint(array_size(returns)) AS return_count")
        .where(f"return_count >= {min_returns} AND exists(returns, r -> r != 0)")
    )
    # Repartition explicitly to prevent AQE coalescing: the rows are small but expensive to fit.
    return (
        histories.repartition(
            get_shuffle_partitions(core.sparkSession), "return_count", "ticker"
        )
        .withColumn("fit", fit_udf("returns"))
        .select("ticker", "return_count", "fit.*")
    )
