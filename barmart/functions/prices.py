"""Validation, percentage and aggregate expressions for prices."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def is_finite(*cols: str) -> Column:
    """Check that no value is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    conditions = (
        f"{col} IS NOT NULL AND abs(double({col})) < double('inf')" for col in cols
    )
    return expr(" AND ".join(conditions))


def is_positive(*cols: str) -> Column:
    """Check that all values are finite and greater than zero. The result is never null."""
    return is_finite(*cols) & expr(" AND ".join(f"{col} > 0" for col in cols))


def diff_exchange(open_col: str, close_col: str) -> Column:
    """Return (open - close) / open in percent: positive for a decline, null for a zero open."""
    return expr(f"try_divide(({open_col} - {close_col}) * 100, {open_col})")


def percent_change(new: str, old: str) -> Column:
    """Return the percent change from ``old`` to ``new``, positive for an increase."""
    return expr(f"try_divide(({new} - {old}) * 100, {old})")


def first_open() -> Column:
    """Aggregate bars to the open at the earliest ``ts``, breaking ties by the lowest price."""
    return expr("min(struct(ts, open_price)).open_price")


def last_close() -> Column:
    """Aggregate bars to the close at the latest ``ts``, breaking ties by the highest price."""
    return expr("max(struct(ts, close_price)).close_price")


def varies(col: str) -> Column:
    """Check whether values differ within a group. Exact, unlike comparing the variance to zero."""
    return expr(f"min({col}) < max({col})")


def correlation(x: str, y: str) -> Column:
    """Compute a group's Pearson correlation; null for a constant series, where ``corr`` fails."""
    coefficient = expr(
        f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    )
    return when(varies(x) & varies(y), coefficient)
