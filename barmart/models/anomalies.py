"""Daily anomaly detection using the Mahalanobis distance from each ticker's mean."""

from pyspark.sql import DataFrame

from barmart.analytics.series import get_daily_records
from barmart.functions.prices import is_positive

# Open-to-close log return, log high-low range and log volume.
FEATURES = {
    "x": "ln(day_close / day_open)",
    "y": "ln(high / low)",
    "z": "ln(day_volume)",
}

# Added to each variance to keep the covariance matrix invertible when a feature is constant.
RIDGE = 1e-9


def score_days(core: DataFrame, threshold: float = 4, min_days: int = 30) -> DataFrame:
    """Compute a daily ``score`` and ``is_anomaly`` flag for tickers with enough valid days.

    The 3x3 covariance matrix is eliminated in closed form by regressing ``x`` out of ``y``, and
    both out of ``z``. The residuals are uncorrelated, so their standardised squares sum to the
    squared Mahalanobis distance.
    """
    window = "(PARTITION BY ticker)"
    daily_features = (
        get_daily_records(core, through="low")
        .filter(is_positive("day_open", "day_close", "high", "low", "day_volume"))
        .selectExpr(
            "ticker", "trade_date", *(f"{expr} AS {f}" for f, expr in FEATURES.items())
        )
    )
    centred = daily_features.selectExpr(
        "ticker",
        "trade_date",
        f"count(*) OVER {window} AS day_count",
        *(f"{f} - avg({f}) OVER {window} AS {f}" for f in FEATURES),
        *(f"var_samp({f}) OVER {window} + {RIDGE}D AS {f}{f}" for f in FEATURES),
        *(
            f"covar_samp({f}, {g}) OVER {window} AS {f}{g}"
            for f, g in ("xy", "xz", "yz")
        ),
    ).filter(f"day_count >= {min_days}")
    residuals = centred.selectExpr(
        "ticker",
        "trade_date",
        "x * x / xx AS distance",
        "y - xy / xx * x AS y",
        "z - xz / xx * x AS z",
        "yy - xy * xy / xx AS yy",
        "yz - xy * xz / xx AS yz",
        "zz - xz * xz / xx AS zz",
    )
    score = "sqrt(distance + y * y / yy + pow(z - yz / yy * y, 2) / (zz - yz * yz / yy)) AS score"
    return residuals.selectExpr("ticker", "trade_date", score).selectExpr(
        "*", f"score > {threshold}D AS is_anomaly"
    )
