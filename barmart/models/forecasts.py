"""Next-day direction and volume forecasts, each using one MLlib model shared by all tickers.

Features use only earlier rows of the same ticker. Models are trained on data before a cutoff date
and saved; data from the cutoff onwards is scored with the saved model.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barmart.analytics.series import (
    TICKER_DATE_WINDOW,
    compute_daily_returns,
    get_valid_volume_days,
)
from barmart.runtime import materialize, create_local_df
from barmart.schemas import DOUBLE, schema

# Clip returns to this magnitude before computing features, so bad ticks cannot dominate.
_RETURN_LIMIT = 0.1
_MIN_RETURN_SCALE = 1e-4
_SCORE_LIMIT = 4
# Keeps a predicted volume finite and positive: between 1 and about the largest bigint.
_MAX_LOG_VOLUME = 44


@dataclass(frozen=True)
class LabelledDataset:
    """A dataset with ``trade_date``, ``label`` and the feature columns listed in ``features``."""

    rows: DataFrame
    features: list[str]

    def train(
        self, estimator: Estimator, cutoff: date, priors: list[float], path: str
    ) -> None:
        """Fit ``estimator`` on the rows before ``cutoff`` and save the model to ``path``.

        Adds one pseudo-observation with all-zero features per label in ``priors``. These have
        negligible effect on a large training set, and give a neutral model on a small or empty one.
        """
        train_schema = schema(**dict.fromkeys(["label", *self.features], DOUBLE))
        prior_rows = [(label, *[0.0] * len(self.features)) for label in priors]
        history = self.rows.filter(col("trade_date") < cutoff).select(
            *train_schema.names
        )
        train_data = history.union(
            create_local_df(history.sparkSession, prior_rows, train_schema)
        )
        assembler = VectorAssembler(inputCols=self.features, outputCol="features")
        Pipeline(stages=[assembler, estimator]).fit(
            train_data
        ).write().overwrite().save(path)

    def score(self, cutoff: date, path: str) -> DataFrame:
        """Apply the model saved at ``path`` to the rows on or after ``cutoff``."""
        return PipelineModel.load(path).transform(
            self.rows.filter(col("trade_date") >= cutoff)
        )


def _lagged_mean_sql(expr: str, rows: int | str) -> str:
    return f"avg({expr}) OVER ({TICKER_DATE_WINDOW} ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING)"


def _clip_sql(expr: str, limit: float) -> str:
    return f"greatest(-{limit}D, least({limit}D, {expr}))"


def build_direction_dataset(core: DataFrame) -> LabelledDataset:
    """Build a dataset labelled by whether each daily return was positive.

    Features are lagged returns, normalised by the trailing mean absolute return.
    """
    lagged_returns = {
        "last_move": f"lag(move) OVER ({TICKER_DATE_WINDOW})",
        "move_before": f"lag(move, 2) OVER ({TICKER_DATE_WINDOW})",
        "week_move": _lagged_mean_sql("move", 5),
    }
    return_scale = (
        f"greatest({_lagged_mean_sql('abs(move)', 20)}, {_MIN_RETURN_SCALE}D)"
    )
    feature_exprs = [
        f"{_clip_sql(f'coalesce({expr} / {return_scale}, 0D)', _SCORE_LIMIT)} AS {name}"
        for name, expr in lagged_returns.items()
    ]
    rows = (
        compute_daily_returns(core)
        .selectExpr("*", f"{_clip_sql('day_return', _RETURN_LIMIT)} AS move")
        .selectExpr(
            "ticker", "trade_date", "double(day_return > 0) AS label", *feature_exprs
        )
    )
    return LabelledDataset(materialize(rows), list(lagged_returns))


def forecast_direction(core: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return the actual ``went_up`` and predicted ``prob_up`` for returns from ``cutoff`` on."""
    dataset = build_direction_dataset(core)
    estimator = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4)
    dataset.train(estimator, cutoff, priors=[0.0, 1.0], path=model_path)
    return dataset.score(cutoff, model_path).select(
        "ticker",
        "trade_date",
        F.expr("label = 1 AS went_up"),
        vector_to_array("probability")[1].alias("prob_up"),
    )


def build_volume_dataset(core: DataFrame) -> LabelledDataset:
    """Build a dataset of daily log volume and its trailing means, relative to the previous day.

    Differencing lets one model cover both low-volume and high-volume tickers.
    """
    lookbacks = {
        "three_days": 3,
        "ten_days": 10,
        "thirty_days": 30,
        "all_days": "UNBOUNDED",
    }
    rows = (
        get_valid_volume_days(core)
        .selectExpr("ticker", "trade_date", "day_volume", "ln(day_volume) AS level")
        .selectExpr(
            "*",
            f"lag(level) OVER ({TICKER_DATE_WINDOW}) AS previous",
            *(
                f"{_lagged_mean_sql('level', rows)} AS {name}"
                for name, rows in lookbacks.items()
            ),
        )
        .filter("previous IS NOT NULL")
        .withColumn("label", F.expr("level - previous"))
        .withColumns({name: F.expr(f"{name} - previous") for name in lookbacks})
    )
    return LabelledDataset(materialize(rows), list(lookbacks))


def forecast_volume(core: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return the actual volume and ``predicted_volume`` for each traded day from ``cutoff`` on."""
    dataset = build_volume_dataset(core)
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    dataset.train(estimator, cutoff, priors=[0.0], path=model_path)
    log_volume = f"greatest(0D, least({_MAX_LOG_VOLUME}D, previous + prediction))"
    return dataset.score(cutoff, model_path).selectExpr(
        "ticker", "trade_date", "day_volume", f"exp({log_volume}) AS predicted_volume"
    )
