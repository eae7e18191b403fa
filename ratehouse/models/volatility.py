"""Forecast the magnitude of a currency pair's next move with a linear regression pooled across all pairs.

The features are a pair's average moves over the last week, month and quarter, as in Corsi's heterogeneous
autoregressive model (2009). Moves are square-root transformed before fitting, which reduces their skew and
brings the forecast close to the median, where absolute error is minimized.
"""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import written
from ratehouse.models.moves import MAX_MOVE_PCT, compute_daily_moves
from ratehouse.operators.rolling import daily_series_window
from ratehouse.schemas import RATE_KEY, STAGING
from ratehouse.session import work_folder
from ratehouse.sources.files import Folder
from ratehouse.sources.inputs import read_input

log = logging.getLogger(__name__)

HORIZONS = {"week": 5, "month": 20, "quarter": 60}
MIN_HISTORY_ROWS = 20
HOLDOUT_START_DATE = date(2024, 2, 1)

_MODEL_FILE = "move_model.json"
# Round coefficients so that forecasts do not depend on task completion order.
_COEFFICIENT_DECIMALS = 6


@dataclass(frozen=True)
class MoveModel:
    """A fitted linear model with an intercept and one weight per horizon."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """Return an expression for the predicted move of each row from ``build_examples``."""
        sqrt_move = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return F.least(F.pow(F.greatest(sqrt_move, F.lit(0.0)), 2), F.lit(MAX_MOVE_PCT))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        Folder(spark, folder).publish(_MODEL_FILE, json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MoveModel":
        """Load a saved model from ``folder``."""
        return cls(**json.loads(Folder(spark, folder).read_text(_MODEL_FILE)))


class HoldoutMetrics(NamedTuple):
    """Mean absolute errors of the model and of a baseline that always predicts the training mean."""

    model: float | None
    baseline: float | None


def build_examples(staging_df: DataFrame) -> DataFrame:
    """Return the daily moves that have enough history, with features computed from preceding rows only."""
    window = daily_series_window()
    sqrt_move = F.col("root_move")
    features = {
        name: F.avg(sqrt_move).over(window.rowsBetween(-lookback, -1))
        for name, lookback in HORIZONS.items()
    }
    moves_df = compute_daily_moves(staging_df).withColumn("root_move", F.sqrt("move"))
    features_df = moves_df.withColumns(
        {"n_earlier": F.row_number().over(window), **features}
    )
    return features_df.filter(F.col("n_earlier") >= MIN_HISTORY_ROWS).drop("n_earlier")


def fit(train_df: DataFrame) -> MoveModel:
    """Fit the model in one pass using the normal equations. Empty input gives a model that predicts 0."""
    if train_df.isEmpty():
        return MoveModel(0.0, {})
    assembled_df = VectorAssembler(
        inputCols=list(HORIZONS), outputCol="features"
    ).transform(train_df)
    lr_model = LinearRegression(
        labelCol="root_move", solver="normal", regParam=0.001
    ).fit(assembled_df)
    weights = [
        round(float(weight), _COEFFICIENT_DECIMALS) for weight in lr_model.coefficients
    ]
    return MoveModel(
        round(lr_model.intercept, _COEFFICIENT_DECIMALS), dict(zip(HORIZONS, weights))
    )


def evaluate(
    model: MoveModel, train_df: DataFrame, holdout_df: DataFrame
) -> HoldoutMetrics:
    """Compute the mean absolute error of the model and the baseline on the holdout set."""
    predictions = (model.predict(), train_df.agg(F.avg("move")).scalar())
    errors_df = holdout_df.select(
        *[F.abs(F.col("move") - pred) for pred in predictions]
    ).toDF(*HoldoutMetrics._fields)
    return HoldoutMetrics(*errors_df.groupBy().avg().first())


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    holdout_start: date = HOLDOUT_START_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on dates before ``holdout_start``, save the model, and forecast moves for the holdout period."""
    examples_df = written(
        build_examples(read_input(spark, data_dir, STAGING)), "move-examples"
    )
    is_holdout = F.col("source_date") >= holdout_start
    train_df = examples_df.filter(~is_holdout)
    holdout_df = examples_df.filter(is_holdout)

    model = fit(train_df)
    model_folder = model_folder or work_folder(spark, "move-model")
    model.save(spark, model_folder)
    log.info(
        "saved the model in %s; %s", model_folder, evaluate(model, train_df, holdout_df)
    )
    return holdout_df.select(
        *RATE_KEY,
        F.col("move").alias("actual_move"),
        model.predict().alias("predicted_move")
    )
