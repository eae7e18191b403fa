"""An AR(1) model of daily log returns for each pair, fitted with a grouped aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.operators.rolling import (
    daily_series_window,
    filter_positive_rates,
    with_change,
)
from ratehouse.schemas import PAIR, STAGING
from ratehouse.sources.inputs import read_input


def fit_autoregressions(staged: DataFrame, min_examples: int = 30) -> DataFrame:
    """Fit a least-squares regression of log return on lagged log return per pair, and forecast the next rate."""
    changes = with_change(filter_positive_rates(staged))
    returns = changes.withColumn("later", F.log1p("change"))
    examples = returns.withColumn(
        "earlier", F.lag("later").over(daily_series_window())
    ).filter(F.isnotnull("earlier"))

    fitted_slope = F.try_divide(F.covar_pop("later", "earlier"), F.var_pop("earlier"))
    slope = F.when(F.min("earlier") < F.max("earlier"), fitted_slope).otherwise(0.0)
    intercept = F.avg("later") - slope * F.avg("earlier")
    next_return = intercept + slope * F.max_by("later", "source_date")
    models = examples.groupBy(*PAIR).agg(
        F.count("*").cast("int").alias("n_examples"),
        slope.alias("slope"),
        F.round(intercept, 12).alias("intercept"),
        F.max("source_date").alias("last_date"),
        (F.max_by("rate", "source_date") * F.exp(next_return)).alias("forecast_rate"),
    )
    return models.filter(F.col("n_examples") >= min_examples)


def change_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model for each staged pair and forecast its next rate."""
    return fit_autoregressions(read_input(spark, data_dir, STAGING))
