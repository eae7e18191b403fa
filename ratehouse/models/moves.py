"""Absolute daily rate changes, used as input to the volatility models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.rolling import filter_positive_rates, with_change
from ratehouse.schemas import RATE_KEY

MAX_MOVE_PCT = 5.0
"""Moves are capped at this percentage so that a mistyped rate does not dominate a model."""


def compute_daily_moves(staged: DataFrame) -> DataFrame:
    """Compute ``move``, the capped absolute percentage change, for each positive rate except a pair's first."""
    changes = with_change(filter_positive_rates(staged)).filter(F.isnotnull("change"))
    return changes.select(
        *RATE_KEY, F.least(F.abs("change") * 100, F.lit(MAX_MOVE_PCT)).alias("move")
    )
