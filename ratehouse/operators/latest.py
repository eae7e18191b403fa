"""Helpers for finding the latest record per key and a table's high watermark."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Value = TypeVar("Value")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate to the latest row per key, returning the ``keys``, ``order_by`` and ``value_cols`` columns.

    Rows are ranked by ``order_by``, and null keys are grouped together. Partial aggregation reduces each task's
    rows to one per key before the shuffle, so hot keys do not cause skew.
    """
    latest = F.max(F.struct(*order_by, *value_cols))
    return df.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")


def get_high_watermark(df: DataFrame, column: str, default: Value) -> Value:
    """Return the maximum value of a column, or ``default`` if there is none."""
    max_value = df.agg(F.max(column)).first()[0]
    return default if max_value is None else max_value
