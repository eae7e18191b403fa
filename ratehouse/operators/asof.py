"""As-of lookups that find the latest rate on or before a given date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import lookup_side
from ratehouse.operators.rolling import daily_series_window
from ratehouse.schemas import PAIR, RATE_KEY


def carry_forward(rates_df: DataFrame) -> DataFrame:
    """Forward-fill each pair's rates to one row per ``calendar_date``, ending on the date of its last rate."""
    next_date = F.lead("source_date").over(daily_series_window())
    spans_df = rates_df.withColumn(
        "last_day", F.coalesce(F.date_sub(next_date, 1), "source_date")
    )
    return spans_df.select(
        F.explode(F.sequence("source_date", "last_day")).alias("calendar_date"),
        *rates_df.columns
    )


def join_rates_asof(df: DataFrame, date_col: str, rates_df: DataFrame) -> DataFrame:
    """Add the latest ``source_date`` and ``rate`` for each row's pair as of ``date_col``, or nulls if there is none.

    Rates are resolved only for the distinct pairs and dates in ``df``, regardless of the date range of ``rates_df``.
    This avoids sorting ``df``, and also avoids shuffling it if the lookup is small enough to broadcast.
    """
    keys_df = df.select(F.col(date_col).alias("source_date"), *PAIR).distinct()
    quotes_df = rates_df.select(
        *RATE_KEY, F.struct("source_date", "rate").alias("quote")
    )
    # The default window frame includes all rows with the current date, so a same-day rate matches.
    filled_df = keys_df.unionByName(quotes_df, allowMissingColumns=True).withColumn(
        "in_force", F.last("quote", ignorenulls=True).over(daily_series_window())
    )
    lookup_df = filled_df.filter(F.isnull("quote")).select(
        *PAIR, F.col("source_date").alias(date_col), "in_force"
    )
    return df.join(lookup_side(lookup_df), [*PAIR, date_col], "left").select(
        *df.columns, "in_force.*"
    )
