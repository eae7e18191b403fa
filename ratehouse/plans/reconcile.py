"""Reconciliation checks between warehouse layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.functions.dates import date_key
from ratehouse.operators import payloads
from ratehouse.schemas import FACT, FACT_KEY, FETCH_ORDER, PAIR, RATE_KEY, RAW, STAGING
from ratehouse.sources.inputs import read_input

ROUNDING_TOLERANCE = 0.0000006
"""Half a unit in the last decimal place of an exact rate, plus a margin for floating-point error."""


def find_exact_float_mismatches(raw: DataFrame) -> DataFrame:
    """Return the dates and pairs whose latest rate differs between decimal and floating-point parsing of the raw log.

    Both rates are computed with one parse and one shuffle: a single aggregation selects the latest of each type.
    """
    candidates = payloads.parse_exact_and_float_records(raw)
    latest_rates = candidates.groupBy(*RATE_KEY).agg(
        *[
            F.max(F.when(F.isnotnull(rate_col), F.struct(*FETCH_ORDER, rate_col)))[
                rate_col
            ].alias(rate_col)
            for rate_col in ("exact_rate", "float_rate")
        ]
    )
    difference = F.abs(F.col("exact_rate").cast("double") - F.col("float_rate"))
    finding = (
        F.when(F.isnull("float_rate"), "exact_only")
        .when(F.isnull("exact_rate"), "float_only")
        .when(difference >= ROUNDING_TOLERANCE, "different")
        .when(difference > 0, "rounding")
    )
    return latest_rates.withColumn("finding", finding).filter(F.isnotnull("finding"))


def summarise_fact_drift(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Count equal, differing and unmatched rows between staging and the fact table for each currency pair."""
    staging_rates = staging.select(
        date_key("source_date").alias("date_key"), *PAIR, F.col("rate").alias("staged")
    )
    fact_rates = fact.select(*FACT_KEY, F.col("rate").alias("loaded"))
    difference = F.abs(F.col("staged") - F.col("loaded"))
    return (
        staging_rates.join(fact_rates, list(FACT_KEY), "full")
        .groupBy(*PAIR)
        .agg(
            F.count_if(difference == 0).alias("n_equal"),
            F.count_if(difference > 0).alias("n_different"),
            F.count_if(F.isnull("loaded")).alias("n_staging_only"),
            F.count_if(F.isnull("staged")).alias("n_fact_only"),
            F.max(difference).alias("max_difference"),
            F.min(F.when(~difference.eqNullSafe(0), F.col("date_key"))).alias(
                "first_drift_key"
            ),
        )
    )


def star_wide_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates that would differ between a star schema and a wide table built from the same raw log."""
    return find_exact_float_mismatches(read_input(spark, data_dir, RAW))


def staging_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the drift between staging and the fact table."""
    return summarise_fact_drift(
        read_input(spark, data_dir, STAGING), read_input(spark, data_dir, FACT)
    )
