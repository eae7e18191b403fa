"""Reports over the full history of rates published by providers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehouse.operators.latest import latest_per_key
from ratehouse.operators.rolling import LOOKBACK_ROWS, with_metrics
from ratehouse.operators.slicing import SLICE_ROWS, plan_slices
from ratehouse.schemas import PAIR, PROVIDER_RATES, PUBLICATION_ORDER, RATE_KEY
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input


def publication_metrics(
    publications: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute the five rolling metrics over each pair's publications. Long series are split across tasks."""
    valid_publications = publications.select(
        "record_id", *PAIR, "published_at", "rate"
    ).dropna()
    slices = plan_slices(
        valid_publications, PAIR, PUBLICATION_ORDER, LOOKBACK_ROWS, slice_rows
    )
    return slices.over(valid_publications.distinct(), with_metrics).withColumnsRenamed(
        {
            "daily_change_pct": "change_pct",
            "ma_7d": "ma_7",
            "ma_30d": "ma_30",
            "volatility_30d": "volatility_30",
        }
    )


def get_latest_provider_rates(publications: DataFrame) -> DataFrame:
    """Return each provider's latest positive rate per date and pair, ignoring rows with nulls."""
    valid_publications = publications.dropna().filter(F.col("rate") > 0)
    return latest_per_key(
        valid_publications, [*RATE_KEY, "provider"], PUBLICATION_ORDER, ["rate"]
    )


def compute_consensus(publications: DataFrame, chosen_provider: str) -> DataFrame:
    """Return the chosen provider's daily rate with the exact median, minimum and maximum across all providers."""
    rate = F.col("rate")
    # Each date and pair has one row per provider, regardless of how often the rate was published.
    rate_window = Window.partitionBy(*RATE_KEY).orderBy(rate)
    n_providers = F.count("*").over(
        rate_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median_row = F.abs(F.row_number().over(rate_window) * 2 - n_providers - 1) <= 1
    ranked = get_latest_provider_rates(publications).withColumn(
        "in_middle", is_median_row
    )
    return ranked.groupBy(*RATE_KEY).agg(
        F.count("*").cast("int").alias("n_providers"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        F.avg(F.when(F.col("in_middle"), rate))
        .cast("decimal(13,7)")
        .alias("median_rate"),
        F.max(F.when(F.col("provider") == chosen_provider, rate)).alias("chosen_rate"),
    )


def find_frequent_pairs(publications: DataFrame, min_share_pct: int = 1) -> DataFrame:
    """Find pairs that account for at least ``min_share_pct`` percent of the published rows.

    Callers should treat ``approx_rows`` as an estimate. It is currently exact: each task shuffles one counter per
    pair regardless of skew, which is cheaper than a frequent-items sketch followed by a second counting pass.
    """
    counts = publications.select(*PAIR).dropna().groupBy(*PAIR).count()
    total = counts.agg(F.sum("count")).scalar()
    shares = counts.select(
        *PAIR, F.col("count").alias("approx_rows"), total.alias("total_rows")
    )
    return shares.filter(
        F.col("approx_rows") * 100 >= F.col("total_rows") * min_share_pct
    )


def long_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling metrics over all publications, which may be heavily skewed towards one pair."""
    return publication_metrics(read_input(spark, data_dir, PROVIDER_RATES))


def provider_consensus(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the configured provider with the consensus of all providers, by date and pair."""
    return compute_consensus(
        read_input(spark, data_dir, PROVIDER_RATES), settings.provider
    )


def approx_busiest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently published currency pairs."""
    return find_frequent_pairs(read_input(spark, data_dir, PROVIDER_RATES))
