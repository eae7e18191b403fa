"""Risk metrics computed from positive staged rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehouse.frames import lookup_side
from ratehouse.functions.decimals import percent, to_micros
from ratehouse.operators.rolling import (
    daily_series_window,
    filter_positive_rates,
    cumulative_window,
    with_change,
    with_decayed_sums,
)
from ratehouse.schemas import PAIR, RATE_KEY, STAGING
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def max_drawdowns(staged_df: DataFrame) -> DataFrame:
    """Return each pair's maximum drawdown and its recovery date. Ties resolve to the earliest drawdown."""
    source_date = F.col("source_date")
    rate = F.col("rate")
    date_tiebreaker = -F.unix_date(source_date)
    running_peak = F.max(F.struct(rate, date_tiebreaker, source_date)).over(
        cumulative_window(daily_series_window())
    )
    peaks_df = filter_positive_rates(staged_df).withColumn("peak", running_peak)

    peak_micros = to_micros(F.col("peak.rate"))
    drawdown = F.struct(
        percent(peak_micros - to_micros(rate), peak_micros)
        .cast("decimal(7,4)")
        .alias("drawdown_pct"),
        date_tiebreaker,
        F.col("peak.source_date").alias("peak_date"),
        F.col("peak.rate").alias("peak_rate"),
        source_date.alias("trough_date"),
        rate.alias("trough_rate"),
    )
    drawdowns_df = peaks_df.withColumn(
        "deepest", F.max(drawdown).over(Window.partitionBy(*PAIR))
    )
    is_recovered = (source_date > F.col("deepest.trough_date")) & (
        rate >= F.col("deepest.peak_rate")
    )
    output_cols = (
        "peak_date",
        "peak_rate",
        "trough_date",
        "trough_rate",
        "drawdown_pct",
    )
    return drawdowns_df.groupBy(
        *PAIR, *[F.col("deepest")[name].alias(name) for name in output_cols]
    ).agg(F.min(F.when(is_recovered, source_date)).alias("recovery_date"))


def ewma_metrics(staged_df: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute each pair's exponentially weighted moving average (EWMA) rate and EWMA volatility in percent."""
    row_number = F.row_number().over(daily_series_window())
    rate = F.col("rate").cast("double")
    squared_change = F.pow(F.col("change") * 100, 2)
    # Seed each recurrence with its first observation at full weight.
    terms_df = with_change(filter_positive_rates(staged_df)).withColumns(
        {
            "ewma_rate": F.when(row_number == 1, rate).otherwise((1 - decay) * rate),
            "variance": F.when(row_number == 2, squared_change).otherwise(
                (1 - decay) * squared_change
            ),
        }
    )
    ewma_df = with_decayed_sums(terms_df, ["ewma_rate", "variance"], decay)
    return ewma_df.select(
        *RATE_KEY, "rate", "ewma_rate", F.sqrt("variance").alias("ewma_volatility_pct")
    )


def benchmark_correlations(
    staged_df: DataFrame, settings: Settings, min_days: int = 20
) -> DataFrame:
    """Compute the correlation and beta of each pair's daily changes against each configured benchmark pair."""
    changes_df = with_change(filter_positive_rates(staged_df)).filter(
        F.isnotnull("change")
    )
    has_configured_base = F.col("base_currency") == settings.base
    benchmarks_df = changes_df.filter(
        has_configured_base & F.col("target_currency").isin(*settings.quotes)
    ).select(
        "source_date",
        F.col("target_currency").alias("benchmark_currency"),
        F.col("change").alias("benchmark"),
    )
    is_same_pair = has_configured_base & (
        F.col("target_currency") == F.col("benchmark_currency")
    )

    pair_varies, benchmark_varies = (
        F.min(name) < F.max(name) for name in ("change", "benchmark")
    )
    covariance = F.covar_pop("change", "benchmark")
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop("change") * F.var_pop("benchmark"))
    )
    beta = F.when(
        pair_varies, F.try_divide(covariance, F.var_pop("benchmark"))
    ).otherwise(0.0)
    return (
        changes_df.join(lookup_side(benchmarks_df), "source_date")
        .filter(~is_same_pair)
        .groupBy(*PAIR, "benchmark_currency")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.when(pair_varies & benchmark_varies, correlation).alias("correlation"),
            F.when(benchmark_varies, beta).alias("beta"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def change_quantiles(staged_df: DataFrame) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th percentiles of daily percent changes per target currency."""
    changes_df = with_change(filter_positive_rates(staged_df)).filter(
        F.isnotnull("change")
    )
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = F.percentile_approx(
        F.col("change") * 100, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return changes_df.groupBy("target_currency").agg(
        F.count("*").alias("n_changes"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def pair_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum drawdown of each staged pair."""
    return max_drawdowns(read_input(spark, data_dir, STAGING))


def ewma_rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each positive staged rate with its EWMA and volatility over the pair's full history to date."""
    return ewma_metrics(read_input(spark, data_dir, STAGING))


def pair_change_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each staged pair's correlation and beta against the configured pairs."""
    return benchmark_correlations(read_input(spark, data_dir, STAGING), settings)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the staged rates' daily changes, to set outlier thresholds."""
    return change_quantiles(read_input(spark, data_dir, STAGING))
