"""Anomaly scoring of incoming rates against a baseline for their pair and provider.

Each provider contributes one value per pair and day, however often it publishes. A rate is compared with the median
across providers if enough others published, and otherwise with its pair's rolling median over the last few days. Log
deviations from this expected rate give a bias and spread for each pair and provider, and the score is derived from
the resulting robust z-score. All estimates are medians and quantiles, so outliers do not distort them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import written
from ratehouse.operators import checks
from ratehouse.operators.lookup import join_summaries
from ratehouse.operators.rolling import daily_series_window, filter_positive_rates
from ratehouse.plans.quality import incoming_checks
from ratehouse.schemas import PAIR, PROVIDER_RATES, RATE_KEY, STAGING
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input

MIN_OTHER_PROVIDERS = 2
HISTORY_DAYS = 5
MIN_PROFILE_RECORDS = 20
REVIEW_Z_SCORE = 8.0
"""The robust z-score that maps to an anomaly score of 0.5. Rates at or above it are flagged for review."""

_DEFAULT_SPREAD = 0.02
_MIN_SPREAD = 0.001
# Larger log deviations are treated as errors however often they occur, and are excluded from the profiles.
_MAX_PROFILE_DEVIATION = 0.5
_RATE_STEP = 0.000001
# The width of a normal distribution from its 5th to its 95th percentile, in standard deviations.
_NORMAL_WIDTH = 3.29
_SKETCH_ACCURACY = 1_000


def compute_expected_rates(published: DataFrame, staged: DataFrame) -> DataFrame:
    """Return ``expected_rate``, its ``basis`` (peers or history) and ``n_rows`` for each published date and pair."""
    positive_rate = F.when(F.col("rate") > 0, F.col("rate"))
    provider_medians = (
        published.dropna(subset=list(RATE_KEY))
        .groupBy(*RATE_KEY, "provider")
        .agg(
            F.percentile_approx(positive_rate, 0.5, _SKETCH_ACCURACY).alias("vote"),
            F.count("*").alias("n_rows"),
        )
    )
    daily_medians = provider_medians.groupBy(*RATE_KEY).agg(
        F.percentile_approx("vote", 0.5, _SKETCH_ACCURACY).alias("median"),
        (F.count("vote") > MIN_OTHER_PROVIDERS).alias("has_peers"),
        F.sum("n_rows").alias("n_rows"),
    )
    consensus = F.when(F.col("has_peers"), F.col("median"))

    def rolling_median(rate: Column) -> Column:
        prior_rates = F.sort_array(
            F.collect_list(rate).over(
                daily_series_window().rowsBetween(-HISTORY_DAYS, -1)
            )
        )
        return F.get(prior_rates, F.shiftright(F.array_size(prior_rates) - 1, 1))

    # Fall back to earlier medians of just one or two providers only if there is no recent staged or consensus rate.
    expected_rate = F.coalesce(
        consensus,
        rolling_median(F.coalesce("rate", consensus)),
        rolling_median(F.col("median")),
    )
    daily_rates = daily_medians.join(
        filter_positive_rates(staged), list(RATE_KEY), "full"
    )
    basis = F.when(F.col("has_peers"), "peers").otherwise("history")
    return daily_rates.select(
        *RATE_KEY, expected_rate.alias("expected_rate"), basis.alias("basis"), "n_rows"
    ).dropna()


def _build_deviation_profiles(
    deviations: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Estimate the ``bias`` and ``spread`` of each group with enough inliers, as the struct column ``output_col``."""
    inlier = F.when(F.abs("deviation") <= _MAX_PROFILE_DEVIATION, F.col("deviation"))
    p05, median, p95 = (
        F.percentile_approx(inlier, [0.05, 0.5, 0.95], _SKETCH_ACCURACY)[i]
        for i in range(3)
    )
    profile = F.struct(
        median.alias("bias"), ((p95 - p05) / _NORMAL_WIDTH).alias("spread")
    )
    has_min_records = F.count(inlier) >= MIN_PROFILE_RECORDS
    return deviations.groupBy(*keys).agg(
        F.when(has_min_records, profile).alias(output_col), F.count("*").alias("n_rows")
    )


def _robust_z_score() -> Column:
    """Compute the absolute z-score from the provider's profile, falling back to the pair's, then a wide default."""
    profile = F.coalesce("own_profile", "pair_profile")
    min_spread = _MIN_SPREAD + _RATE_STEP / F.col("expected_rate")
    spread = F.greatest(
        F.coalesce(profile["spread"], F.lit(_DEFAULT_SPREAD)), min_spread
    )
    return F.abs(F.col("deviation") - F.coalesce(profile["bias"], F.lit(0.0))) / spread


def score_publications(
    published: DataFrame, staged: DataFrame, settings: Settings
) -> DataFrame:
    """Return each distinct record with ``expected_rate``, ``anomaly_score``, ``reason`` and ``needs_review``.

    Scores range from 0 to 1. A record that fails a data quality check scores 1. A record without a baseline scores
    0.5 and is flagged for review with the reason ``no_baseline``.
    """
    records = published.distinct()
    with_expected = join_summaries(
        records, compute_expected_rates(records, staged), RATE_KEY
    )
    ratio = F.col("rate").cast("double") / F.col("expected_rate").cast("double")
    deviations = written(
        with_expected.withColumn("deviation", F.log(ratio)), "deviations"
    )

    with_profiles = deviations
    for profile_col, keys in (
        ("pair_profile", [*PAIR, "basis"]),
        ("own_profile", [*PAIR, "basis", "provider"]),
    ):
        with_profiles = join_summaries(
            with_profiles,
            _build_deviation_profiles(deviations, keys, profile_col),
            keys,
        )

    with_z_scores = with_profiles.withColumn("distance", _robust_z_score())
    validated = checks.with_failed_checks(with_z_scores, incoming_checks(settings))
    z_score = F.col("distance")
    failed_check = F.get("failed_checks", 0)
    score = F.coalesce(
        F.when(failed_check.isNotNull(), 1.0),
        z_score / (z_score + REVIEW_Z_SCORE),
        F.lit(0.5),
    )
    outlier_reason = F.when(
        z_score >= REVIEW_Z_SCORE, F.concat(F.lit("far_from_"), "basis")
    )
    reason = F.coalesce(
        failed_check, outlier_reason, F.when(z_score.isNull(), "no_baseline")
    )
    return validated.select(
        *published.columns,
        "expected_rate",
        score.alias("anomaly_score"),
        reason.alias("reason"),
        reason.isNotNull().alias("needs_review"),
    )


def quote_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every published rate for review before it reaches staging."""
    published = read_input(spark, data_dir, PROVIDER_RATES)
    return score_publications(published, read_input(spark, data_dir, STAGING), settings)
