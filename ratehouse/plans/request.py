"""Watermarks and the request window for the next incremental fetch."""

import logging
from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.functions.dates import utc_date
from ratehouse.operators import payloads
from ratehouse.operators.latest import get_high_watermark
from ratehouse.plans.mirror import get_id_watermark, filter_above_watermark
from ratehouse.schemas import MIRROR, PAIR, PROVIDER_RATES, RATE_KEY, RAW, STAGING
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input, read_input_if_exists

log = logging.getLogger(__name__)


class ResponseSummary(NamedTuple):
    """The distinct date count and date range of a response."""

    n_dates: int
    first_date: date | None
    last_date: date | None


def date_watermark(staging_df: DataFrame, settings: Settings) -> date:
    """Return the latest staged date, or the backfill date if staging is empty."""
    return get_high_watermark(staging_df, "source_date", settings.backfill_date)


def _get_observed_dates(
    staging_df: DataFrame, raw_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``source_date`` of every staged row and valid raw record, with an ``is_future`` flag.

    A date is flagged if it is after the run date, or after the date on which its batch was fetched.
    """
    source_date = F.col("source_date")
    fetched_df = payloads.get_valid_records(payloads.parse_exact_elements(raw_df))
    staged_df = staging_df.select(
        source_date, (source_date > settings.run_date).alias("is_future")
    )
    return staged_df.union(
        fetched_df.select(
            source_date,
            source_date > F.least(utc_date("fetched_at"), F.lit(settings.run_date)),
        )
    )


def get_guarded_watermark(
    staging_df: DataFrame, raw_df: DataFrame, settings: Settings
) -> date:
    """Return the latest non-future date in staging or the raw log, or the backfill date if there is none.

    Only batches fetched on or after staging's latest non-future date can contain a later one, so older batches
    are not parsed.
    """
    watermark = get_high_watermark(
        staging_df.filter(F.col("source_date") <= settings.run_date),
        "source_date",
        None,
    )
    recent_df = (
        raw_df.filter(F.col("fetched_at") >= datetime.combine(watermark, time(), UTC))
        if watermark
        else raw_df
    )
    return date_watermark(
        _get_observed_dates(staging_df, recent_df, settings).filter("not is_future"),
        settings,
    )


def request_rates(
    published_df: DataFrame, start_date: date, settings: Settings
) -> DataFrame:
    """Return publications for the configured provider and currency pairs, from ``start_date`` to the run date.

    The range is inclusive, so the last staged date is fetched again to pick up its revisions.
    """
    predicate = (
        (F.col("provider") == settings.provider)
        & (F.col("base_currency") == settings.base)
        & F.col("target_currency").isin(*settings.quotes)
        & F.col("source_date").between(start_date, settings.run_date)
    )
    return (
        published_df.filter(predicate)
        .select("record_id", "published_at", *RATE_KEY, "rate")
        .distinct()
    )


def summarise_response(response_df: DataFrame) -> ResponseSummary:
    """Log and return the distinct date count and date range of a response."""
    source_date = F.col("source_date")
    summary = ResponseSummary(
        *response_df.agg(
            F.size(F.collect_set(source_date)), F.min(source_date), F.max(source_date)
        ).first()
    )
    if summary.n_dates:
        log.info("the answer covers %d day(s), %s to %s", *summary)
    else:
        log.info("nothing is new since the watermark")
    return summary


def compute_catchup_windows(
    published_df: DataFrame, staging_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compute a fetch window per currency pair, counting the published dates that the global watermark would skip."""
    pair_watermarks_df = staging_df.groupBy(*PAIR).agg(
        F.max("source_date").alias("staged_until")
    )
    global_watermark = pair_watermarks_df.agg(
        F.coalesce(F.max("staged_until"), F.lit(settings.backfill_date))
    ).scalar()

    source_date = F.col("source_date")
    eligible_df = published_df.dropna().filter(source_date <= settings.run_date)
    dates_df = (
        eligible_df.select(*RATE_KEY)
        .distinct()
        .join(pair_watermarks_df, list(PAIR), "left")
    )
    pending_df = dates_df.filter(
        F.coalesce(
            source_date > F.col("staged_until"), source_date >= settings.backfill_date
        )
    ).withColumns(
        {
            "from_date": F.coalesce("staged_until", F.lit(settings.backfill_date)),
            "is_new": F.isnull("staged_until"),
            "left_behind": source_date < global_watermark,
        }
    )
    return pending_df.groupBy(*PAIR, "from_date", "is_new").agg(
        F.max(source_date).alias("last_date"),
        F.count("*").cast("int").alias("n_days"),
        F.count_if("left_behind").cast("int").alias("n_days_left_behind"),
    )


def request_window_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the publications for the daily request, from the staging watermark to the run date."""
    start_date = date_watermark(read_input(spark, data_dir, STAGING), settings)
    response_df = request_rates(
        read_input(spark, data_dir, PROVIDER_RATES), start_date, settings
    )
    summarise_response(response_df)
    return response_df


def load_watermarks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the watermarks for the next fetch and mirror sync, and the mirror's lag in batches."""
    start_date = date_watermark(read_input(spark, data_dir, STAGING), settings)
    last_id = get_id_watermark(read_input_if_exists(spark, data_dir, MIRROR))
    return filter_above_watermark(read_input(spark, data_dir, RAW), last_id).agg(
        F.lit(start_date.isoformat()).alias("date_watermark"),
        F.lit(max((settings.run_date - start_date).days + 1, 0)).alias("window_days"),
        F.lit(last_id).cast("bigint").alias("id_watermark"),
        F.count("*").alias("pending_batches"),
    )


def guarded_date_watermark(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the plain and guarded watermarks, the future-dated row count, and the guarded window's length in days."""
    source_date = F.col("source_date")
    fallback = F.lit(settings.backfill_date)
    dates_df = _get_observed_dates(
        read_input(spark, data_dir, STAGING), read_input(spark, data_dir, RAW), settings
    )
    watermarks_df = dates_df.agg(
        F.coalesce(F.max(source_date), fallback).alias("plain_watermark"),
        F.coalesce(F.max(F.when(~F.col("is_future"), source_date)), fallback).alias(
            "guarded_watermark"
        ),
        F.count_if("is_future").alias("n_future"),
    )
    return watermarks_df.withColumn(
        "window_days", F.datediff(F.lit(settings.run_date), "guarded_watermark") + 1
    )


def pair_catchup_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the fetch window that each currency pair needs for staging to catch up with the providers."""
    published_df = read_input(spark, data_dir, PROVIDER_RATES)
    return compute_catchup_windows(
        published_df, read_input(spark, data_dir, STAGING), settings
    )
