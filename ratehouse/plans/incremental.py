"""Incremental daily load for a raw log that is too large to reprocess every day.

Produces the same keys and rates as the full run, but parses only new batches and rewrites only the monthly
partitions where they supply the latest rate for a key. Rows not superseded by a new batch keep their timestamps.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import cached
from ratehouse.operators.merge import merge_rows, upsert
from ratehouse.plans.daily import DailyReport, Feed, file_feed, get_start_date
from ratehouse.plans.mirror import read_above_watermark, sync_mirror
from ratehouse.plans.staging import LAST_ID_PROPERTY, stage_new_batches
from ratehouse.plans.star import checked_against_dimensions
from ratehouse.schemas import (
    DIM_CURRENCY,
    FACT,
    INBOX,
    INCREMENTAL_STAGING,
    MIRROR,
    ORPHANED_RATES,
    RATE_KEY,
    RAW,
    STAGING,
)
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input
from ratehouse.warehouse import Warehouse


def load_new_batches(
    warehouse: Warehouse, run_time: datetime | None = None
) -> tuple[int, int]:
    """Upsert new raw batches into staging and the fact table; return the number of rows affected in each.

    The first call processes the whole log and all of staging. Quarantined rates are retried on every call, since
    their missing dimension rows may have arrived. The watermark is committed with the final write, to the
    quarantine table, so the next call recovers from any failure before that point.
    """
    raw = warehouse[RAW]
    latest = warehouse[INCREMENTAL_STAGING]
    quarantine = warehouse[ORPHANED_RATES]
    last_staged_id = latest.snapshot().properties.get(LAST_ID_PROPERTY)
    stage_new_batches(
        warehouse,
        (
            raw.read()
            if last_staged_id is None
            else read_above_watermark(raw, last_staged_id)
        ),
    )
    snapshot = latest.snapshot()
    progress = quarantine.snapshot().properties

    is_initial_load = progress.get(LAST_ID_PROPERTY) is None
    changes = (
        latest.read()
        if is_initial_load
        else latest.read().filter(F.col("response_id") > progress[LAST_ID_PROPERTY])
    )
    with cached(changes) as updates:
        staging_result = upsert(warehouse[STAGING], updates, run_time)
        quarantined = quarantine.read().drop("failed_checks")
        pending = (
            warehouse[STAGING].read()
            if is_initial_load
            else merge_rows(quarantined, updates, RATE_KEY, ["rate"])
        )
        with checked_against_dimensions(warehouse, pending) as (loadable, orphans):
            fact_result = upsert(warehouse[FACT], loadable, run_time)
            quarantine.replace(
                orphans, {LAST_ID_PROPERTY: snapshot.properties.get(LAST_ID_PROPERTY)}
            )
    return staging_result.affected, fact_result.affected


def run_incremental(
    warehouse: Warehouse, feed: Feed, run_time: datetime | None = None
) -> DailyReport:
    """Land and load new batches, then sync the mirror. Full and incremental runs can alternate on one warehouse."""
    run_time = run_time or datetime.now(UTC)
    watermark = get_start_date(warehouse)
    landed = feed(warehouse, watermark, run_time)
    n_staged, n_loaded = load_new_batches(warehouse, run_time)
    return DailyReport(
        watermark, landed, n_staged, n_loaded, synced=sync_mirror(warehouse)
    )


def daily_ingest_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the existing raw log, ingest the inbox incrementally, and return the fact table."""
    warehouse = Warehouse.scratch(
        spark, data_dir, RAW, STAGING, FACT, DIM_CURRENCY, MIRROR, settings=settings
    )
    load_new_batches(warehouse)
    run_incremental(warehouse, file_feed(read_input(spark, data_dir, INBOX)))
    return warehouse[FACT].read().drop("refreshed_at")
