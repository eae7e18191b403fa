"""Streaming versions of the warehouse loads: landing, mirroring, staging and the wide table."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators.merge import insert_missing, find_new_rows
from ratehouse.plans.landing import land_files, with_element_counts
from ratehouse.plans.staging import merge_batches
from ratehouse.plans.wide import refresh_wide
from ratehouse.schemas import (
    INBOX,
    INCREMENTAL_STAGING,
    LIVE_WIDE,
    MIRROR,
    PROVIDER_RATES,
    RAW,
    RAW_COLUMNS,
    WIDE_COLUMNS,
)
from ratehouse.streaming.runner import StreamJob
from ratehouse.warehouse import Warehouse


def mirror_batches(warehouse: Warehouse, batches: DataFrame) -> int:
    """Insert raw batches whose ids are missing from the mirror, even below its maximum id, and return the count."""
    return insert_missing(warehouse[MIRROR], batches)


LANDING = StreamJob("landing", land_files)
"""Ingests inbox rows into the raw log, loading each file exactly once."""

MIRRORING = StreamJob("mirroring", mirror_batches)
"""Replicates raw rows to the mirror, including those that arrive out of id order."""

STAGING_LATEST = StreamJob("staging", merge_batches)
"""Merges raw rows into staging, keeping the latest exact rate per date and currency pair."""

WIDE_METRICS = StreamJob(
    "wide_metrics",
    lambda warehouse, batch_df: refresh_wide(warehouse[LIVE_WIDE], batch_df),
)
"""Loads published rates into the wide table, recomputing the rows that follow a late or revised rate."""


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox into an empty raw log, and return the log."""
    warehouse = Warehouse.scratch(spark, data_dir)
    LANDING.replay(warehouse, data_dir, INBOX)
    return with_element_counts(warehouse[RAW].read().select("file_name", *RAW_COLUMNS))


def stream_mirror_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into the mirror, and return the inserted rows."""
    warehouse = Warehouse.scratch(spark, data_dir, MIRROR)
    mirror = warehouse[MIRROR]
    existing_df = mirror.read()
    MIRRORING.replay(warehouse, data_dir, RAW)
    return find_new_rows(mirror, existing_df)


def stream_staging_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into an empty staging table, and return the table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    STAGING_LATEST.replay(warehouse, data_dir, RAW)
    return warehouse[INCREMENTAL_STAGING].read().drop("response_id")


def stream_wide_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the published rates into an empty wide table, and return the table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    WIDE_METRICS.replay(warehouse, data_dir, PROVIDER_RATES)
    return warehouse[LIVE_WIDE].read().select(*WIDE_COLUMNS)
