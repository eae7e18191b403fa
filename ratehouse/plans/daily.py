"""The daily run: land, stage, load the fact table and sync the mirror.

Each step commits independently and is safe to retry, so a rerun recovers from any failure.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratehouse.frames import cached
from ratehouse.plans.bootstrap import bootstrap
from ratehouse.plans.landing import land_files, land_records
from ratehouse.plans.mirror import sync_mirror
from ratehouse.plans.request import (
    date_watermark,
    get_guarded_watermark,
    request_rates,
    summarise_response,
)
from ratehouse.plans.staging import load_staging
from ratehouse.plans.star import load_fact
from ratehouse.schemas import (
    DIM_CURRENCY,
    FACT,
    INBOX,
    MIRROR,
    PROVIDER_RATES,
    RAW,
    STAGING,
)
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

Feed = Callable[[Warehouse, date, datetime], range]
"""Lands new data, given the date watermark and the run time, and returns the new batch ids."""


@dataclass(frozen=True)
class DailyReport:
    """A run's starting watermark and the number of rows affected by each step."""

    date_watermark: date
    landed: int
    staged: int
    loaded: int
    synced: int


def file_feed(inbox: DataFrame) -> Feed:
    """Return a feed that lands response files already delivered by a fetcher."""
    return lambda warehouse, watermark, run_time: land_files(warehouse, inbox)


def provider_feed(provider_rates: DataFrame) -> Feed:
    """Return a feed that requests each run's date range from ``provider_rates``. Empty responses are not landed."""

    def land_response(warehouse: Warehouse, watermark: date, run_time: datetime) -> int:
        with cached(
            request_rates(provider_rates, watermark, warehouse.settings)
        ) as response:
            return (
                land_records(warehouse, response, run_time)
                if summarise_response(response).n_dates
                else range(0)
            )

    return land_response


def get_start_date(warehouse: Warehouse) -> date:
    """Read and log the date watermark, from which a run requests its rates."""
    settings = warehouse.settings
    if settings.guard_watermark:
        watermark = get_guarded_watermark(
            warehouse[STAGING].read(), warehouse[RAW].read(), settings
        )
    else:
        watermark = date_watermark(warehouse[STAGING].read_last_part(), settings)
    log.info("the date watermark is %s", watermark)
    if watermark > settings.run_date:
        log.warning(
            "staging holds a rate dated after the run date; only a guarded watermark will request anything"
        )
    return watermark


def run_daily(
    warehouse: Warehouse,
    feed: Feed,
    run_time: datetime | None = None,
    strict: bool = False,
) -> DailyReport:
    """Run all four steps, even if nothing was landed. A failed step raises and ends the run."""
    run_time = run_time or datetime.now(UTC)
    watermark = get_start_date(warehouse)
    return DailyReport(
        date_watermark=watermark,
        landed=len(feed(warehouse, watermark, run_time)),
        staged=load_staging(warehouse, run_time, strict).affected,
        loaded=load_fact(warehouse, run_time, strict).affected,
        synced=sync_mirror(warehouse),
    )


def daily_ingest_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the daily ingest from the inbox on an existing warehouse, and return the fact table."""
    warehouse = Warehouse.scratch(
        spark, data_dir, RAW, STAGING, FACT, DIM_CURRENCY, MIRROR, settings=settings
    )
    run_daily(warehouse, file_feed(read_input(spark, data_dir, INBOX)))
    return warehouse[FACT].read().drop("refreshed_at")


def first_run_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Set up an empty warehouse, load everything since the backfill date, and return the fact table."""
    warehouse = Warehouse.scratch(spark, data_dir, settings=settings)
    bootstrap(warehouse)
    run_daily(warehouse, provider_feed(read_input(spark, data_dir, PROVIDER_RATES)))
    return warehouse[FACT].read().drop("refreshed_at")
