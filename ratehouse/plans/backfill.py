"""Backfill missed and revised rates dated before the watermark, which daily runs never request again."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import cached, written
from ratehouse.functions.casts import CODE_WIDTH
from ratehouse.functions.dates import date_key
from ratehouse.operators import payloads
from ratehouse.operators.latest import latest_per_key
from ratehouse.operators.merge import merge_rows, upsert
from ratehouse.plans.landing import land_records, read_batches
from ratehouse.plans.request import date_watermark
from ratehouse.plans.star import checked_against_dimensions
from ratehouse.schemas import (
    DIM_CURRENCY,
    FACT,
    FACT_KEY,
    ORPHANED_RATES,
    PAIR,
    PROVIDER_RATES,
    PUBLICATION_ORDER,
    RATE_KEY,
    STAGING,
)
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def find_backfill_rates(warehouse: Warehouse, provider_rates: DataFrame) -> DataFrame:
    """Return the provider's latest rates for dates before the watermark that are missing or different in staging.

    ``old_rate`` holds the staged rate, if any.
    """
    staging = warehouse[STAGING]
    settings = warehouse.settings
    is_eligible = (F.col("provider") == settings.provider) & (
        F.col("source_date") < date_watermark(staging.read_last_part(), settings)
    )
    for currency_col in PAIR:
        is_eligible &= F.length(currency_col) == CODE_WIDTH
    latest_rates = latest_per_key(
        provider_rates.dropna().filter(is_eligible),
        RATE_KEY,
        PUBLICATION_ORDER,
        ["rate"],
    )
    staged = staging.read().select(*RATE_KEY, F.col("rate").alias("old_rate"))
    return latest_rates.join(staged, list(RATE_KEY), "left").filter(
        ~F.col("rate").eqNullSafe(F.col("old_rate"))
    )


def backfill(
    warehouse: Warehouse, provider_rates: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Land the missed and revised rates, upsert only those into staging and the fact table, and return them.

    If this fails after staging, the next daily run brings the fact table up to date.
    """
    run_time = run_time or datetime.now(UTC)
    backfill_rates = written(
        find_backfill_rates(warehouse, provider_rates), "missed-rates"
    )
    if backfill_rates.isEmpty():
        log.info("staging misses no rate behind its watermark")
        return backfill_rates

    quarantine = warehouse[ORPHANED_RATES]
    landed = read_batches(warehouse, land_records(warehouse, backfill_rates, run_time))
    with cached(
        payloads.get_latest_rates(payloads.parse_exact_elements(landed))
    ) as rates:
        upsert(warehouse[STAGING], rates, run_time)
        with checked_against_dimensions(warehouse, rates) as (valid_rates, orphans):
            quarantine.replace(
                merge_rows(quarantine.read(), orphans, RATE_KEY, ["rate"])
            )
            upsert(warehouse[FACT], valid_rates, run_time)
    return backfill_rates


def missed_rates_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill a warehouse and return each missed or revised rate with its resulting staging and fact values."""
    warehouse = Warehouse.scratch(
        spark, data_dir, STAGING, FACT, DIM_CURRENCY, settings=settings
    )
    backfilled = backfill(
        warehouse, read_input(spark, data_dir, PROVIDER_RATES)
    ).select(*RATE_KEY, "old_rate")
    staged = backfilled.join(warehouse[STAGING].read(), list(RATE_KEY)).withColumn(
        "date_key", date_key("source_date")
    )
    facts = warehouse[FACT].read().withColumnRenamed("rate", "fact_rate")
    change_type = (
        F.when(F.isnull("old_rate"), "missed").otherwise("revised").alias("finding")
    )
    return staged.join(facts, list(FACT_KEY), "left").select(
        *RATE_KEY, change_type, "old_rate", "rate", "fact_rate"
    )
