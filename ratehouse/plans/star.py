"""Star schema: the fact table load, validation of its three foreign keys, and the metrics view."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import cached, broadcast_dimension_if_small, is_small_dimension
from ratehouse.functions.dates import date_key
from ratehouse.functions.decimals import MICROS, RATE_TYPE
from ratehouse.operators import checks
from ratehouse.operators.merge import UpsertReport, upsert
from ratehouse.operators.rolling import LONG_FRAME, SHORT_FRAME
from ratehouse.plans.dimensions import get_date_dimension, date_dimension_sql
from ratehouse.plans.staging import load_staging
from ratehouse.schemas import (
    DIM_CURRENCY,
    FACT,
    FACT_KEY,
    ORPHANED_RATES,
    PAIR,
    RATE_KEY,
    RAW,
    STAGING,
)
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.views import current_rows_sql, create_view
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

METRICS_VIEW = "rate_metrics"

_SERIES_WINDOW = "partition by base_currency, target_currency order by source_date"
# SQL equivalent of ``rolling.with_metrics`` for decimal rates, used by the view. Windows sum integer millionths.
_METRICS_STEPS = f"""
    |> select source_date, base_currency, target_currency, rate, bigint(rate * {MICROS}) as micros
    |> select source_date, base_currency, target_currency, rate,
        lag(rate) over series as prev_rate,
        row_number() over series as row_no,
        sum(micros) over short_frame as short_sum,
        sum(micros) over long_frame as long_sum,
        stddev_samp(micros) over long_frame as deviation
    window series as ({_SERIES_WINDOW}),
        short_frame as ({_SERIES_WINDOW} rows {SHORT_FRAME - 1} preceding),
        long_frame as ({_SERIES_WINDOW} rows {LONG_FRAME - 1} preceding)
    |> select source_date, base_currency, target_currency, rate, prev_rate,
        cast(try_divide(rate - prev_rate, prev_rate) * 100 as decimal(20,4)) as daily_change_pct,
        cast(short_sum * 0.000001 / least(row_no, {SHORT_FRAME}) as {RATE_TYPE}) as ma_7d,
        cast(long_sum * 0.000001 / least(row_no, {LONG_FRAME}) as {RATE_TYPE}) as ma_30d,
        rint(deviation) / {MICROS} as volatility_30d"""


def foreign_key_checks(warehouse: Warehouse) -> list[checks.RowCheck]:
    """Build the fact table's foreign key checks for the date, base currency and target currency."""
    dim_currency_df = warehouse[DIM_CURRENCY].read()
    return [
        checks.references(
            "date_key", get_date_dimension(warehouse), "date_key", name="date_key"
        ),
        *[
            checks.references(column, dim_currency_df, "currency_code", name=column)
            for column in PAIR
        ],
    ]


def with_date_key(rates: DataFrame) -> DataFrame:
    """Select the date, currency pair and rate, and add ``date_key``."""
    return rates.select(*RATE_KEY, "rate", date_key("source_date").alias("date_key"))


@contextmanager
def checked_against_dimensions(
    warehouse: Warehouse, rates: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid and orphaned rates from a single foreign key check, cached for the ``with`` block."""
    with cached(
        checks.with_failed_checks(with_date_key(rates), foreign_key_checks(warehouse))
    ) as checked_df:
        yield checks.split_valid_invalid(checked_df)


def load_fact(
    warehouse: Warehouse, run_time: datetime | None = None, strict: bool = False
) -> UpsertReport:
    """Upsert staging into the fact table.

    Rows that violate a foreign key are quarantined. If ``strict``, any such row aborts the load instead.
    """
    with checked_against_dimensions(warehouse, warehouse[STAGING].read()) as (
        valid_df,
        orphaned_df,
    ):
        if strict:
            checks.abort_on_violations(
                orphaned_df, F.col("failed_checks")[0], FACT.name
            )
        n_orphans = warehouse[ORPHANED_RATES].replace(orphaned_df)
        log.info(
            "%s: quarantined %d row(s) without dimension entries", FACT.name, n_orphans
        )
        return upsert(warehouse[FACT], valid_df, run_time)


def read_facts_with_dates(warehouse: Warehouse) -> DataFrame:
    """Join the fact table to the date dimension, renaming ``full_date`` to ``source_date``."""
    dates_df = broadcast_dimension_if_small(
        get_date_dimension(warehouse)
    ).withColumnRenamed("full_date", "source_date")
    return warehouse[FACT].read().join(dates_df, "date_key")


def define_metrics_view(warehouse: Warehouse) -> str:
    """Create the view of decimal rolling metrics over the star schema."""
    hint = (
        "/*+ broadcast(days) */"
        if is_small_dimension(get_date_dimension(warehouse))
        else ""
    )
    join_sql = f"""
        select {hint} full_date as source_date, base_currency, target_currency, rate
        from ({current_rows_sql(warehouse, FACT, [*FACT_KEY, "rate"])})
        join ({date_dimension_sql(warehouse)}) as days using (date_key)"""
    return create_view(warehouse.spark, METRICS_VIEW, join_sql + _METRICS_STEPS)


def fact_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert staging into the fact table, and return the table with each row's upsert outcome."""
    warehouse = Warehouse.scratch(
        spark, data_dir, STAGING, FACT, DIM_CURRENCY, settings=settings
    )
    return load_fact(warehouse).outcomes().drop("refreshed_at")


def check_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per foreign key violation in staging, with the value missing from the dimension."""
    warehouse = Warehouse.scratch(
        spark, data_dir, STAGING, DIM_CURRENCY, settings=settings
    )
    fk_checks = foreign_key_checks(warehouse)
    staging_df = with_date_key(warehouse[STAGING].read())
    check_name = F.col("check_name")
    missing_value = (
        F.when(
            check_name == "date_key", F.lpad(F.col("date_key").cast("string"), 8, "0")
        )
        .when(check_name == "base_currency", F.col("base_currency"))
        .otherwise(F.col("target_currency"))
    )
    violations_df = checks.failures(staging_df, fk_checks)
    return violations_df.select(
        *RATE_KEY,
        "rate",
        check_name.alias("reference_name"),
        missing_value.alias("missing_value"),
    )


def star_metrics_view(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the previous rate, daily change, moving averages and volatility from the star schema's metrics view."""
    return spark.table(define_metrics_view(Warehouse(spark, data_dir, settings)))


def star_replay_from_raw(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild staging and the fact table from the raw log alone, and return the resulting metrics."""
    warehouse = Warehouse.scratch(spark, data_dir, RAW, DIM_CURRENCY, settings=settings)
    load_staging(warehouse)
    load_fact(warehouse)
    return spark.table(define_metrics_view(warehouse))
