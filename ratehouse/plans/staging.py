"""Staging layer: the latest flattened, typed rate per date and currency pair, as a table or a view."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import repartition_hint
from ratehouse.functions.json_text import allow_duplicate_keys
from ratehouse.operators import payloads
from ratehouse.operators.checks import abort_on_violations
from ratehouse.operators.latest import get_high_watermark
from ratehouse.operators.merge import UpsertReport, insert_missing, upsert
from ratehouse.plans.mirror import filter_above_watermark
from ratehouse.schemas import (
    INCREMENTAL_STAGING,
    RAW,
    RAW_COLUMNS,
    REJECTED_ELEMENTS,
    STAGING,
    TableSpec,
)
from ratehouse.sources.inputs import read_input, read_input_if_exists
from ratehouse.sources.views import current_rows_sql, create_view
from ratehouse.warehouse import Warehouse

STAGING_VIEW = "stg_float_rate"
LAST_ID_PROPERTY = "last_id"


def load_staging(
    warehouse: Warehouse, run_time: datetime | None = None, strict: bool = False
) -> UpsertReport:
    """Upsert the latest decimal rates from the full raw log into staging.

    Invalid payloads and elements are quarantined. If ``strict``, a non-array payload or an invalid element that
    contains a rate aborts the load instead.
    """
    with payloads.sifted(
        payloads.parse_exact_elements(warehouse[RAW].read(), with_content=True)
    ) as (latest_df, rejected_df):
        if strict:
            violations_df = rejected_df.filter(
                ~F.col("reason").isin(*payloads.REASONS_WITHOUT_RATE)
            )
            abort_on_violations(
                violations_df.drop("content"), F.col("reason"), STAGING.name
            )
        warehouse[REJECTED_ELEMENTS].replace(rejected_df)
        return upsert(warehouse[STAGING], latest_df, run_time)


def merge_batches(
    warehouse: Warehouse, batches: DataFrame, last_id: int | None = None
) -> int:
    """Merge raw batches into incremental staging and return the number of rows affected.

    Staged rows record their fetch time and response id, so batches can be replayed or arrive out of order.
    If given, ``last_id`` is saved in the same commit as the rows.
    """
    with payloads.sifted(payloads.parse_exact_elements(batches, with_content=True)) as (
        latest_df,
        rejected_df,
    ):
        insert_missing(warehouse[REJECTED_ELEMENTS], rejected_df)
        rates_df = latest_df.withColumnRenamed("id", "response_id")
        properties = None if last_id is None else {LAST_ID_PROPERTY: last_id}
        return upsert(
            warehouse[INCREMENTAL_STAGING], rates_df, properties=properties
        ).affected


def stage_new_batches(warehouse: Warehouse, raw_df: DataFrame) -> int:
    """Merge only the batches above the last processed id and return the number of rows affected."""
    last_processed_id = (
        warehouse[INCREMENTAL_STAGING].snapshot().properties.get(LAST_ID_PROPERTY)
    )
    batches_df = (
        raw_df
        if last_processed_id is None
        else filter_above_watermark(raw_df, last_processed_id)
    )
    last_id = get_high_watermark(batches_df, "id", None)
    return 0 if last_id is None else merge_batches(warehouse, batches_df, last_id)


def define_staging_view(warehouse: Warehouse, log_table: TableSpec = RAW) -> str:
    """Create a view of the latest floating-point rate per date and currency pair, over the raw log or its mirror."""
    allow_duplicate_keys(warehouse.spark)
    hint = repartition_hint(
        read_input_if_exists(warehouse.spark, warehouse.root, log_table)
    )
    batches_sql = (
        f"select {hint} * from ({current_rows_sql(warehouse, log_table, RAW_COLUMNS)})"
    )
    return create_view(
        warehouse.spark,
        STAGING_VIEW,
        f"{batches_sql} {payloads.latest_float_rates_steps()}",
    )


def payload_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid element of the raw log as a typed record with a decimal rate, before deduplication."""
    return payloads.get_valid_records(
        payloads.parse_exact_elements(read_input(spark, data_dir, RAW))
    ).drop("source")


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the payloads and elements rejected by decimal staging, and return the quarantine table."""
    quarantine_table = Warehouse.scratch(spark, data_dir)[REJECTED_ELEMENTS]
    elements_df = payloads.parse_exact_elements(
        read_input(spark, data_dir, RAW), with_content=True
    )
    quarantine_table.replace(payloads.get_rejects(elements_df))
    return quarantine_table.read()


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw log into staging, and return the table with each row's upsert outcome."""
    return (
        load_staging(Warehouse.scratch(spark, data_dir, RAW, STAGING))
        .outcomes()
        .drop("loaded_at")
    )


def staging_view_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest floating-point rate per date and currency pair, from a view over the current raw log."""
    return spark.table(define_staging_view(Warehouse(spark, data_dir)))


def staging_incremental_merge(
    spark: SparkSession, data_dir: str, n_runs: int = 3
) -> DataFrame:
    """Load an empty staging table from the raw log in ``n_runs`` incremental runs by ascending id, and return it."""
    warehouse = Warehouse.scratch(spark, data_dir)
    raw_df = read_input(spark, data_dir, RAW)
    upper_bounds = raw_df.agg(
        F.percentile_approx("id", [run / n_runs for run in range(1, n_runs)])
    ).first()[0]
    for last_id in upper_bounds or []:
        stage_new_batches(warehouse, raw_df.filter(F.col("id") <= last_id))
    stage_new_batches(warehouse, raw_df)
    return warehouse[INCREMENTAL_STAGING].read()
