"""Warehouse initialization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import union_all
from ratehouse.plans.dimensions import seed_currencies, seed_dates
from ratehouse.plans.star import METRICS_VIEW, define_metrics_view
from ratehouse.schemas import DIM_CURRENCY, DIM_DATE, FACT, RAW, STAGING
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.warehouse import Warehouse


def bootstrap(warehouse: Warehouse) -> None:
    """Create missing tables, seed both dimensions and define the metrics view. Existing rows are preserved."""
    for spec in (RAW, STAGING, FACT):
        warehouse[spec].create()
    seed_currencies(warehouse)
    seed_dates(warehouse)
    define_metrics_view(warehouse)


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bootstrap a warehouse from existing tables, twice to exercise idempotency, and return row counts per object."""
    input_specs = (RAW, STAGING, FACT, DIM_CURRENCY)
    warehouse = Warehouse.scratch(spark, data_dir, *input_specs, settings=settings)
    bootstrap(warehouse)
    bootstrap(warehouse)
    objects = {spec.name: warehouse[spec].read() for spec in (*input_specs, DIM_DATE)}
    objects[METRICS_VIEW] = spark.table(METRICS_VIEW)
    return union_all(
        df.agg(F.lit(name).alias("object_name"), F.count("*").alias("row_count"))
        for name, df in objects.items()
    )
