"""The date and currency dimensions of the star schema."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import create_literal_df
from ratehouse.functions.dates import date_key
from ratehouse.operators.merge import insert_missing, find_new_rows
from ratehouse.schemas import DIM_CURRENCY, DIM_DATE, STORED_CALENDAR, TableSpec
from ratehouse.settings import DEFAULT_SETTINGS, DEFAULT_CURRENCIES, Settings
from ratehouse.sources.inputs import input_segments, read_input_if_exists
from ratehouse.sources.views import current_rows_sql
from ratehouse.warehouse import Warehouse


def build_calendar(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build one row per day, with English names. Weeks and weekdays are ISO; the year is the calendar year."""
    offsets = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    day = F.date_add(F.lit(first_day), F.col("id").cast("int"))
    return offsets.select(day.alias("full_date")).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year_number"),
        F.quarter("full_date").alias("quarter_number"),
        F.month("full_date").alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        (F.weekday("full_date") + 1).alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
    )


def build_configured_calendar(warehouse: Warehouse) -> DataFrame:
    """Build the calendar for the configured date range."""
    return build_calendar(
        warehouse.spark,
        warehouse.settings.calendar_start,
        warehouse.settings.calendar_end,
    )


def get_date_dimension(warehouse: Warehouse) -> DataFrame:
    """Return the stored date dimension, or the configured calendar if the table does not exist."""
    return (
        warehouse[DIM_DATE].read()
        if warehouse[DIM_DATE].exists()
        else build_configured_calendar(warehouse)
    )


def date_dimension_sql(warehouse: Warehouse) -> str:
    """Return SQL for the ``date_key`` and ``full_date`` columns of ``get_date_dimension``, for use in a view."""
    if warehouse[DIM_DATE].exists():
        return current_rows_sql(warehouse, DIM_DATE, ["date_key", "full_date"])
    first_day = warehouse.settings.calendar_start
    last_day = warehouse.settings.calendar_end
    return f"""
        select date_add(date '{first_day}', int(id)) as full_date, int(date_format(full_date, 'yyyyMMdd')) as date_key
        from range(0, {(last_day - first_day).days + 1}, 1, 1)"""


def seed_dates(warehouse: Warehouse) -> int:
    """Insert the configured dates missing from the date dimension and return the inserted row count."""
    return insert_missing(warehouse[DIM_DATE], build_configured_calendar(warehouse))


def seed_currencies(warehouse: Warehouse) -> int:
    """Insert missing default currencies, preserving existing names, and return the inserted row count."""
    dimension = warehouse[DIM_CURRENCY]
    return insert_missing(
        dimension,
        create_literal_df(warehouse.spark, DEFAULT_CURRENCIES, dimension.schema),
    )


def _seed_dimension(
    warehouse: Warehouse, spec: TableSpec, seed: Callable[[Warehouse], int]
) -> DataFrame:
    """Seed a dimension and return it, with ``inserted`` marking the added rows."""
    table = warehouse[spec]
    existing = table.read()
    seed(warehouse)
    inserted = find_new_rows(table, existing)
    return existing.withColumn("inserted", F.lit(False)).union(
        inserted.withColumn("inserted", F.lit(True))
    )


def currency_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the currency dimension and return it, with ``inserted`` marking the added rows."""
    return _seed_dimension(
        Warehouse.scratch(spark, data_dir, DIM_CURRENCY), DIM_CURRENCY, seed_currencies
    )


def calendar_seed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create the date dimension from a manually maintained calendar, if present, and insert any missing dates."""
    warehouse = Warehouse.scratch(spark, data_dir, settings=settings)
    if read_input_if_exists(spark, data_dir, STORED_CALENDAR).inputFiles():
        warehouse[DIM_DATE].create(
            starting_from=input_segments(spark, data_dir, STORED_CALENDAR)
        )
    return _seed_dimension(warehouse, DIM_DATE, seed_dates)
