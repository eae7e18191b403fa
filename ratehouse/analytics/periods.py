"""Calendar reports over the star schema: denormalized rates, period rollups, weekday profiles and forward fills."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehouse.frames import broadcast_dimension_if_small, lookup_side
from ratehouse.functions.dates import iso_week_label
from ratehouse.functions.decimals import mean_rate, percent, to_micros
from ratehouse.operators.asof import carry_forward
from ratehouse.operators.rolling import filter_positive_rates, with_metrics
from ratehouse.plans.dimensions import get_date_dimension
from ratehouse.plans.star import read_facts_with_dates
from ratehouse.schemas import DIM_CURRENCY, FACT, PAIR, RATE_KEY
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.warehouse import Warehouse


def _with_currency_name(df: DataFrame, warehouse: Warehouse, role: str) -> DataFrame:
    """Add the currency name for ``role`` (``base`` or ``target``). The name is null for unknown codes."""
    names = warehouse[DIM_CURRENCY].read().toDF(f"{role}_currency", f"{role}_name")
    return df.join(broadcast_dimension_if_small(names), f"{role}_currency", "left")


def denormalize_rates(warehouse: Warehouse) -> DataFrame:
    """Join each fact row to its calendar attributes and its base and target currency names."""
    enriched = _with_currency_name(
        _with_currency_name(read_facts_with_dates(warehouse), warehouse, "base"),
        warehouse,
        "target",
    )
    calendar_cols = (
        "year_number",
        "quarter_number",
        "month_name",
        "week_of_year",
        "day_name",
    )
    return enriched.select(
        *RATE_KEY, "base_name", "target_name", "rate", *calendar_cols
    )


def daily_coverage(warehouse: Warehouse) -> DataFrame:
    """Count fact rows for every day in the date dimension, to identify holidays and missed loads."""
    daily_counts = (
        warehouse[FACT].read().groupBy("date_key").agg(F.count("*").alias("n_rates"))
    )
    return (
        get_date_dimension(warehouse)
        .join(daily_counts, "date_key", "left")
        .fillna({"n_rates": 0})
    )


def monthly_bars(warehouse: Warehouse) -> DataFrame:
    """Compute each pair's monthly OHLC bars and average rate, with the month-over-month change in the close."""
    bars = (
        read_facts_with_dates(warehouse)
        .groupBy(*PAIR, "year_number", "month_number")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.min_by("rate", "date_key").alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            F.max_by("rate", "date_key").alias("close_rate"),
            mean_rate(F.sum(to_micros(F.col("rate"))), F.count("*")).alias("avg_rate"),
        )
    )
    month_index = F.col("year_number") * 12 + F.col("month_number")
    close = to_micros(F.col("close_rate"))
    prev_close = F.max(close).over(
        Window.partitionBy(*PAIR).orderBy(month_index).rangeBetween(-1, -1)
    )
    return bars.withColumn("change_pct", percent(close - prev_close, prev_close))


def period_statistics(warehouse: Warehouse) -> DataFrame:
    """Compute rate statistics per pair by ISO week, quarter, year and all time.

    Facts are pre-aggregated by week, split at quarter boundaries. Every grain rolls up from those partial aggregates.
    """
    labels = {
        "week": iso_week_label("full_date"),
        "quarter": F.format_string("%d-Q%d", "year_number", "quarter_number"),
        "year": F.col("year_number").cast("string"),
        "all": F.lit("all"),
    }
    part_start = F.greatest(
        F.trunc("full_date", "week"), F.trunc("full_date", "quarter")
    )
    dim_date = get_date_dimension(warehouse).withColumns(
        {"part_start": part_start, **labels}
    )
    periods = dim_date.unpivot(
        "part_start", list(labels), "grain", "period_label"
    ).distinct()

    facts = (
        warehouse[FACT].read().join(broadcast_dimension_if_small(dim_date), "date_key")
    )
    partial_aggregates = facts.groupBy(*PAIR, "part_start").agg(
        F.count("*").alias("n_days"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.sum(to_micros(F.col("rate"))).alias("total"),
    )
    return (
        partial_aggregates.join(lookup_side(periods), "part_start")
        .groupBy(*PAIR, "grain", "period_label")
        .agg(
            F.sum("n_days").cast("int").alias("n_days"),
            F.min("min_rate").alias("min_rate"),
            F.max("max_rate").alias("max_rate"),
            mean_rate(F.sum("total"), F.sum("n_days")).alias("avg_rate"),
        )
    )


def weekday_changes(warehouse: Warehouse) -> DataFrame:
    """Summarize the frequency and size of rate changes by target currency and weekday, across all base currencies."""
    change = F.col("daily_change_pct")
    profile = (
        with_metrics(read_facts_with_dates(warehouse))
        .groupBy("target_currency", "day_of_week", "day_name")
        .agg(
            F.count(change).alias("n_changes"),
            F.count_if(change > 0).alias("n_up"),
            F.count_if(change < 0).alias("n_down"),
            F.avg(F.abs(change).cast("double")).alias("mean_abs_change_pct"),
        )
        .filter(F.col("n_changes") > 0)
    )
    return _with_currency_name(profile, warehouse, "target").select(
        "target_currency", "day_of_week", "target_name", *profile.columns[2:]
    )


def forward_fill_rates(warehouse: Warehouse) -> DataFrame:
    """Forward-fill rates over weekends, holidays and gaps in each pair's date range, adding their age in days."""
    filled = carry_forward(filter_positive_rates(read_facts_with_dates(warehouse)))
    age = F.datediff("calendar_date", "source_date")
    return filled.select(
        "calendar_date", *PAIR, "source_date", "rate", age.alias("age_days")
    )


def star_named_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the star schema as a single denormalized table for analysts."""
    return denormalize_rates(
        Warehouse.scratch(spark, data_dir, FACT, DIM_CURRENCY, settings=settings)
    )


def calendar_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the date dimension with the number of rates loaded for each day."""
    return daily_coverage(Warehouse.scratch(spark, data_dir, FACT, settings=settings))


def monthly_rate_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the fact table into monthly OHLC bars."""
    return monthly_bars(Warehouse.scratch(spark, data_dir, FACT, settings=settings))


def calendar_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the fact table along the date dimension."""
    return period_statistics(
        Warehouse.scratch(spark, data_dir, FACT, settings=settings)
    )


def weekday_change_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the fact table's daily rate changes by weekday."""
    return weekday_changes(
        Warehouse.scratch(spark, data_dir, FACT, DIM_CURRENCY, settings=settings)
    )


def calendar_filled_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the fact table's positive rates, forward-filled into a continuous daily series."""
    return forward_fill_rates(
        Warehouse.scratch(spark, data_dir, FACT, settings=settings)
    )
