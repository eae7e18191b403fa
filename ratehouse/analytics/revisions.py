"""Rate revision history and point-in-time rates, reconstructed from the raw log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehouse.functions.dates import utc_date
from ratehouse.operators.latest import latest_per_key
from ratehouse.operators.payloads import parse_complete_float_records
from ratehouse.operators.rolling import cumulative_window
from ratehouse.operators.runs import find_value_runs
from ratehouse.operators.slicing import SLICE_ROWS, plan_slices
from ratehouse.schemas import FETCH_ORDER, PAIR, RATE_KEY, RAW
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input

# Sample one in this many batches to choose slice boundaries, to avoid parsing the whole log twice.
_BATCHES_PER_PROBE = 20


def build_rate_history(raw_df: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Build an SCD Type 2 history of the rate for each date and pair, with fetch times as validity bounds."""
    sample_df = parse_complete_float_records(
        raw_df.sample(1 / _BATCHES_PER_PROBE, seed=0)
    )
    slices = plan_slices(
        sample_df,
        RATE_KEY,
        FETCH_ORDER,
        slice_rows=max(slice_rows // _BATCHES_PER_PROBE, 1),
    )
    return find_value_runs(parse_complete_float_records(raw_df), slices, "rate").select(
        *RATE_KEY,
        F.col("run_no").cast("int").alias("version_no"),
        "rate",
        F.col("start.id").alias("response_id"),
        F.col("start.fetched_at").alias("valid_from"),
        F.col("next_start.fetched_at").alias("valid_to"),
        F.col("n_rows").alias("n_records"),
    )


def month_end_rates(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each pair's closing rate as known at every past month end, along with its latest revision.

    Each record is assigned only to the first month in which it is known. A running maximum over a pair's
    months then gives the point-in-time close, which is forward-filled until the next month with new records.
    """
    first_month = settings.calendar_start.replace(day=1)
    current_month = settings.run_date.replace(day=1)
    first_known_month = F.trunc(
        F.greatest("source_date", utc_date("fetched_at"), F.lit(first_month)), "month"
    )
    records_df = parse_complete_float_records(raw_df).withColumn(
        "month", F.least(first_known_month, F.lit(current_month))
    )
    # Deduplication leaves at most one row per pair, date and month, so all later steps can share one shuffle.
    latest_df = latest_per_key(
        records_df, [*RATE_KEY, "month"], FETCH_ORDER, ["rate"]
    ).repartition(*PAIR)

    current_rate = F.max_by("rate", F.struct(*FETCH_ORDER)).over(
        Window.partitionBy(*RATE_KEY)
    )
    monthly_close_df = (
        latest_df.withColumn("current_rate", current_rate)
        .filter(F.col("month") < current_month)
        .groupBy(*PAIR, "month")
        .agg(
            F.max(F.struct("source_date", *FETCH_ORDER, "rate", "current_rate")).alias(
                "close"
            )
        )
    )
    month_window = Window.partitionBy(*PAIR).orderBy("month")
    intervals_df = monthly_close_df.withColumns(
        {
            "close": F.max("close").over(cumulative_window(month_window)),
            "last_month": F.add_months(
                F.coalesce(F.lead("month").over(month_window), F.lit(current_month)), -1
            ),
        }
    )
    exploded_month = F.explode(
        F.sequence("month", "last_month", F.expr("interval 1 month"))
    )
    return intervals_df.withColumn("month", exploded_month).select(
        F.last_day("month").alias("month_end"),
        *PAIR,
        "close.source_date",
        F.col("close.rate").alias("known_rate"),
        "close.current_rate",
    )


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per version of each rate, with its validity interval."""
    return build_rate_history(read_input(spark, data_dir, RAW))


def rates_as_known_at(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return point-in-time month-end rates along with their latest revisions."""
    return month_end_rates(read_input(spark, data_dir, RAW), settings)
