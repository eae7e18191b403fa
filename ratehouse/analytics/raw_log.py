"""Profiling of the raw log: payload contents, source coverage and arrival delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import with_columns_once
from ratehouse.functions.casts import parse_iso_date_sql
from ratehouse.functions.dates import utc_date
from ratehouse.functions.json_text import (
    document_kind,
    prepare_for_json_parsing,
    json_type,
    json_value,
)
from ratehouse.operators.payloads import parse_complete_float_records
from ratehouse.schemas import PAIR, RATE_KEY, RAW
from ratehouse.sources.inputs import read_input

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def summarize_batches(raw_df: DataFrame) -> DataFrame:
    """Return the payload kind, element count and date coverage of each batch."""
    parsed_df = with_columns_once(
        prepare_for_json_parsing(raw_df),
        texts=json_value("payload", "array<struct<date:string>>")["date"],
    )
    dates_df = with_columns_once(
        parsed_df,
        dates=F.expr(
            f"array_compact(transform(array_distinct(texts), t -> {parse_iso_date_sql('t')}))"
        ),
    )
    return dates_df.select(
        "id",
        "source",
        F.when(F.isnotnull("texts"), "array")
        .otherwise(document_kind("payload"))
        .alias("payload_kind"),
        F.array_size("texts").alias("n_elements"),
        F.coalesce(F.array_size("dates"), F.lit(0)).alias("n_dates"),
        F.array_min("dates").alias("first_date"),
        F.array_max("dates").alias("last_date"),
    )


def profile_payload_schemas(raw_df: DataFrame) -> DataFrame:
    """Profile payload fields by source and JSON type, with counts and first and last seen times."""
    batch_cols = ("id", "source", "fetched_at")
    elements = json_value("payload", "array<map<string,variant>>")
    objects_df = prepare_for_json_parsing(raw_df).select(
        *batch_cols, F.explode(elements)
    )
    fields_df = objects_df.select(
        *batch_cols, F.explode("col").alias("field_name", "value")
    )
    return fields_df.groupBy(
        "source", "field_name", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("n_values"),
        F.count_distinct("id").alias("n_batches"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def batch_contributions(raw_df: DataFrame) -> DataFrame:
    """Count each batch's records, the rates it delivered first, and the rates it holds the latest record for."""
    fetch_order = F.struct("fetched_at", "id")
    # Grouping sets aggregate by rate key and by batch while parsing the log once. Batch-level rows have a null date.
    grouped_df = (
        parse_complete_float_records(raw_df)
        .withColumns({"fetch": fetch_order, "batch_id": F.col("id")})
        .groupingSets([RATE_KEY, ["batch_id"]], *RATE_KEY, "batch_id")
        .agg(
            F.count("*").alias("size"),
            F.min("fetch")["id"].alias("first_id"),
            F.max("fetch")["id"].alias("last_id"),
        )
    )
    # Attribute each rate to its earliest batch (end = 0) and its latest batch (end = 1).
    attribution_df = grouped_df.select(
        "source_date",
        "size",
        F.posexplode(F.array("first_id", "last_id")).alias("end", "id"),
    )
    is_batch_level = F.isnull("source_date")
    counts_df = attribution_df.groupBy("id").agg(
        F.max(F.when(is_batch_level, F.col("size"))).alias("n_records"),
        F.count_if(~is_batch_level & (F.col("end") == 0)).alias("n_first"),
        F.count_if(~is_batch_level & (F.col("end") == 1)).alias("n_current"),
    )
    batches_df = (
        raw_df.select("id", "source", "fetched_at")
        .join(counts_df, "id", "left")
        .fillna(0)
    )
    return batches_df.withColumn(
        "superseded", (F.col("n_records") > 0) & (F.col("n_current") == 0)
    )


def arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Summarize the delay in days from each rate's date to its first fetch, by source and fetch month."""
    first_fetch = F.min(F.struct("fetched_at", "id", "source")).alias("first")
    arrivals_df = (
        parse_complete_float_records(raw_df).groupBy(*RATE_KEY).agg(first_fetch)
    )
    fetch_date = utc_date("first.fetched_at")
    delay_days = F.datediff(fetch_date, "source_date")
    fetch_month = F.trunc(fetch_date, "month").alias("fetch_month")
    return arrivals_df.groupBy(F.col("first.source").alias("source"), fetch_month).agg(
        F.count("*").alias("n_rates"),
        F.count_if(delay_days < 0).alias("n_early"),
        F.count_if(delay_days == 0).alias("n_same_day"),
        F.count_if(delay_days > 0).alias("n_late"),
        F.avg(delay_days).alias("mean_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
    )


def estimate_coverage(raw_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct pairs and daily rates in the log, by source and overall.

    Only HyperLogLog sketches are shuffled, and the overall row is the union of the per-source sketches.
    """
    sketches_df = (
        parse_complete_float_records(raw_df)
        .groupBy("source")
        .agg(
            F.count("*").alias("n_records"),
            F.hll_sketch_agg(F.xxhash64(*PAIR), SKETCH_BITS).alias("pairs"),
            F.hll_sketch_agg(F.xxhash64(*RATE_KEY), SKETCH_BITS).alias("keys"),
        )
    )
    scoped_df = sketches_df.withColumn("scope", F.explode(F.lit(["source", "all"])))
    # Add a placeholder row so that an empty log still reports zeros.
    placeholder_df = raw_df.sparkSession.sql("select 'all' as scope, 0L as n_records")
    combined_df = scoped_df.unionByName(placeholder_df, allowMissingColumns=True)
    source = F.when(F.col("scope") == "all", "").otherwise(F.col("source"))
    return combined_df.groupBy("scope", source.alias("source")).agg(
        F.sum("n_records").alias("n_records"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("pairs", "keys")
        ],
    )


def payload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch in the raw log."""
    return summarize_batches(read_input(spark, data_dir, RAW))


def payload_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log's fields and types by source, to detect schema drift in the untyped payloads."""
    return profile_payload_schemas(read_input(spark, data_dir, RAW))


def raw_batch_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each raw batch contributes to staging."""
    return batch_contributions(read_input(spark, data_dir, RAW))


def source_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each source's rates take to reach the raw log."""
    return arrival_delays(read_input(spark, data_dir, RAW))


def approx_raw_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pair and rate counts in the raw log, to size staging and measure repeated fetches."""
    return estimate_coverage(read_input(spark, data_dir, RAW))
