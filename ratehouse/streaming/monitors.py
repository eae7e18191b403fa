"""Streaming monitors for published rates: daily data quality failures and rate corrections.

Both monitors first insert the batch's new records into a ledger, then recompute results only for the affected groups,
or for the affected partitions in a bulk batch. Both steps are idempotent. Unlike Spark's streaming deduplication,
this removes duplicates before the shuffle and keeps no ids in memory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from ratehouse.frames import BROADCAST_ROWS, lookup_side, sort_prefix
from ratehouse.functions.dates import utc_date
from ratehouse.operators import checks
from ratehouse.operators.merge import insert_missing, refresh_groups, read_groups
from ratehouse.operators.slicing import SLICE_ROWS, plan_slices
from ratehouse.schemas import (
    CORRECTIONS,
    DIM_CURRENCY,
    PAIR,
    PROVIDER_RATES,
    PUBLICATION_ORDER,
    PUBLICATIONS,
    QUALITY_COUNTS,
    QUALITY_FLAGS,
    QUALITY_LEDGER,
    RATE_KEY,
)
from ratehouse.sources.table import Table
from ratehouse.streaming.runner import StreamJob
from ratehouse.warehouse import Warehouse

BULK_ROWS = BROADCAST_ROWS

_QUOTE_KEY = ("provider", *RATE_KEY)


def flag_records(published: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return each record's provider, UTC publication date and failure flags for the four quality checks."""
    currency_checks = [
        checks.references(column, currencies, "currency_code") for column in PAIR
    ]
    window_date = utc_date("published_at")
    return checks.with_failed_checks(published, currency_checks).select(
        "record_id",
        "provider",
        window_date.alias("window_date"),
        F.greatest(*[F.isnull(name) for name in (*RATE_KEY, "rate")]).alias(
            "incomplete"
        ),
        (F.col("rate") <= 0).eqNullSafe(True).alias("bad_rate"),
        (F.col("source_date") > window_date).eqNullSafe(True).alias("future"),
        (F.array_size("failed_checks") > 0).alias("unknown_code"),
    )


def _update_ledger_and_results(
    ledger: Table,
    results: Table,
    records: DataFrame,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Insert new records into the ledger and recompute their groups' results. Both tables use the same partitioning.

    A bulk batch may have too many groups to broadcast, and every join with them would then sort the affected
    partitions in full. It is cheaper to recompute all groups in those partitions.
    """
    partition_ids = ledger.parts_of(records)
    is_bulk = records.count() > BULK_ROWS
    insert_missing(ledger, records, partition_ids, is_bulk)
    affected_keys = (
        None if is_bulk else lookup_side(records.select(*group_keys).distinct())
    )
    refresh_groups(
        results,
        affected_keys,
        transform(read_groups(ledger, affected_keys, partition_ids)),
        partition_ids,
    )


def _aggregate_failure_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy(*QUALITY_COUNTS.key).agg(
        F.count("*").alias("n_records"),
        *[F.count_if(flag).alias(f"n_{flag}") for flag in QUALITY_FLAGS],
        F.count_if(~F.greatest(*QUALITY_FLAGS)).alias("n_clean"),
    )


def count_failures(warehouse: Warehouse, published: DataFrame) -> None:
    """Update the failure counts for the providers and dates in a batch, counting each record once."""
    ledger = warehouse[QUALITY_LEDGER]
    counts = warehouse[QUALITY_COUNTS]
    flagged = flag_records(published, warehouse[DIM_CURRENCY].read())
    _update_ledger_and_results(
        ledger, counts, flagged, QUALITY_COUNTS.key, _aggregate_failure_counts
    )


def find_corrections(records: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return the distinct records whose rate differs from the provider's previous rate for the same date and pair."""

    def with_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {f"prev_{name}": F.lag(name).over(window) for name in ("record_id", "rate")}
        )

    records = records.withColumn("prefix", sort_prefix(_QUOTE_KEY))
    slices = plan_slices(
        records,
        ["prefix", *_QUOTE_KEY],
        PUBLICATION_ORDER,
        lookback=1,
        slice_rows=slice_rows,
    )
    return (
        slices.over(records, with_lag_columns)
        .filter(F.col("rate") != F.col("prev_rate"))
        .drop("prefix")
    )


def track_corrections(warehouse: Warehouse, published: DataFrame) -> None:
    """Recompute corrections for each provider, date and pair in a batch; late records can add, change or remove one."""
    _update_ledger_and_results(
        warehouse[PUBLICATIONS],
        warehouse[CORRECTIONS],
        published.dropna(),
        _QUOTE_KEY,
        find_corrections,
    )


QUALITY_WINDOWS = StreamJob("quality_windows", count_failures)
"""Aggregates published rates into daily counts of quality check failures per provider."""

RATE_CORRECTIONS = StreamJob("rate_corrections", track_corrections)
"""Records each time a provider changes a previously published rate."""


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the published rates through the quality monitor, and return its counts."""
    warehouse = Warehouse.scratch(spark, data_dir, DIM_CURRENCY)
    QUALITY_WINDOWS.replay(warehouse, data_dir, PROVIDER_RATES)
    return warehouse[QUALITY_COUNTS].read()


def stream_rate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the published rates through the correction monitor, and return the corrections."""
    warehouse = Warehouse.scratch(spark, data_dir)
    RATE_CORRECTIONS.replay(warehouse, data_dir, PROVIDER_RATES)
    return warehouse[CORRECTIONS].read()
