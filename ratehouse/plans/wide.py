"""Full rebuilds and incremental updates of the wide table, which stores each rate with its rolling metrics."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from enum import Enum

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import checkpoint_and_count, sort_prefix
from ratehouse.operators import checks, payloads
from ratehouse.operators.latest import latest_per_key
from ratehouse.operators.merge import UpsertReport, upsert
from ratehouse.operators.reach import find_affected_partitions
from ratehouse.operators.rolling import recompute_affected, with_metrics
from ratehouse.plans.mirror import sync_mirror
from ratehouse.plans.quality import CheckSuite, mart_checks, run_suites, staging_checks
from ratehouse.plans.staging import define_staging_view
from ratehouse.plans.star import read_facts_with_dates
from ratehouse.schemas import (
    EXACT_WIDE,
    FACT,
    QUARANTINED_RATES,
    MIRROR,
    PROVIDER_RATES,
    PUBLICATION_ORDER,
    RATE_KEY,
    RAW,
    REJECTED_FLOAT_ELEMENTS,
    STAGING,
    TEST_RESULTS,
    WIDE,
    WIDE_COLUMNS,
    TableSpec,
)
from ratehouse.session import alongside
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input
from ratehouse.sources.table import Table
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

CHANGES_SINCE = datetime(2024, 2, 16, tzinfo=UTC)


class QualityGate(Enum):
    """How a build handles rates that fail the staging checks."""

    OPEN = "open"
    HOLD_BACK = "hold-back"
    STOP = "stop"


@contextmanager
def _stage_rates(
    warehouse: Warehouse, log_table: TableSpec, nulls_allowed: bool = True
) -> Iterator[DataFrame]:
    """Yield the staged rates for one build, applying the staging view's logic and finding rejects in a single pass."""
    elements_df = payloads.parse_float_elements(
        warehouse[log_table].read(), with_content=True, nulls_allowed=nulls_allowed
    )
    with (
        alongside(warehouse.spark, lambda: define_staging_view(warehouse, log_table)),
        payloads.sifted(elements_df) as (latest_df, rejected_df),
    ):
        warehouse[REJECTED_FLOAT_ELEMENTS].replace(rejected_df)
        yield latest_df.select(*RATE_KEY, "rate")


def _rebuild_wide(warehouse: Warehouse, rates_df: DataFrame) -> int:
    n_rows = warehouse[WIDE].replace(with_metrics(rates_df))
    log.info("%s: rebuilt with %d row(s)", WIDE.name, n_rows)
    return n_rows


def build_wide(
    warehouse: Warehouse,
    quality_gate: QualityGate = QualityGate.OPEN,
    log_table: TableSpec = RAW,
) -> int:
    """Rebuild the floating-point wide table from the raw log or its mirror, and return its row count.

    Unless the gate is ``QualityGate.OPEN``, elements without a date or currency code are rejected, and rates that
    fail a staging check are quarantined before metrics are computed. With ``QualityGate.STOP``, such rates abort
    the build. A failed build leaves the previous table unchanged.
    """
    with _stage_rates(
        warehouse, log_table, nulls_allowed=quality_gate is QualityGate.OPEN
    ) as rates_df:
        if quality_gate is QualityGate.OPEN:
            return _rebuild_wide(warehouse, rates_df)
        valid_df, invalid_df = checks.split_by_checks(
            rates_df, staging_checks(warehouse.settings)
        )
        if (
            warehouse[QUARANTINED_RATES].replace(invalid_df)
            and quality_gate is QualityGate.STOP
        ):
            checks.abort_on_violations(invalid_df, F.col("failed_checks")[0], WIDE.name)
        return _rebuild_wide(warehouse, valid_df)


def build_and_test(
    warehouse: Warehouse,
    on_staging: Sequence[checks.Check] | None = None,
    on_mart: Sequence[checks.Check] | None = None,
) -> bool:
    """Rebuild the wide table without a quality gate, run the data quality checks, and return whether all passed.

    The checks default to ``staging_checks`` and ``mart_checks`` for the warehouse's settings. Results are written
    to ``test_results``.
    """
    settings = warehouse.settings
    with _stage_rates(warehouse, RAW) as rates_df:
        _rebuild_wide(warehouse, rates_df)
        suites = {
            "staging": CheckSuite(
                rates_df, staging_checks(settings) if on_staging is None else on_staging
            ),
            "mart": CheckSuite(
                warehouse[WIDE].read(),
                mart_checks(settings) if on_mart is None else on_mart,
            ),
        }
        return all(run_suites(warehouse, suites).values())


def check_stored_wide(
    warehouse: Warehouse, suites: Mapping[str, Sequence[checks.Check]]
) -> dict[str, bool]:
    """Validate the stored wide table without rebuilding it, and return whether each named suite passed."""
    wide_df = warehouse[WIDE].read()
    return run_suites(
        warehouse,
        {
            name: CheckSuite(wide_df, suite_checks)
            for name, suite_checks in suites.items()
        },
    )


def check_models(warehouse: Warehouse, log_table: TableSpec = RAW) -> dict[str, bool]:
    """Run the configured checks on the staging view and the stored wide table, without a rebuild."""
    staging_df = warehouse.spark.table(define_staging_view(warehouse, log_table))
    staging_suite = CheckSuite(staging_df, staging_checks(warehouse.settings))
    mart_suite = CheckSuite(warehouse[WIDE].read(), mart_checks(warehouse.settings))
    return run_suites(warehouse, {"staging": staging_suite, "mart": mart_suite})


def upsert_wide(
    warehouse: Warehouse, rates_df: DataFrame, run_time: datetime | None = None
) -> UpsertReport:
    """Compute decimal metrics from ``rates_df`` alone, and upsert them into the decimal wide table."""
    return upsert(
        warehouse[EXACT_WIDE],
        with_metrics(rates_df.select(*RATE_KEY, "rate")),
        run_time,
    )


def refresh_wide(
    table: Table, published_df: DataFrame, run_time: datetime | None = None
) -> int:
    """Apply the latest complete publications to a wide table and return the number of rows affected.

    Only partitions near a change are read, and only those with an affected row are rewritten. Publications that
    the table already reflects cause no writes.
    """
    complete_df = published_df.dropna().withColumn("prefix", sort_prefix(RATE_KEY))
    latest_df = latest_per_key(
        complete_df, ["prefix", *RATE_KEY], PUBLICATION_ORDER, ["rate"]
    )
    changes_df, _ = checkpoint_and_count(latest_df.drop("prefix"))
    existing_df = table.read(find_affected_partitions(table, changes_df))
    observation = Observation()
    affected_df = recompute_affected(existing_df, changes_df, table.spec.recency)
    affected_df, n_affected = checkpoint_and_count(
        affected_df.observe(observation, F.collect_set(table.part()).alias("parts"))
    )
    if n_affected:
        upsert(
            table,
            affected_df,
            run_time,
            by_recency=False,
            parts=set(observation.get["parts"]),
        )
    return n_affected


def wide_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table in full from the raw log, and return it."""
    warehouse = Warehouse.scratch(spark, data_dir, RAW)
    build_wide(warehouse)
    return warehouse[WIDE].read()


def wide_table_from_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the mirror and build the wide table from it, as a deployment without access to the raw log would."""
    warehouse = Warehouse.scratch(spark, data_dir, RAW, MIRROR)
    sync_mirror(warehouse)
    build_wide(warehouse, log_table=MIRROR)
    return warehouse[WIDE].read()


def wide_table_gated_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the wide table from only the rates that pass the staging checks, and return it."""
    warehouse = Warehouse.scratch(spark, data_dir, RAW, settings=settings)
    build_wide(warehouse, QualityGate.HOLD_BACK)
    return warehouse[WIDE].read()


def model_test_suite(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    on_staging: Sequence[checks.Check] | None = None,
    on_mart: Sequence[checks.Check] | None = None,
) -> DataFrame:
    """Build the staging view and the wide table, and return the result of each data quality check (nine by default)."""
    warehouse = Warehouse.scratch(spark, data_dir, RAW, settings=settings)
    build_and_test(warehouse, on_staging, on_mart)
    return warehouse[TEST_RESULTS].read().select("check_name", "failures", "passed")


def example_suites(settings: Settings) -> dict[str, list[checks.Check]]:
    """Return the wide table's configured checks and a stricter suite for a January EUR and GBP report."""
    custom_checks = [
        checks.not_null("prev_rate"),
        checks.accepted_values("target_currency", ["EUR", "GBP"], name="target_values"),
        checks.accepted_range("rate", 0.01, 100),
        checks.accepted_range(
            "source_date", highest=date(2024, 1, 31), name="date_cutoff"
        ),
        checks.unique_combination(
            ["source_date", "target_currency"], name="unique_grain"
        ),
    ]
    return {"declared": mart_checks(settings, prefix=""), "custom": custom_checks}


def stored_wide_table_tests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    suites: Mapping[str, Sequence[checks.Check]] | None = None,
) -> DataFrame:
    """Write a wide table from the valid staged rates, then validate it with ``suites`` or the example suites."""
    warehouse = Warehouse.scratch(spark, data_dir, settings=settings)
    staging_df = read_input(spark, data_dir, STAGING).select(
        *RATE_KEY, F.col("rate").cast("double")
    )
    _rebuild_wide(
        warehouse, checks.split_by_checks(staging_df, staging_checks(settings))[0]
    )
    check_stored_wide(warehouse, example_suites(settings) if suites is None else suites)
    return warehouse[TEST_RESULTS].read().drop("column_name")


def wide_table_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the wide table from the star schema, then upsert staging; ``refreshed`` flags the upserted rows."""
    warehouse = Warehouse.scratch(spark, data_dir, FACT, settings=settings)
    upsert_wide(warehouse, read_facts_with_dates(warehouse))
    outcomes_df = upsert_wide(
        warehouse, read_input(spark, data_dir, STAGING)
    ).outcomes()
    return outcomes_df.select(
        *WIDE_COLUMNS, (F.col("outcome") != "kept").alias("refreshed")
    )


def wide_table_incremental_refresh(
    spark: SparkSession, data_dir: str, since: datetime = CHANGES_SINCE
) -> DataFrame:
    """Load the wide table from staging, refresh it with rates published at or after ``since``, and return it."""
    warehouse = Warehouse.scratch(spark, data_dir)
    upsert_wide(warehouse, read_input(spark, data_dir, STAGING))
    recent_df = read_input(spark, data_dir, PROVIDER_RATES).filter(
        F.col("published_at") >= since
    )
    refresh_wide(warehouse[EXACT_WIDE], recent_df)
    return warehouse[EXACT_WIDE].read().select(*WIDE_COLUMNS)
