"""Data quality check definitions and audits of incoming rates."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import create_empty_df, union_all
from ratehouse.operators import checks
from ratehouse.schemas import FAILED_RECORDS, PROVIDER_RATES, RATE_KEY, TEST_RESULTS
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

_SHORT_NAMES = {
    "source_date": "date",
    "base_currency": "base",
    "target_currency": "target",
}


class CheckSuite(NamedTuple):
    """A DataFrame and the data quality checks to run on it."""

    rows: DataFrame
    rules: Sequence[checks.Check]


def _completeness_checks(prefix: str, settings: Settings) -> list[checks.RowCheck]:
    return [
        checks.not_null(
            column, name=f"{prefix}{_SHORT_NAMES.get(column, column)}_not_null"
        )
        for column in settings.required_columns
    ]


def _validity_checks(prefix: str, settings: Settings) -> list[checks.RowCheck]:
    bounds = (settings.lowest_rate, settings.highest_rate)
    not_future = F.col("source_date") <= settings.run_date
    return [
        checks.accepted_range(
            "rate", *bounds, inclusive=False, name=f"{prefix}rate_range"
        ),
        checks.expression_is_true(
            "source_date", not_future, name=f"{prefix}date_not_future"
        ),
    ]


def incoming_checks(settings: Settings) -> list[checks.RowCheck]:
    """Return checks that published rates are complete, within bounds and not future-dated."""
    return [*_completeness_checks("", settings), *_validity_checks("", settings)]


def staging_checks(settings: Settings) -> list[checks.RowCheck]:
    """Return checks that staged rates are within bounds, not future-dated and in a configured quote currency."""
    quote_check = checks.accepted_values(
        "target_currency", settings.quotes, name="staging_target_values"
    )
    return [*_validity_checks("staging_", settings), quote_check]


def mart_checks(settings: Settings, prefix: str = "mart_") -> list[checks.Check]:
    """Return checks that the wide table is complete, uses the configured base currency and is unique by date and pair."""
    return [
        *_completeness_checks(prefix, settings),
        checks.accepted_values(
            "base_currency", [settings.base], name=f"{prefix}base_values"
        ),
        checks.unique_combination(RATE_KEY, name=f"{prefix}unique_grain"),
    ]


def run_suites(
    warehouse: Warehouse, suites: Mapping[str, CheckSuite]
) -> dict[str, bool]:
    """Run all checks, write the results to the ``test_results`` table, and return whether each suite passed."""
    table = warehouse[TEST_RESULTS]
    suite_col = F.col("suite")
    results = [
        checks.run_checks(*suite).withColumn("suite", F.lit(name))
        for name, suite in suites.items()
        if suite.rules
    ]
    failure_conditions = {
        f"failed in {name}": (suite_col == name) & ~F.col("passed") for name in suites
    }
    with table.transaction() as txn:
        txn.take()
        counts = txn.write(
            union_all([create_empty_df(warehouse.spark, table.schema), *results]),
            counts=failure_conditions,
        )
    log.info(
        "%d of %d data test(s) failed",
        sum(counts[name] for name in failure_conditions),
        counts["n_rows"],
    )
    return {name: not counts[f"failed in {name}"] for name in suites}


def quality_failing_rows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[checks.RowCheck] | None = None,
) -> DataFrame:
    """Validate the published rates, and write one row per record and failed check to an audit table.

    ``rules`` defaults to ``incoming_checks(settings)``.
    """
    audit_table = Warehouse.scratch(spark, data_dir)[FAILED_RECORDS]
    published = read_input(spark, data_dir, PROVIDER_RATES)
    failures = checks.failures(
        published, incoming_checks(settings) if rules is None else rules
    )
    audit_table.replace(failures.select(*audit_table.schema.names).distinct())
    return audit_table.read()


def check_accepted_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return row counts for published currency codes outside the configured base and quote currencies."""
    rules = [
        checks.accepted_values("base_currency", [settings.base]),
        checks.accepted_values("target_currency", settings.quotes),
    ]
    invalid_codes = read_input(spark, data_dir, PROVIDER_RATES).select(
        *[F.when(rule.fails, F.col(rule.column)).alias(rule.column) for rule in rules]
    )
    unpivoted = invalid_codes.unpivot([], None, "column_name", "bad_value").dropna()
    return unpivoted.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("n_rows")
    )


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates and pairs published more than once, with counts that distinguish duplicates from conflicting rates."""
    return checks.unique_combination(RATE_KEY).failing_rows(
        read_input(spark, data_dir, PROVIDER_RATES),
        F.count_distinct("record_id").alias("n_records"),
        F.count_distinct("rate").alias("n_rates"),
    )
