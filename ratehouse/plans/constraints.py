"""Audit stored tables against their declared constraints, which externally written files may violate."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import union_all
from ratehouse.operators import checks
from ratehouse.plans.star import foreign_key_checks
from ratehouse.schemas import DIM_CURRENCY, FACT, MIRROR, RAW, STAGING, TableSpec
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

AUDITED_TABLES = (RAW, MIRROR, STAGING, DIM_CURRENCY, FACT)


def build_constraint_checks(
    warehouse: Warehouse, spec: TableSpec
) -> list[checks.Check]:
    """Build a table's not-null and unique-key checks, plus foreign-key checks for the fact table."""
    not_null_checks = [
        checks.not_null(column.name) for column in spec.schema if not column.nullable
    ]
    fk_checks = foreign_key_checks(warehouse) if spec == FACT else []
    return [
        *not_null_checks,
        checks.unique_combination(spec.key, name="unique_key"),
        *fk_checks,
    ]


def audit_constraints(warehouse: Warehouse) -> DataFrame:
    """Return one row per table and declared constraint, with its failure count."""
    return union_all(
        checks.run_checks(
            warehouse[spec].read(), build_constraint_checks(warehouse, spec)
        ).select(F.lit(spec.name).alias("table_name"), "*")
        for spec in AUDITED_TABLES
    )


def validate_constraints(warehouse: Warehouse) -> bool:
    """Log each violated constraint and return whether all checks passed."""
    failed_checks = audit_constraints(warehouse).filter(~F.col("passed")).collect()
    for check in failed_checks:
        log.warning(
            "%s: %s has %d failure(s)",
            check.table_name,
            check.check_name,
            check.failures,
        )
    return not failed_checks


def warehouse_constraint_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test every not-null, key and foreign-key constraint of the stored tables."""
    return audit_constraints(
        Warehouse.scratch(spark, data_dir, *AUDITED_TABLES, settings=settings)
    )
