"""Declarative data quality checks.

As in SQL, a row fails a check only if the condition is false, so nulls fail only ``not_null``. All row-level
checks in a suite share a single scan.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.errors import LoadAborted
from ratehouse.frames import broadcast_dimension_if_small, union_all


@dataclass(frozen=True)
class RowCheck:
    """A condition that each row must meet."""

    name: str
    column: str
    holds: Column

    @property
    def fails(self) -> Column:
        return self.holds.eqNullSafe(False)

    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail this check."""
        return df.filter(~self.holds)


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness constraint on a combination of columns. Nulls compare as equal."""

    name: str
    columns: tuple[str, ...]

    @property
    def column(self) -> str:
        return ", ".join(self.columns)

    def failing_rows(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return the duplicate keys with their ``n_rows`` count and any extra aggregates."""
        counts_df = df.groupBy(*self.columns).agg(
            F.count("*").alias("n_rows"), *extra_aggs
        )
        return counts_df.filter(F.col("n_rows") > 1)


Check = RowCheck | UniqueCheck


def not_null(column: str, name: str | None = None) -> RowCheck:
    """Check that the column is not null."""
    return RowCheck(name or f"{column}_not_null", column, F.isnotnull(column))


def accepted_values(
    column: str, values: Iterable[Any], name: str | None = None
) -> RowCheck:
    """Check that the column exactly matches one of ``values``."""
    return RowCheck(name or f"{column}_values", column, F.col(column).isin(*values))


def accepted_range(
    column: str,
    lowest: Any = None,
    highest: Any = None,
    inclusive: bool = True,
    name: str | None = None,
) -> RowCheck:
    """Check that the column is within the given bounds. Either bound may be omitted."""
    value, condition = F.col(column), F.lit(True)
    if lowest is not None:
        condition &= value >= lowest if inclusive else value > lowest
    if highest is not None:
        condition &= value <= highest if inclusive else value < highest
    return RowCheck(name or f"{column}_range", column, condition)


def expression_is_true(
    column: str, condition: Column | str, name: str | None = None
) -> RowCheck:
    """Check an arbitrary condition, given as a Column or SQL string, and report it under ``column``."""
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    return RowCheck(name or f"{column}_expression", column, predicate)


def references(
    column: str, dimension_df: DataFrame, key: str, name: str | None = None
) -> RowCheck:
    """Check referential integrity between the column and the dimension's ``key``."""
    # The alias hides the dimension's other columns, one of which may have the same name as the checked column.
    keys_df = (
        broadcast_dimension_if_small(dimension_df)
        .select(F.col(key).alias("dimension_key"))
        .alias("dimension")
    )
    key_exists = keys_df.filter(
        F.col("dimension_key") == F.col(column).outer()
    ).exists()
    return RowCheck(name or f"{column}_exists", column, F.isnull(column) | key_exists)


def unique_combination(columns: Sequence[str], name: str | None = None) -> UniqueCheck:
    """Check that the combination of ``columns`` is unique."""
    return UniqueCheck(name or f"{'_'.join(columns)}_unique", tuple(columns))


def from_config(entries: Iterable[Mapping[str, Any]]) -> list[Check]:
    """Build checks from config entries. The ``test`` key names a builder function; the other keys are its arguments."""
    builders = (
        not_null,
        accepted_values,
        accepted_range,
        expression_is_true,
        unique_combination,
    )
    by_name = {builder.__name__: builder for builder in builders}
    return [
        by_name[entry["test"]](**{key: entry[key] for key in entry.keys() - {"test"}})
        for entry in entries
    ]


def with_failed_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Add a ``failed_checks`` column listing the names of the checks that each row fails."""
    failed_names = [
        F.when(check.fails, F.array(F.lit(check.name))).otherwise(F.array())
        for check in checks
    ]
    return df.withColumn(
        "failed_checks", F.concat(F.array().cast("array<string>"), *failed_names)
    )


def split_valid_invalid(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows based on the ``failed_checks`` column."""
    is_valid = F.array_size("failed_checks") == 0
    return checked_df.filter(is_valid).drop("failed_checks"), checked_df.filter(
        ~is_valid
    )


def split_by_checks(
    df: DataFrame, checks: Sequence[RowCheck]
) -> tuple[DataFrame, DataFrame]:
    """Apply the checks and return the valid rows, and the invalid rows with their ``failed_checks``."""
    return split_valid_invalid(with_failed_checks(df, checks))


def failures(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return one row per input row and failed check, identified by ``check_name``."""
    return with_failed_checks(df, checks).select(
        *df.columns, F.explode("failed_checks").alias("check_name")
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``check_name``, ``column_name``, ``n_rows``, ``failures`` and ``passed`` for each check.

    Requires at least one check. ``failures`` is a row count; for a uniqueness check, it includes every row
    of each duplicate key.
    """

    def build_result(check: Check, n_rows: Column, n_failures: Column) -> Column:
        labels = F.lit(check.name).alias("check_name"), F.lit(check.column).alias(
            "column_name"
        )
        return F.struct(
            *labels,
            F.zeroifnull(n_rows).alias("n_rows"),
            F.zeroifnull(n_failures).alias("failures"),
        )

    group_size = F.col("n_rows")
    result_dfs = [
        df.groupBy(*check.columns)
        .agg(F.count("*").alias("n_rows"))
        .agg(
            F.array(
                build_result(
                    check, F.sum(group_size), F.sum(F.when(group_size > 1, group_size))
                )
            ).alias("results")
        )
        for check in checks
        if isinstance(check, UniqueCheck)
    ]
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        failure_flags_df = df.select(
            *[check.fails.alias(check.name) for check in row_checks]
        )
        results = F.array(
            *[
                build_result(check, F.count("*"), F.count_if(check.name))
                for check in row_checks
            ]
        )
        result_dfs.append(failure_flags_df.agg(results.alias("results")))
    return (
        union_all(result_dfs)
        .select(F.inline("results"))
        .withColumn("passed", F.col("failures") == 0)
    )


def abort_on_violations(
    violations_df: DataFrame, rule: Column, table_name: str
) -> None:
    """Raise ``LoadAborted`` if there are any violations, reporting the count, a sample row and the rule it violates."""
    violation = F.struct(
        rule.alias("rule"), F.to_json(F.struct(*violations_df.columns)).alias("row")
    )
    count, sample = violations_df.agg(F.count("*"), F.min(violation)).first()
    if count:
        raise LoadAborted(table_name, sample.rule, count, sample.row)


def gate(df: DataFrame, checks: Sequence[Check], table_name: str) -> None:
    """Validate ``df`` and raise ``LoadAborted`` for ``table_name`` if any check fails."""
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        abort_on_violations(
            split_by_checks(df, row_checks)[1], F.col("failed_checks")[0], table_name
        )
    for check in checks:
        if isinstance(check, UniqueCheck):
            abort_on_violations(check.failing_rows(df), F.lit(check.name), table_name)
