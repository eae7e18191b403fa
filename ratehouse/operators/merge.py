"""Upserts and other keyed writes. Each reads and rewrites only the table partitions of the incoming rows."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import checkpoint_and_count, lookup_side
from ratehouse.session import shuffle_partitions
from ratehouse.sources.table import PART, PartitionIds, Table

log = logging.getLogger(__name__)

_WRITE_OUTCOMES = ("inserted", "changed", "renewed")
# Assumed for a table's initial write, where counting the partitions is not worth an extra scan.
_DEFAULT_PARTITION_COUNT = 16


@dataclass(frozen=True)
class UpsertReport:
    """Row counts from an upsert. ``outcomes()`` returns the full resulting table with each row's ``outcome``."""

    inserted: int
    changed: int
    renewed: int
    outcomes: Callable[[], DataFrame] = field(repr=False, compare=False)

    @property
    def affected(self) -> int:
        return self.inserted + self.changed + self.renewed


def merge_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    recency: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df`` by key, using one shuffle and no sort. No rows are deleted.

    Adds an ``outcome`` column: ``inserted``, ``changed`` (a column in ``compare_cols`` differs), ``renewed`` or
    ``kept``. ``key_repeated`` flags keys that are duplicated within either input.

    Args:
        recency: if given, an existing row is kept unless the incoming row sorts after it by these columns.
        partition_by: a subset of the keys to repartition by, so a later window over them avoids another shuffle.
    """
    value_cols = [name for name in existing_df.columns if name not in keys]
    union_df = existing_df.withColumn("is_new", F.lit(False)).union(
        incoming_df.select(*existing_df.columns, F.lit(True))
    )
    if partition_by:
        union_df = union_df.repartition(*partition_by)
    sides = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    grouped_df = union_df.groupBy(*keys).agg(
        *[F.count_if(sides[side]).alias(f"n_{side}") for side in sides],
        *[
            F.max(F.when(sides[side], F.col(name))).alias(f"{side}_{name}")
            for side in sides
            for name in value_cols
        ],
    )

    def build_struct(side: str, columns: Sequence[str]) -> Column:
        return F.struct(*[F.col(f"{side}_{name}").alias(name) for name in columns])

    outcome = F.when(F.col("n_old") == 0, "inserted").when(F.col("n_new") == 0, "kept")
    if recency:
        outcome = outcome.when(
            build_struct("new", recency) <= build_struct("old", recency), "kept"
        )
    outcome = outcome.when(
        build_struct("new", compare_cols) == build_struct("old", compare_cols),
        "renewed",
    )

    keep_old = F.col("outcome") == "kept"
    return grouped_df.withColumn("outcome", outcome.otherwise("changed")).select(
        *keys,
        *[
            F.when(keep_old, F.col(f"old_{name}"))
            .otherwise(F.col(f"new_{name}"))
            .alias(name)
            for name in value_cols
        ],
        "outcome",
        (F.greatest("n_old", "n_new") > 1).alias("key_repeated"),
    )


def merge_by_partition(
    table: Table,
    existing_df: DataFrame,
    rows: DataFrame,
    n_partitions: int,
    recency: Sequence[str],
) -> DataFrame:
    """Run ``merge_rows`` for a table, partitioning the result so that the write needs no further shuffle.

    Each table partition is hashed by key into buckets, with enough buckets in total to use the available parallelism.
    """
    spec = table.spec
    compare_cols = [
        name
        for name in table.schema.names
        if name not in (*spec.key, *spec.recency, spec.stamp)
    ]
    n_buckets = math.ceil(shuffle_partitions(table.spark) / n_partitions)
    shuffle_cols = {
        PART: table.part(),
        "bucket": F.pmod(F.xxhash64(*spec.key), F.lit(n_buckets)),
    }
    input_dfs = existing_df.withColumns(shuffle_cols), rows.withColumns(shuffle_cols)
    return merge_rows(
        *input_dfs,
        [*spec.key, *shuffle_cols],
        compare_cols,
        recency,
        partition_by=list(shuffle_cols),
    )


def upsert(
    table: Table,
    rows: DataFrame,
    run_time: datetime | None = None,
    properties: Mapping[str, Any] | None = None,
    by_recency: bool = True,
    parts: PartitionIds = None,
) -> UpsertReport:
    """Atomically upsert ``rows`` into a table by its key, timestamping every row written.

    A duplicate key or a null in a required column aborts the write. ``properties`` are saved in the same commit.
    Disable ``by_recency`` if the incoming rows are known to supersede the existing ones. Passing their partitions as
    ``parts`` saves a scan, and prevents an initial write with many partitions from splitting each into small files.
    """
    spec = table.spec
    if spec.stamp:
        utc_time = (run_time or datetime.now(UTC)).astimezone(UTC).replace(tzinfo=None)
        rows = rows.withColumn(
            spec.stamp, F.lit(utc_time.isoformat()).cast("timestamp_ntz")
        )

    with table.transaction() as txn:
        parts = table.parts_of(rows) if parts is None else parts
        n_partitions = (
            len(parts) if parts else _DEFAULT_PARTITION_COUNT if spec.part_of else 1
        )
        counts = txn.write(
            merge_by_partition(
                table,
                txn.take(parts),
                rows,
                n_partitions,
                spec.recency if by_recency else (),
            ),
            violations={"unique_key": F.col("key_repeated")},
            counts={
                outcome: F.col("outcome") == outcome for outcome in _WRITE_OUTCOMES
            },
            notes=["outcome"],
            clustered=True,
        )
        txn.properties.update(properties or {})

    def read_outcomes() -> DataFrame:
        unchanged_df = table.scan(txn.kept).withColumn("outcome", F.lit("kept"))
        return table.scan(txn.written, notes=["outcome"]).unionByName(unchanged_df)

    report = UpsertReport(
        *[counts[outcome] for outcome in _WRITE_OUTCOMES], read_outcomes
    )
    log.info("%s: %d row(s) affected, %s", spec.name, report.affected, report)
    return report


def insert_missing(
    table: Table, rows: DataFrame, parts: PartitionIds = None, is_bulk: bool = False
) -> int:
    """Append one row per key missing from the table and return the number inserted. Existing rows are unchanged.

    Only the batch's partitions are read, and only existing keys that appear in the batch are shuffled, so small
    batches stay cheap. Both sides go through one aggregation, which, unlike an anti join, deduplicates before the
    shuffle. Passing the batch's partitions as ``parts`` saves a scan. Set ``is_bulk`` if the batch is too large to
    broadcast: filtering the existing keys would shuffle them all anyway, so they go straight into the aggregation.
    """
    keys = list(table.spec.key)
    existing_df = table.read(table.parts_of(rows) if parts is None else parts).select(
        *keys, F.lit(True).alias("is_stored")
    )
    if table.snapshot().segments and not is_bulk:
        existing_df = existing_df.join(
            lookup_side(rows.select(keys).distinct()), keys, "left_semi"
        )
    value_aggs = [
        F.first(name).alias(name) for name in table.schema.names if name not in keys
    ]
    grouped = rows.unionByName(existing_df, allowMissingColumns=True).groupBy(keys)
    return table.append(
        grouped.agg(F.count("is_stored").alias("n_stored"), *value_aggs).filter(
            F.col("n_stored") == 0
        )
    )


def find_new_rows(table: Table, previous_df: DataFrame) -> DataFrame:
    """Return the table's rows whose key is not in ``previous_df``. Null keys compare as equal."""
    key = F.struct(*table.spec.key)
    previous_keys_df = previous_df.select(key.alias("known_key")).distinct()
    return table.read().join(previous_keys_df, key == F.col("known_key"), "left_anti")


def _partition_filter(table: Table, parts: PartitionIds) -> Column:
    return F.lit(True) if parts is None else table.part().isin(list(parts))


def read_groups(
    table: Table, groups_df: DataFrame | None, parts: PartitionIds = None
) -> DataFrame:
    """Read the rows matching ``groups_df``, which must lie in ``parts``. If it is None, read all rows in ``parts``."""
    df = table.read(parts)
    return (
        df.filter(_partition_filter(table, parts))
        if groups_df is None
        else df.join(groups_df, groups_df.columns, "left_semi")
    )


def replace_groups(
    table: Table,
    groups_df: DataFrame | None,
    rows: DataFrame,
    parts: PartitionIds = None,
) -> None:
    """Replace the rows selected by ``read_groups`` with ``rows`` in a single commit."""
    with table.transaction() as txn:
        existing_df = txn.take(parts)
        if groups_df is None:
            retained_df = existing_df.filter(~_partition_filter(table, parts))
        else:
            retained_df = existing_df.join(groups_df, groups_df.columns, "left_anti")
        txn.write(retained_df.unionByName(rows.select(*table.schema.names)))


def _find_changed_partitions(
    table: Table, existing_df: DataFrame, incoming_df: DataFrame
) -> set[int]:
    """Return the partitions where two deduplicated DataFrames differ. Rows are compared only where counts match."""
    union_df = existing_df.withColumn("side", F.lit(-1)).unionByName(
        incoming_df.withColumn("side", F.lit(1))
    )
    count_deltas = dict(union_df.groupBy(table.part()).agg(F.sum("side")).collect())
    changed_partitions = {
        partition for partition in count_deltas if count_deltas[partition]
    }
    if same_count_partitions := count_deltas.keys() - changed_partitions:
        counts_df = (
            union_df.filter(_partition_filter(table, same_count_partitions))
            .groupBy(*incoming_df.columns)
            .count()
        )
        changed_partitions |= table.parts_of(counts_df.filter("count = 1"))
    return changed_partitions


def refresh_groups(
    table: Table,
    groups_df: DataFrame | None,
    rows: DataFrame,
    parts: PartitionIds = None,
) -> None:
    """Like ``replace_groups``, but rewrite only the partitions that changed. ``rows`` must be distinct."""
    if not table.snapshot().parts:
        replace_groups(table, groups_df, rows, parts)
        return
    incoming_df, _ = checkpoint_and_count(rows.select(*table.schema.names))
    if changed_partitions := _find_changed_partitions(
        table, read_groups(table, groups_df, parts), incoming_df
    ):
        replace_groups(
            table,
            groups_df,
            incoming_df.filter(_partition_filter(table, changed_partitions)),
            changed_partitions,
        )
