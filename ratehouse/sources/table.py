"""File-based tables with atomic writes.

Spark writes each change to a new directory under ``data/``. The change takes effect when a small manifest under
``commits/`` lists that directory, so readers see either the old snapshot or the new one, and a job can validate
its output before it becomes visible. Data directories are immutable and never deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratehouse.errors import ConcurrentWrite, LoadAborted
from ratehouse.frames import create_empty_df
from ratehouse.schemas import TableSpec
from ratehouse.sources.files import Folder

PartitionIds = Collection[int] | None
"""Values of a table's ``part_of`` partition expression, or None for all partitions."""

COMMITS = "commits"
DATA = "data"
WRITE = "write_id"
PART = "part"

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Segment(NamedTuple):
    """A directory of data files, relative to the table root. If ``part`` is None, it may span any partitions."""

    path: str
    part: int | None = None

    def overlaps(self, partition_ids: PartitionIds) -> bool:
        return partition_ids is None or self.part is None or self.part in partition_ids


@dataclass(frozen=True)
class Snapshot:
    """A committed state of a table. Version 0 means the table does not exist yet."""

    version: int = 0
    segments: tuple[Segment, ...] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)

    @property
    def parts(self) -> list[int]:
        """The ids of the partitions that have their own segments, in ascending order."""
        return sorted({segment.part for segment in self.segments} - {None})


def _commit_path(version: int) -> str:
    return f"{COMMITS}/{version:012d}.json"


class Table:
    """A table defined by ``spec`` and stored at ``<root>/<spec.name>``. If never written, it reads as empty.

    ``before_commit`` hooks can abort a write by raising; ``after_commit`` hooks run once it is committed.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, f"{root}/{spec.name}")
        self.before_commit: list[Callable[[], None]] = []
        self.after_commit: list[Callable[[], None]] = []
        self._seen = Snapshot()

    @cached_property
    def schema(self) -> StructType:
        return self.spec.schema

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, so it can be found without listing the commits."""
        version, step = self._seen.version, 1
        while step:
            if self.folder.exists(_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._seen.version:
            self._seen = self._snapshot_at(version)
        return self._seen

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.snapshot().version > 0

    def read(self, partition_ids: PartitionIds = None) -> DataFrame:
        """Read the latest snapshot, pruning segments that cannot contain rows from ``partition_ids``, if given."""
        return self.scan(
            [
                segment
                for segment in self.snapshot().segments
                if segment.overlaps(partition_ids)
            ]
        )

    def read_last_part(self) -> DataFrame:
        """Read the segments that overlap the last partition, which holds the latest date or highest id."""
        return self.read(self.snapshot().parts[-1:])

    def scan(self, segments: Sequence[Segment], notes: Sequence[str] = ()) -> DataFrame:
        """Read the given segments, with the declared columns plus any extra string columns named in ``notes``."""
        schema = StructType(
            [*self.schema, *[StructField(name, StringType()) for name in notes]]
        )
        if not segments:
            return create_empty_df(self.spark, schema)
        paths = [self.folder.locate(segment.path) for segment in segments]
        return self.spark.read.load(
            paths, self.spec.file_format, schema, recursiveFileLookup=True
        )

    def part(self) -> Column:
        """Return the partition id expression, which is null for an unpartitioned table."""
        return F.expr(self.spec.part_of or "null").cast("long")

    def parts_of(self, df: DataFrame) -> PartitionIds:
        """Return the partition ids in ``df``, or None if the table has no partitioned segments to prune."""
        return (
            set(df.agg(F.collect_set(self.part())).first()[0])
            if self.snapshot().parts
            else None
        )

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        base = self.snapshot()
        txn = Transaction(self, base)
        yield txn
        updated = Snapshot(base.version + 1, (*txn.kept, *txn.written), txn.properties)
        if base.version == 0 or (updated.segments, updated.properties) != (
            base.segments,
            base.properties,
        ):
            self._commit(updated)

    def create(self, starting_from: Sequence[Segment] = ()) -> None:
        """Create the table if it does not exist, either empty or backed by existing files, which stay read-only."""
        if not self.exists():
            self._commit(Snapshot(1, tuple(starting_from)))

    def append(self, df: DataFrame) -> int:
        """Append ``df``, creating the table if needed, and return the number of rows written."""
        with self.transaction() as txn:
            return txn.write(df)["n_rows"]

    def replace(
        self, df: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> int:
        """Overwrite the table with ``df`` and return the row count. ``properties`` are set in the same commit."""
        with self.transaction() as txn:
            txn.take()
            txn.properties.update(properties or {})
            return txn.write(df)["n_rows"]

    def current_segments(self) -> list[Segment]:
        """Return the current segments with full paths, for other tables and tools that read the files directly."""
        return [
            Segment(self.folder.locate(path), partition_id)
            for path, partition_id in self.snapshot().segments
        ]

    def _snapshot_at(self, version: int) -> Snapshot:
        manifest = json.loads(self.folder.read_text(_commit_path(version)))
        return Snapshot(
            version,
            tuple(Segment(*segment) for segment in manifest["segments"]),
            manifest["properties"],
        )

    def _commit(self, snapshot: Snapshot) -> None:
        for hook in self.before_commit:
            hook()
        try:
            self.folder.publish(
                _commit_path(snapshot.version), json.dumps(vars(snapshot)).encode()
            )
        except FileExistsError as error:
            raise ConcurrentWrite(
                f"{self.spec.name} changed during this write; run it again"
            ) from error
        for callback in self.after_commit:
            callback()


class Transaction:
    """Uncommitted changes to a table. ``properties`` are committed atomically with the data."""

    def __init__(self, table: Table, start: Snapshot):
        self.table = table
        self.kept = list(start.segments)
        self.written: list[Segment] = []
        self.properties = dict(start.properties)

    def take(self, partition_ids: PartitionIds = None) -> DataFrame:
        """Remove the segments that overlap ``partition_ids`` from the table and return their rows for rewriting."""
        removed_segments = [
            segment for segment in self.kept if segment.overlaps(partition_ids)
        ]
        self.kept = [
            segment for segment in self.kept if not segment.overlaps(partition_ids)
        ]
        return self.table.scan(removed_segments)

    def write(
        self,
        df: DataFrame,
        violations: Mapping[str, Column] | None = None,
        counts: Mapping[str, Column] | None = None,
        notes: Sequence[str] = (),
        clustered: bool = False,
    ) -> dict[str, int]:
        """Write ``df`` to a new directory, validating and counting its rows in the same pass.

        Args:
            violations: conditions by rule name that abort the write if any row matches, on top of ``not null`` checks.
            counts: conditions by metric name; the result holds the matching row count for each, plus ``n_rows``.
            notes: extra string columns to store, which are hidden from regular reads.
            clustered: whether each task already holds rows from only a few partitions, so no shuffle is needed.
        """
        table, spec = self.table, self.table.spec
        required_columns = [
            column.name for column in table.schema if not column.nullable
        ]
        rules = {
            f"{name}_not_null": F.isnull(name) for name in required_columns
        } | dict(violations or {})
        output_columns = [
            F.col(column.name).cast(column.dataType) for column in table.schema
        ]
        partition_columns = [PART] if spec.part_of else []
        if partition_columns:
            df = df.withColumn(PART, table.part())
            # Rebalancing produces a few evenly sized files per partition and splits oversized partitions.
            df = (
                df
                if clustered or spec.arrives_clustered
                else df.hint("rebalance", PART)
            )

        observation = Observation()
        conditions = {"n_rows": F.lit(True), **(counts or {}), **rules}
        df = df.observe(
            observation,
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        path = f"{DATA}/{WRITE}={uuid.uuid4()}"
        writer = df.select(*output_columns, *notes, *partition_columns).write.options(
            **_NO_SUCCESS_MARKER
        )
        writer.save(
            table.folder.locate(path), spec.file_format, partitionBy=partition_columns
        )

        metrics = observation.get
        for rule, is_violation in rules.items():
            if metrics[rule]:
                sample_json = F.to_json(F.struct(*(spec.key or table.schema.names)))
                raise LoadAborted(
                    spec.name,
                    rule,
                    metrics[rule],
                    df.filter(is_violation).select(sample_json).first()[0],
                )
        if partition_columns:
            partition_dirs = [
                name for name in table.folder.names(path) if name.startswith(PART)
            ]
            self.written += [
                Segment(f"{path}/{name}", int(name.partition("=")[2]))
                for name in partition_dirs
            ]
        elif metrics["n_rows"]:
            self.written.append(Segment(path))
        return metrics
