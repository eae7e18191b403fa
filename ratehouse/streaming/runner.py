"""Run a load on each micro-batch of a stream or of a stored table replayed as a stream."""

import math
import os.path
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratehouse.schemas import TableSpec
from ratehouse.sources.inputs import input_segments, read_input
from ratehouse.warehouse import Warehouse

_SINGLE_TRIGGER_INTERVAL = "36500 days"
_POLL_SECONDS = 0.02


def _build_glob_pattern(paths: Sequence[str]) -> str:
    """Build a single glob pattern that matches exactly the given files or directories."""
    parent = os.path.commonprefix(paths).rpartition("/")[0] + "/"
    return parent + "{" + ",".join(path.removeprefix(parent) for path in paths) + "}"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch to a warehouse.

    Spark reprocesses a batch after a failure, so ``apply_batch`` must be idempotent. Jobs keep their state
    in warehouse tables and use no watermark, because late rows must never be dropped.
    """

    name: str
    apply_batch: Callable[[Warehouse, DataFrame], object]

    def start(
        self, warehouse: Warehouse, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the job's checkpoint. Without an ``interval``, the query ends once it has caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply_batch(warehouse, batch_df)
            )
            .option(
                "checkpointLocation", f"{warehouse.root}/stream_checkpoints/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def step(self, warehouse: Warehouse, stream_df: DataFrame) -> None:
        """Process the next micro-batch, and stop once it is committed."""
        query = self.start(warehouse, stream_df, _SINGLE_TRIGGER_INTERVAL)
        try:
            while query.lastProgress is None and not query.awaitTermination(
                _POLL_SECONDS
            ):
                pass
        finally:
            query.stop()

    def drain(self, warehouse: Warehouse, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(warehouse, stream_df).awaitTermination()

    def replay(
        self, warehouse: Warehouse, data_dir: str, spec: TableSpec, n_batches: int = 3
    ) -> None:
        """Replay an input table in place as a stream of ``n_batches`` micro-batches, or slightly more.

        The job must not have run against this warehouse before. Each stream is stopped after its first batch and
        resumed from its checkpoint. Batches contain whole files, so ``ceil(n_batches / n_files)`` streams are needed,
        each filtered to one hash bucket of the rows.
        """
        spark = warehouse.spark
        input_df = read_input(spark, data_dir, spec)
        if not (n_files := len(input_df.inputFiles())):
            return
        reader = spark.readStream.schema(input_df.schema).option(
            "maxFilesPerTrigger", max(1, n_files // n_batches)
        )
        pattern = _build_glob_pattern(
            [segment.path for segment in input_segments(spark, data_dir, spec)]
        )
        stream_df = reader.option("maxFileAge", "36500d").parquet(
            pattern, recursiveFileLookup=True
        )

        n_buckets = math.ceil(n_batches / n_files)
        for bucket in range(n_buckets):
            job = replace(self, name=f"{self.name}_{bucket}")
            bucket_df = stream_df.filter(
                F.pmod(F.xxhash64(input_df.columns[0]), F.lit(n_buckets)) == bucket
            )
            job.step(warehouse, bucket_df)
            job.drain(warehouse, bucket_df)
