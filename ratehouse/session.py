"""Spark session setup and the shared directory for intermediate job results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TUNING = {
    # Rates compress to a few bytes per row but are expensive to window and merge. With Spark's 1 MB minimum, a small
    # shuffle would be read by a single task. Large shuffles are not affected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Let AQE coalesce cached shuffles by data size too, instead of keeping the configured partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # Spark sends a plan description to its listeners after every stage. Simple mode is much faster to generate.
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregation zeroes a full memory page first, by default up to 64 MB even for a few rows.
    "spark.buffer.pageSize": "4m",
    # Loads cache rows for only two or three actions, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Streams checkpoint in every micro-batch. Delete each checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load generates more classes than the default codegen cache holds, so streams would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream runs in a cloned session, which shares generated classes only if artifact isolation is disabled.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column takes longer than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def set_if_unset(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each config default that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply the library's tuning defaults to a session without overriding existing settings."""
    set_if_unset(spark, _TUNING)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, a proxy for the session's expected data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``conf`` overrides the defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("ratehouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    if _is_local(spark):
        set_if_unset(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return apply_tuning(spark)


@contextmanager
def alongside(spark: SparkSession, job: Callable[[], object]) -> Iterator[None]:
    """Run a small job in a background thread during the ``with`` block.

    The block must not depend on the job. Any exception from the job is raised at the end of the block.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        yield
        future.result()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared directory for one run of ``job``."""
    return f"{shared_folder(spark)}/ratehouse/{job}-{uuid.uuid4().hex}"
