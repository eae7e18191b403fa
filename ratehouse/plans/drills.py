"""Fault injection: simulate failures and aborted loads on a scratch warehouse to verify that a rerun recovers."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.errors import LoadAborted
from ratehouse.frames import union_all, written
from ratehouse.operators.checks import abort_on_violations
from ratehouse.plans.daily import Feed, provider_feed, run_daily
from ratehouse.plans.landing import land_files, with_element_counts
from ratehouse.plans.mirror import sync_mirror
from ratehouse.plans.staging import STAGING_VIEW, define_staging_view, load_staging
from ratehouse.plans.star import METRICS_VIEW, define_metrics_view, load_fact
from ratehouse.schemas import (
    DIM_CURRENCY,
    EXPORT,
    FACT,
    INBOX,
    MIRROR,
    PAIR,
    PROVIDER_RATES,
    RAW,
    STAGING,
    TableSpec,
)
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

CommitHooks = list[Callable[[], None]]


class InjectedFailure(Exception):
    """Raised from a commit hook to simulate a job failure."""


class FailureNotTriggered(Exception):
    """Raised when a job finishes without reaching the commit at which it was meant to fail."""


@contextmanager
def stopping_at(commit_hooks: CommitHooks) -> Iterator[None]:
    """Abort the block at a table's ``before_commit`` or ``after_commit`` hook; raise if it is never reached."""

    def raise_failure() -> None:
        raise InjectedFailure

    commit_hooks.append(raise_failure)
    try:
        yield
    except InjectedFailure:
        return
    finally:
        commit_hooks.remove(raise_failure)
    raise FailureNotTriggered


def inject_failures(
    job: Callable[[], object], failure_points: Mapping[str, CommitHooks]
) -> Iterator[str]:
    """Run a job once per failure point, yielding the point's name after each run that triggers it.

    A job with nothing to write never reaches that commit, so it runs to completion and a warning is logged.
    """
    for name, commit_hooks in failure_points.items():
        try:
            with stopping_at(commit_hooks):
                job()
        except FailureNotTriggered:
            log.warning("the job had nothing to write and was not stopped %s", name)
        else:
            yield name


def inject_daily_run_failures(warehouse: Warehouse, feed: Feed) -> Iterator[str]:
    """Fail one daily run after landing, one after staging and one during the fact write."""
    failure_points = {
        "after landing": warehouse[RAW].after_commit,
        "after staging": warehouse[STAGING].after_commit,
        "during the fact write": warehouse[FACT].before_commit,
    }
    return inject_failures(lambda: run_daily(warehouse, feed), failure_points)


def inject_sync_failures(warehouse: Warehouse) -> Iterator[str]:
    """Fail one sync after its export, one during its load and one before its report."""
    failure_points = {
        "after the export": warehouse[EXPORT].after_commit,
        "during the load": warehouse[MIRROR].before_commit,
        "before the report": warehouse[MIRROR].after_commit,
    }
    return inject_failures(lambda: sync_mirror(warehouse), failure_points)


def _require_unique_ids(warehouse: Warehouse) -> None:
    id_counts = warehouse[MIRROR].read().groupBy("id").count()
    violations = (
        warehouse[RAW]
        .read()
        .select("id")
        .join(id_counts, "id", "left")
        .filter("count is distinct from 1")
    )
    abort_on_violations(violations, F.lit("mirrored_once"), MIRROR.name)


def daily_ingest_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fail the daily run at three steps, rerun it, check that each id is mirrored once, and return the fact table."""
    warehouse = Warehouse.scratch(
        spark, data_dir, STAGING, FACT, DIM_CURRENCY, settings=settings
    )
    feed = provider_feed(read_input(spark, data_dir, PROVIDER_RATES))
    log.info("stopped %s", list(inject_daily_run_failures(warehouse, feed)))
    run_daily(warehouse, feed)
    _require_unique_ids(warehouse)
    return warehouse[FACT].read().drop("refreshed_at")


def raw_mirror_sync_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail an initial sync at three steps, rerun it to completion, and return the mirror."""
    warehouse = Warehouse.scratch(spark, data_dir, RAW)
    log.info("stopped %s", list(inject_sync_failures(warehouse)))
    sync_mirror(warehouse)
    return with_element_counts(warehouse[MIRROR].read())


def views_across_writers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise both views per pair before another writer's loads, after they abort, and after they commit."""
    reader = Warehouse.scratch(
        spark, data_dir, RAW, STAGING, FACT, DIM_CURRENCY, settings=settings
    )
    define_staging_view(reader)
    define_metrics_view(reader)

    def snapshot_views(phase: str) -> DataFrame:
        summaries = (
            spark.table(view)
            .groupBy(
                F.lit(name).alias("view_name"), F.lit(phase).alias("moment"), *PAIR
            )
            .agg(
                F.count("*").alias("n_rows"),
                F.max("source_date").alias("last_date"),
                (F.sum("rate").cast("double") / F.count("*")).alias("mean_rate"),
            )
            for name, view in {"staging": STAGING_VIEW, "metrics": METRICS_VIEW}.items()
        )
        return written(union_all(summaries), f"views-{phase}")

    writer = Warehouse(spark, reader.root, settings)
    inbox = read_input(spark, data_dir, INBOX)
    loads = {RAW: lambda: land_files(writer, inbox), FACT: lambda: load_fact(writer)}
    snapshots = [snapshot_views("before")]
    for spec, load in loads.items():
        log.info(
            "stopped %s",
            list(
                inject_failures(
                    load, {f"before committing {spec.name}": writer[spec].before_commit}
                )
            ),
        )
    snapshots.append(snapshot_views("aborted"))
    for load in loads.values():
        load()
    return union_all([*snapshots, snapshot_views("committed")])


def strict_load_abort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the staging and fact loads in strict mode, retry the fact load skipping invalid rows, and report each."""

    def try_load(
        name: str, target: TableSpec, load: Callable[..., object], strict: bool
    ) -> DataFrame:
        warehouse = Warehouse.scratch(
            spark, data_dir, RAW, STAGING, FACT, DIM_CURRENCY, settings=settings
        )
        before_load = warehouse[target].read()
        try:
            load(warehouse, strict=strict)
            n_violations = 0
        except LoadAborted as exc:
            n_violations = exc.n_offenders
        rows_after = warehouse[target].read().agg(F.count("*").alias("rows_after"))
        return rows_after.select(
            F.lit(name).alias("load_name"),
            F.lit(n_violations).cast("bigint").alias("n_offenders"),
            F.lit(n_violations == 0).alias("committed"),
            before_load.agg(F.count("*")).scalar().alias("rows_before"),
            "rows_after",
        )

    return union_all(
        [
            try_load("staging", STAGING, load_staging, strict=True),
            try_load("fact", FACT, load_fact, strict=True),
            try_load("fact_retry", FACT, load_fact, strict=False),
        ]
    )
