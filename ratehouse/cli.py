"""Command-line interface. See ``python -m ratehouse --help``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratehouse.errors import LoadAborted
from ratehouse.operators import checks
from ratehouse.plans.backfill import backfill
from ratehouse.plans.bootstrap import bootstrap
from ratehouse.plans.constraints import validate_constraints
from ratehouse.plans.daily import Feed, file_feed, provider_feed, run_daily
from ratehouse.plans.imports import load_files
from ratehouse.plans.incremental import run_incremental
from ratehouse.plans.mirror import repair_mirror, sync_mirror
from ratehouse.plans.wide import (
    QualityGate,
    build_wide,
    check_models,
    check_stored_wide,
)
from ratehouse.schemas import MIRROR, PROVIDER_RATES, RAW
from ratehouse.session import build_session
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.drop_folder import read_drop_folder
from ratehouse.sources.ndjson import read_lines
from ratehouse.streaming.loads import LANDING
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def _find_query(dotted_name: str) -> Callable[..., DataFrame]:
    try:
        query = pkgutil.resolve_name(f"ratehouse.{dotted_name}")
    except (AttributeError, ValueError):
        query = None
    if not inspect.isfunction(query) or list(inspect.signature(query).parameters)[
        :2
    ] != ["spark", "data_dir"]:
        raise argparse.ArgumentTypeError(
            f"{dotted_name} is not a query; the README lists them"
        )
    return query


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratehouse", description="Run the exchange-rate warehouse's jobs."
    )
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="default: today"
    )
    parser.add_argument("--provider", default=DEFAULT_SETTINGS.provider)
    parser.add_argument("--base", default=DEFAULT_SETTINGS.base)
    parser.add_argument(
        "--quotes",
        default=",".join(DEFAULT_SETTINGS.quotes),
        help="comma-separated currency codes",
    )
    parser.add_argument(
        "--guard-watermark",
        action="store_true",
        help="start requests before any future dates",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_parser(name: str, help_text: str) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(name, help=help_text)
        job_parser.add_argument("warehouse", help="the warehouse's folder")
        return job_parser

    add_job_parser("bootstrap", "create missing tables and fill the dimensions")

    daily_parser = add_job_parser(
        "daily", "land, stage, load the fact table and sync the mirror"
    )
    feed_group = daily_parser.add_mutually_exclusive_group(required=True)
    feed_group.add_argument("--inbox", help="a folder of fetched JSON answers")
    feed_group.add_argument(
        "--published", help="a Parquet table of published rates to request from"
    )
    mode_group = daily_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict",
        action="store_true",
        help="abort on bad rows instead of quarantining them",
    )
    mode_group.add_argument(
        "--incremental",
        action="store_true",
        help="load only the new batches, not the whole log",
    )

    land_parser = add_job_parser("land", "land a drop folder's new files as a stream")
    land_parser.add_argument("inbox")
    land_parser.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    add_job_parser(
        "backfill", "load the missed and revised rates behind the date watermark"
    ).add_argument("published")

    sync_parser = add_job_parser("sync", "copy new raw rows to the mirror")
    sync_parser.add_argument("--repair", action="store_true", help="mend drift first")
    add_job_parser("import", "load newline-delimited JSON exports").add_argument(
        "files"
    )

    build_parser = add_job_parser("build", "rebuild the wide table")
    test_parser = add_job_parser("test", "run the data tests, rebuilding nothing")
    build_parser.add_argument(
        "--gate",
        choices=[gate.value for gate in QualityGate],
        default=QualityGate.OPEN.value,
    )
    test_parser.add_argument(
        "--suites",
        type=Path,
        help="a JSON file of named lists of checks for the stored wide table",
    )
    for job_parser in (build_parser, test_parser):
        job_parser.add_argument(
            "--from-mirror",
            dest="log_table",
            action="store_const",
            const=MIRROR,
            default=RAW,
        )

    add_job_parser("audit", "test the stored tables against their declared constraints")

    query_parser = subparsers.add_parser(
        "query", help="run a query over a warehouse or a folder of Parquet tables"
    )
    query_parser.add_argument(
        "function", type=_find_query, help="such as analytics.trends.series_gaps"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; default: show its first rows",
    )
    return parser


def _read_provider_rates(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return warehouse.spark.read.schema(PROVIDER_RATES.columns).parquet(args.published)


def _build_feed(warehouse: Warehouse, args: argparse.Namespace) -> Feed:
    if args.inbox:
        return file_feed(
            read_drop_folder(warehouse.spark, args.inbox, warehouse.settings.provider)
        )
    return provider_feed(_read_provider_rates(warehouse, args))


def _run_quality_checks(
    warehouse: Warehouse, args: argparse.Namespace
) -> dict[str, bool]:
    if not args.suites:
        return check_models(warehouse, args.log_table)
    suites = json.loads(args.suites.read_text())
    return check_stored_wide(
        warehouse,
        {
            name: checks.from_config(check_configs)
            for name, check_configs in suites.items()
        },
    )


def _run_job(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run one warehouse command. Return False if it completed but found invalid data."""
    spark = warehouse.spark
    source = warehouse.settings.provider
    match args.command:
        case "bootstrap":
            bootstrap(warehouse)
        case "daily":
            feed = _build_feed(warehouse, args)
            run_pipeline = (
                run_incremental
                if args.incremental
                else partial(run_daily, strict=args.strict)
            )
            log.info("%s", run_pipeline(warehouse, feed))
        case "land":
            stream_df = read_drop_folder(spark, args.inbox, source, streaming=True)
            LANDING.start(warehouse, stream_df, args.every).awaitTermination()
        case "backfill":
            backfill(warehouse, _read_provider_rates(warehouse, args))
        case "sync":
            if args.repair:
                repair_mirror(warehouse)
            sync_mirror(warehouse)
        case "import":
            return not load_files(
                warehouse, read_lines(spark, args.files)
            ).n_rejected_files
        case "build":
            build_wide(warehouse, QualityGate(args.gate), args.log_table)
        case "test":
            return all(_run_quality_checks(warehouse, args).values())
        case "audit":
            return validate_constraints(warehouse)
    return True


def _run_query(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    query_kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(args.function).parameters
        else {}
    )
    result_df = args.function(spark, args.data_dir, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if a load was rejected or a data quality check failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratehouse").setLevel(logging.INFO)
    quotes = tuple(args.quotes.split(","))
    settings = Settings(
        args.run_date,
        args.provider,
        args.base,
        quotes,
        guard_watermark=args.guard_watermark,
    )
    spark = build_session()
    try:
        if args.command == "query":
            _run_query(spark, settings, args)
            return 0
        return 0 if _run_job(Warehouse(spark, args.warehouse, settings), args) else 1
    except LoadAborted as error:
        log.error("%s", error)
        return 1
