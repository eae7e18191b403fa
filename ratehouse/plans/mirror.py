"""Replicate the raw log to a mirror table via NDJSON, and audit the mirror for drift."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import (
    with_columns_once,
    broadcast_if_small,
    checkpoint_and_count,
    lookup_side,
    spread,
)
from ratehouse.functions.json_text import (
    canonicalize_json,
    prepare_for_json_parsing,
    json_value,
)
from ratehouse.operators.latest import get_high_watermark
from ratehouse.operators.merge import replace_groups
from ratehouse.operators.numbering import with_row_number
from ratehouse.plans.landing import with_element_counts
from ratehouse.schemas import EXPORT, IDS_PER_PARTITION, MIRROR, RAW
from ratehouse.sources.inputs import read_input
from ratehouse.sources.ndjson import format_lines, parse_lines
from ratehouse.sources.table import Table
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def get_id_watermark(mirror: DataFrame) -> int:
    """Return the highest id in the mirror, or 0 if it is empty."""
    return get_high_watermark(mirror, "id", 0)


def filter_above_watermark(raw: DataFrame, watermark: int) -> DataFrame:
    """Return batches with an id above the watermark. Predicate pushdown skips the files below it."""
    return raw.filter(F.col("id") > watermark)


def read_above_watermark(log_table: Table, watermark: int) -> DataFrame:
    """Apply ``filter_above_watermark`` to a log table, pruning partitions below the watermark."""
    partitions = [
        partition
        for partition in log_table.snapshot().parts
        if partition >= watermark // IDS_PER_PARTITION
    ]
    return filter_above_watermark(log_table.read(partitions), watermark)


def read_unsynced_batches(warehouse: Warehouse) -> DataFrame:
    """Read the raw rows above the mirror's watermark."""
    return read_above_watermark(
        warehouse[RAW], get_id_watermark(warehouse[MIRROR].read_last_part())
    )


def export_unsynced(warehouse: Warehouse, in_id_order: bool = False) -> int:
    """Overwrite the export with unsynced rows and return their count. If there are none, keep the previous export.

    With ``in_id_order``, ids ascend across the files in name order. This requires a sort, which syncing does not need.
    """
    unsynced = read_unsynced_batches(warehouse)
    if unsynced.isEmpty():
        return 0
    return warehouse[EXPORT].replace(
        format_lines(unsynced.orderBy("id") if in_id_order else spread(unsynced))
    )


def load_export(warehouse: Warehouse) -> int:
    """Append the export to the mirror, which is created if needed. Any malformed line aborts the whole load."""
    lines = parse_lines(warehouse[EXPORT].read()).drop("line_text")
    with warehouse[MIRROR].transaction() as txn:
        return txn.write(lines, violations={"well_formed_line": ~F.col("is_good")})[
            "n_rows"
        ]


def sync_mirror(warehouse: Warehouse) -> int:
    """Sync the mirror up to the raw log's highest id; return the number of rows synced.

    The watermark is read from the mirror itself, so a failed sync can be rerun without causing gaps or
    duplicates.
    """
    n_synced = load_export(warehouse) if export_unsynced(warehouse) else 0
    log.info("%s: synced %d row(s)", MIRROR.name, n_synced)
    return n_synced


def detect_mirror_drift(raw: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return one row per id and ``finding``: ``pending``, ``lost``, ``foreign``, ``repeated`` or ``altered``.

    Payloads are compared as JSON values. This is expensive, so it runs only for ids that fail a text comparison.
    """
    watermark = get_id_watermark(mirror)
    is_altered = F.col("finding") == "altered"
    text_drift, _ = checkpoint_and_count(
        _compare_row_digests(raw, mirror, watermark, F.col("payload"))
    )

    candidate_ids = lookup_side(text_drift.filter(is_altered).select("id"))
    synced = raw.filter(F.col("id") <= watermark)
    raw_rows, mirror_rows = (
        prepare_for_json_parsing(df.join(candidate_ids, "id", "left_semi"))
        for df in (synced, mirror)
    )
    value_drift = _compare_row_digests(
        raw_rows, mirror_rows, watermark, canonicalize_json("payload")
    )
    return text_drift.filter(~is_altered).union(value_drift.filter(is_altered))


def _compare_row_digests(
    raw: DataFrame, mirror: DataFrame, watermark: int, payload: Column
) -> DataFrame:
    """Detect drift using the given ``payload`` expression. Only a digest of each row is shuffled."""
    digest = F.sha2(
        F.to_json(
            F.struct(F.unix_micros("fetched_at"), "source", F.sha2(payload, 256))
        ),
        256,
    )
    raw_digests = raw.select(
        "id", F.when(F.col("id") <= watermark, digest).otherwise("").alias("original")
    )
    mirror_digests = (
        mirror.select("id", digest.alias("copy"))
        .groupBy("id")
        .agg(
            F.count("*").alias("n_copies"),
            F.min("copy").alias("least"),
            F.max("copy").alias("greatest"),
        )
    )
    expected_digest = F.col("original")
    mismatch = (
        F.when(F.col("id") > watermark, "pending")
        .when(F.isnull("n_copies"), "lost")
        .when(expected_digest.isNull(), "foreign")
        .when(
            (F.col("least") != expected_digest)
            | (F.col("greatest") != expected_digest),
            "altered",
        )
    )
    findings = F.array_compact(
        F.array(mismatch, F.when(F.col("n_copies") > 1, "repeated"))
    )
    return raw_digests.join(mirror_digests, "id", "full").select(
        "id",
        F.explode(findings).alias("finding"),
        F.coalesce("n_copies", F.lit(0)).alias("mirror_rows"),
    )


def repair_mirror(warehouse: Warehouse) -> int:
    """Repair the mirror to match the raw log up to the mirror's watermark; return the number of ids repaired.

    Missing, duplicated and altered ids are recopied, and ids absent from the raw log are deleted. Pending ids are
    left for the next sync. Only affected partitions are rewritten.
    """
    raw = warehouse[RAW].read()
    mirror = warehouse[MIRROR]
    drift = detect_mirror_drift(raw, mirror.read()).filter(
        F.col("finding") != "pending"
    )
    ids, n_ids = checkpoint_and_count(drift.select("id").distinct())
    if n_ids:
        partitions = mirror.parts_of(ids)
        ids = broadcast_if_small(ids, n_ids)
        replace_groups(
            mirror,
            ids,
            warehouse[RAW].read(partitions).join(ids, "id", "left_semi"),
            partitions,
        )
    log.info("%s: mended %d id(s)", MIRROR.name, n_ids)
    return n_ids


def raw_mirror_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a mirror that lags behind the raw log, and return all of its rows."""
    warehouse = Warehouse.scratch(spark, data_dir, RAW, MIRROR)
    sync_mirror(warehouse)
    return with_element_counts(warehouse[MIRROR].read())


def ndjson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the unsynced raw rows, then read the lines back and return them with line numbers."""
    warehouse = Warehouse.scratch(spark, data_dir, RAW, MIRROR)
    export_unsynced(warehouse, in_id_order=True)
    line_numbers = lookup_side(
        with_row_number(
            read_unsynced_batches(warehouse).select("id"), ["id"], "line_no"
        )
    )
    # Elements are only counted, so parse them as the cheapest type regardless of their content.
    line_schema = (
        "struct<id:bigint, fetched_at:string, source:string, payload:array<boolean>>"
    )
    parsed_line = json_value("line_text", line_schema)
    lines = with_columns_once(
        prepare_for_json_parsing(warehouse[EXPORT].read()), line=parsed_line
    ).select(
        "line.id",
        F.col("line.fetched_at").alias("fetched_at_text"),
        "line.source",
        F.array_size("line.payload").alias("n_elements"),
        "line_text",
    )
    numbered = lines.join(line_numbers, "id")
    return numbered.select(
        "id", "line_no", "fetched_at_text", "source", "n_elements", "line_text"
    )


def raw_mirror_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the mirror against the raw log for drift that a watermark-based sync cannot detect."""
    return detect_mirror_drift(
        read_input(spark, data_dir, RAW), read_input(spark, data_dir, MIRROR)
    )


def raw_mirror_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair drift up to the mirror's watermark, and return the mirror."""
    warehouse = Warehouse.scratch(spark, data_dir, RAW, MIRROR)
    repair_mirror(warehouse)
    return warehouse[MIRROR].read()
