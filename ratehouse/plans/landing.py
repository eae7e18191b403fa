"""Land API responses unmodified in the append-only raw log."""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import (
    with_columns_once,
    with_join_hint,
    checkpoint_and_check_size,
)
from ratehouse.functions.json_text import (
    array_length,
    prepare_for_json_parsing,
    is_json,
)
from ratehouse.operators.latest import get_high_watermark
from ratehouse.operators.merge import insert_missing
from ratehouse.operators.numbering import with_row_number
from ratehouse.schemas import (
    IDS_PER_PARTITION,
    INBOX,
    LANDED_NAMES,
    PUBLICATION_ORDER,
    RAW,
    REJECTED_BODIES,
)
from ratehouse.session import alongside
from ratehouse.sources.inputs import read_input
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_RECORDS_PER_PAYLOAD = 1_000

_INDEXED_THROUGH_PROPERTY = "listed_through_part"


def land_files(warehouse: Warehouse, inbox: DataFrame) -> range:
    """Append each new file whose body is a non-empty JSON array as one batch; return the new ids.

    Ids continue the log's sequence, ordered by ``received_at``, then ``file_name``. Empty arrays are skipped and
    non-array bodies are quarantined. The log records file names, so redelivered files are ignored.

    Validation results and row numbers are kept separate from the bodies, which are shuffled only once, to deduplicate.
    """
    body = F.col("body")
    n_elements = F.col("n_elements")
    reason = (
        F.when(body.isNull(), "no_body")
        .when(is_json("body"), "not_array")
        .otherwise("not_json")
    )
    parsed = with_columns_once(
        prepare_for_json_parsing(inbox), n_elements=array_length("body")
    ).filter(~n_elements.eqNullSafe(0))
    validation_results = parsed.select(
        "file_name", "received_at", F.when(n_elements.isNull(), reason).alias("reason")
    )
    files, is_small = checkpoint_and_check_size(
        validation_results.dropDuplicates(["file_name"])
    )

    rejected = inbox.join(
        with_join_hint(files.select("file_name", "reason").dropna(), is_small),
        "file_name",
    )
    with alongside(
        warehouse.spark, lambda: insert_missing(warehouse[REJECTED_BODIES], rejected)
    ):
        valid = files.filter(F.isnull("reason"))
        landed = _find_landed_files(
            warehouse, with_join_hint(valid.select("file_name"), is_small)
        )
        numbered = with_row_number(
            valid.join(landed, "file_name", "left_anti"),
            ["received_at", "file_name"],
            "batch_no",
            0,
        )
        bodies = inbox.dropDuplicates(["file_name"]).withColumns(
            {"fetched_at": F.col("received_at"), "payload": body}
        )
        return _append_batches(
            warehouse, bodies.join(with_join_hint(numbered, is_small), "file_name")
        )


def land_records(
    warehouse: Warehouse,
    records: DataFrame,
    fetched_at: datetime,
    payload_records: int = MAX_RECORDS_PER_PAYLOAD,
) -> range:
    """Append published rates as JSON payloads of bounded size; return the new ids.

    Records are written in publication order, so deduplicating by highest id, then last position, in staging
    keeps the latest publication for each date and pair.
    """
    numbered = with_row_number(records, PUBLICATION_ORDER, "record_no", first=0)
    element = F.struct(
        F.col("source_date").alias("date"),
        F.col("base_currency").alias("base"),
        F.col("target_currency").alias("quote"),
        "rate",
    )
    batch_no = F.call_function("div", F.col("record_no"), F.lit(payload_records))
    sorted_records = F.sort_array(
        F.collect_list(F.struct("record_no", element.alias("element")))
    )
    batches = numbered.groupBy(batch_no.alias("batch_no")).agg(
        F.lit(fetched_at).alias("fetched_at"),
        F.lit(warehouse.settings.provider).alias("source"),
        F.to_json(sorted_records["element"], {"ignoreNullFields": "false"}).alias(
            "payload"
        ),
        F.lit(None).alias("file_name"),
    )
    return _append_batches(warehouse, batches)


def _index_full_id_ranges(warehouse: Warehouse) -> list[int]:
    """Add file names from full, unindexed log partitions to ``landed_names``; return the open partition, if any."""
    name_index = warehouse[LANDED_NAMES]
    partitions = warehouse[RAW].snapshot().parts
    indexed_through = name_index.snapshot().properties.get(
        _INDEXED_THROUGH_PROPERTY, -math.inf
    )
    if unindexed := [
        partition for partition in partitions[:-1] if partition > indexed_through
    ]:
        with name_index.transaction() as txn:
            txn.write(warehouse[RAW].read(unindexed).select("file_name").dropna())
            txn.properties[_INDEXED_THROUGH_PROPERTY] = unindexed[-1]
    return partitions[-1:]


def _find_landed_files(warehouse: Warehouse, file_names: DataFrame) -> DataFrame:
    """Return the given file names already in the log, checking its open partition and the matching index buckets."""
    recent_names = (
        warehouse[RAW].read(_index_full_id_ranges(warehouse)).select("file_name")
    )
    indexed_names = warehouse[LANDED_NAMES].read(
        warehouse[LANDED_NAMES].parts_of(file_names)
    )
    return recent_names.union(indexed_names).join(file_names, "file_name", "left_semi")


def _append_batches(warehouse: Warehouse, batches: DataFrame) -> range:
    """Append batches with the log's next sequential ids and return those ids. ``batch_no`` must start at 0.

    The last id is read inside the transaction, which fails if another writer allocates ids concurrently.
    """
    raw = warehouse[RAW]
    with raw.transaction() as txn:
        first_id = get_high_watermark(raw.read_last_part(), "id", 0) + 1
        n_landed = txn.write(batches.withColumn("id", F.col("batch_no") + first_id))[
            "n_rows"
        ]
    log.info("%s: landed %d batch(es) from id %d", RAW.name, n_landed, first_id)
    return range(first_id, first_id + n_landed)


def read_batches(warehouse: Warehouse, ids: range) -> DataFrame:
    """Read the raw batches with the given ids, pruning earlier partitions."""
    raw = warehouse[RAW]
    partitions = [
        partition
        for partition in raw.snapshot().parts
        if partition >= ids.start // IDS_PER_PARTITION
    ]
    return raw.read(partitions).filter(F.col("id").between(ids.start, ids.stop - 1))


def with_element_counts(batches: DataFrame) -> DataFrame:
    """Add ``n_elements``: the payload's array length, or null if it is not an array."""
    return prepare_for_json_parsing(batches).withColumn(
        "n_elements", array_length("payload")
    )


def raw_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the inbox in the raw log and return the new batches."""
    warehouse = Warehouse.scratch(spark, data_dir, RAW)
    landed = read_batches(
        warehouse, land_files(warehouse, read_input(spark, data_dir, INBOX))
    )
    return with_element_counts(
        landed.select("id", "file_name", "fetched_at", "source", "payload")
    )
