"""Import NDJSON exports from another site, loading each file atomically."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import cached, lookup_side
from ratehouse.plans.landing import with_element_counts
from ratehouse.schemas import EXPORT_LINES, IMPORTED, REJECTED_FILES
from ratehouse.sources.inputs import read_input
from ratehouse.sources.ndjson import parse_lines, read_lines
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

_PART_LINES = 1_000


class ImportReport(NamedTuple):
    """Counts of imported rows and rejected files. Rejected files are listed in the ``rejected_files`` table."""

    n_rows: int
    n_rejected_files: int


def load_files(warehouse: Warehouse, lines: DataFrame) -> ImportReport:
    """Parse ``line_text`` and append it to the import table, rejecting any ``file_name`` with an invalid line."""
    with cached(parse_lines(lines).drop("line_text")) as parsed:
        invalid_lines = parsed.filter(~F.col("is_good"))
        rejected_files = lookup_side(
            invalid_lines.groupBy("file_name").agg(F.count("*").alias("n_bad_lines"))
        )
        n_rejected = warehouse[REJECTED_FILES].append(rejected_files)
        valid_lines = parsed.join(rejected_files, "file_name", "left_anti")
        payload = F.when(~F.col("payload").startswith("null"), F.col("payload"))
        report = ImportReport(
            warehouse[IMPORTED].append(valid_lines.withColumn("payload", payload)),
            n_rejected,
        )
    log.info("%s: %s", IMPORTED.name, report)
    return report


def unpack_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the lines as text, partitioned by source file, and read them back.

    Partition directories use a hash of the file name, which may not itself be a valid path. Large files are
    split into parts and written by multiple tasks.
    """
    keyed_lines = lines.withColumn("file_key", F.sha2("file_name", 224))
    # An embedded line feed would split the record. A carriage return is equivalent in JSON and keeps it intact.
    text = F.replace("line_text", F.lit("\n"), F.lit("\r")).alias("line_text")
    chunked_lines = keyed_lines.withColumn(
        "part_no", F.floor(F.col("line_no") / _PART_LINES)
    )
    sorted_lines = chunked_lines.hint(
        "rebalance", "file_key", "part_no"
    ).sortWithinPartitions("file_key", "line_no")
    sorted_lines.select("file_key", text).write.partitionBy("file_key").text(output_dir)

    file_key = F.regexp_extract("file_name", r"file_key=(\w+)/[^/]*$", 1)
    stored = read_lines(lines.sparkSession, output_dir).select(
        file_key.alias("file_key"), "line_text"
    )
    return stored.join(
        lookup_side(keyed_lines.select("file_key", "file_name").distinct()), "file_key"
    ).drop("file_key")


def ndjson_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported files into a new typed table, and return its rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_files(
        warehouse,
        unpack_files(
            read_input(spark, data_dir, EXPORT_LINES), f"{warehouse.root}/incoming"
        ),
    )
    return with_element_counts(warehouse[IMPORTED].read())
