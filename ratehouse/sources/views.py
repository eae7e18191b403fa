"""Named views that always reflect a table's latest commit, regardless of the writer.

A view created from a DataFrame is pinned to the files present at creation. A view defined in SQL is re-resolved on
every read, so these views use SQL and look up the table's committed directories with a subquery.
"""

from collections.abc import Sequence
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ratehouse.schemas import TableSpec
from ratehouse.sources.files import Folder
from ratehouse.sources.inputs import input_path
from ratehouse.sources.table import COMMITS, DATA, PART, WRITE, Table
from ratehouse.warehouse import Warehouse


def _quote_path(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"


def _ensure_schema_file(table: Table) -> None:
    """Ensure the table has an empty Parquet file, since SQL cannot read a directory whose schema it cannot infer."""
    table.create()
    schema_path = f"{DATA}/{WRITE}=none/{f'{PART}=0/' if table.spec.part_of else ''}columns.parquet"
    if not table.folder.exists(schema_path):
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_schema(table.schema).empty_table(), buffer)
        with suppress(FileExistsError):
            table.folder.publish(schema_path, buffer.getvalue().to_pybytes())


def _committed_rows_sql(table: Table, columns: Sequence[str]) -> str:
    """Build a query that reads the latest commit as of execution time. Create the table if it is missing.

    The directory filter uses partition columns, so superseded and aborted writes are listed but not read.
    The commits appear first in the query so that they are listed before the directories they reference.
    """
    _ensure_schema_file(table)
    segment_expr = f"'{DATA}/{WRITE}=' || {WRITE}" + (
        f" || '/{PART}=' || {PART}" if table.spec.part_of else ""
    )
    segment_exprs_by_path = {table.folder.locate(DATA): segment_expr}
    for path, _ in table.snapshot().segments:
        if not path.startswith(f"{DATA}/"):
            segment_exprs_by_path[path] = (
                "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
            )
    scans = [
        f"select {', '.join(columns)} from parquet.{_quote_path(path)} where array_contains((table committed), {expr})"
        for path, expr in segment_exprs_by_path.items()
    ]
    return f"""
        with committed as (
            select transform(from_json(value, 'segments array<array<string>>').segments, segment -> segment[0])
            from (
                select value from text.{_quote_path(table.folder.locate(COMMITS))} with (pathGlobFilter = '*.json')
                order by _metadata.file_name desc limit 1))
        {" union all ".join(scans)}"""


def current_rows_sql(
    warehouse: Warehouse, spec: TableSpec, columns: Sequence[str]
) -> str:
    """Build a query for a warehouse table's current rows, or for plain Parquet stored in place of the table."""
    table = warehouse[spec]
    parquet_path = input_path(warehouse.root, spec.name)
    if not table.exists() and Folder(warehouse.spark, parquet_path).exists(""):
        return f"select {', '.join(columns)} from parquet.{_quote_path(parquet_path)}"
    return _committed_rows_sql(table, columns)


def create_view(spark: SparkSession, name: str, query: str) -> str:
    """Create or replace a temporary view and return its name."""
    spark.sql(f"create or replace temporary view {name} as {query}")
    return name
