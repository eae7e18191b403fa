"""Read-only input tables.

A ``data_dir`` is either a warehouse, or a directory with one ``<table>.parquet`` file or directory per table.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ratehouse.frames import create_empty_df
from ratehouse.schemas import TableSpec
from ratehouse.session import apply_tuning
from ratehouse.sources.files import Folder
from ratehouse.sources.table import Segment, Table


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of a plain Parquet input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def input_segments(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> list[Segment]:
    """Return the segments (data directories) that contain an input table's current rows."""
    table = Table(spark, data_dir, spec)
    if table.exists():
        return table.current_segments()
    return [Segment(Folder(spark, input_path(data_dir, spec.name)).path)]


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table with its declared schema."""
    table = Table(apply_tuning(spark), data_dir, spec)
    return (
        table.read()
        if table.exists()
        else spark.read.schema(spec.columns).parquet(input_path(data_dir, spec.name))
    )


def read_input_if_exists(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist. Other read errors are raised."""
    try:
        return read_input(spark, data_dir, spec)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_empty_df(spark, spec.schema)
