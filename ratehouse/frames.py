"""Helpers for creating, materializing, repartitioning and broadcasting DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from ratehouse.session import shared_folder, work_folder

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
BROADCAST_FILE_BYTES = 10 << 20
# Spark's file splits are at least 4 MB, so an input below this size per core leaves most cores idle.
_SMALL_BYTES_PER_CORE = 2 << 20


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan, avoiding a separate job."""
    structs = [
        F.struct(
            *[
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, schema)
            ]
        )
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    null_exprs = [
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    After ``withColumns``, Spark inlines a column's expression into every filter that references it. A generator
    acts as an optimization barrier and prevents this.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(columns_struct)))


def with_columns_once_sql(**expressions: str) -> str:
    """Return the equivalent of ``with_columns_once`` as a step in SQL pipe syntax."""
    fields_sql = ", ".join(
        f"{expression} as {name}" for name, expression in expressions.items()
    )
    return f"|> select *, inline(array(struct({fields_sql})))"


def apply_pipe_steps(rows: DataFrame, steps: str) -> DataFrame:
    """Apply steps written in SQL pipe syntax to the DataFrame."""
    return rows.sparkSession.sql(
        "from {rows} " + steps.replace("{", "{{").replace("}", "}}"), rows=rows
    )


def sort_prefix(keys: Sequence[str]) -> Column:
    """Return a hash to use as a leading sort column when the sort only needs to group equal ``keys``.

    Sorting is much faster when the first column has high cardinality, unlike a date or a provider.
    """
    return F.hash(*keys)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _underutilizes_cores(rows: DataFrame) -> bool:
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return _estimate_size_bytes(rows) < n_cores * _SMALL_BYTES_PER_CORE


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if _underutilizes_cores(rows)
        else rows
    )


def repartition_hint(rows: DataFrame) -> str:
    """Return the SQL repartition hint equivalent to ``spread``, or an empty string if none is needed."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return f"/*+ repartition({n_cores}) */" if _underutilizes_cores(rows) else ""


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame to the shared folder, truncating its lineage, and count its rows in the same pass."""
    shared_folder(rows.sparkSession)
    observation = Observation()
    checkpointed_df = rows.observe(
        observation, F.count("*").alias("n_rows")
    ).checkpoint()
    return checkpointed_df, observation.get["n_rows"]


def written(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a large DataFrame in the shared folder as Parquet, which unlike a checkpoint supports pruning."""
    spark = rows.sparkSession
    path = work_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast narrow, fixed-width rows if ``n_rows`` is within the threshold; otherwise the join shuffles."""
    return F.broadcast(rows) if n_rows <= BROADCAST_ROWS else rows


def is_small_dimension(dimension_df: DataFrame) -> bool:
    """Return whether a stored table's total file size is within the broadcast threshold."""
    return _estimate_size_bytes(dimension_df) <= BROADCAST_FILE_BYTES


def broadcast_dimension_if_small(dimension_df: DataFrame) -> DataFrame:
    """Mark a stored dimension for broadcast if it is small; otherwise the join shuffles."""
    return (
        F.broadcast(dimension_df) if is_small_dimension(dimension_df) else dimension_df
    )


def checkpoint_and_check_size(
    rows: DataFrame, max_rows: int = BROADCAST_ROWS
) -> tuple[DataFrame, bool]:
    """Checkpoint the DataFrame and report whether its row count and byte size are within the broadcast thresholds."""
    column_sizes = [
        (
            F.lit(8)
            if isinstance(field.dataType, NumericType)
            else F.zeroifnull(F.octet_length(rows[index].cast("string")))
        )
        for index, field in enumerate(rows.schema)
    ]
    observation = Observation()
    checkpointed_df, n_rows = checkpoint_and_count(
        rows.observe(
            observation, F.zeroifnull(F.sum(sum(column_sizes))).alias("n_bytes")
        )
    )
    return (
        checkpointed_df,
        n_rows <= max_rows and observation.get["n_bytes"] <= BROADCAST_BYTES,
    )


def with_join_hint(rows: DataFrame, is_small: bool) -> DataFrame:
    """Hint a broadcast join if ``is_small``, or else a sort-merge join, in which skewed partitions can be split.

    Intended for the output of ``checkpoint_and_check_size``, or a subset of it.
    """
    return rows.hint("broadcast" if is_small else "merge")


def lookup_side(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it if its measured size is within the thresholds.

    Otherwise both sides use plain shuffles, so adaptive query execution can split skewed partitions.
    """
    return with_join_hint(*checkpoint_and_check_size(rows))
