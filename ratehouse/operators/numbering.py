"""Assign consecutive row numbers in sort order without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.frames import checkpoint_and_count


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add row numbers as ``output_col``, ordered by ``order_by`` and starting at ``first``.

    The rows are range-partitioned, sorted and checkpointed, so losing an executor cannot renumber them. Each
    partition is then offset by the row count of the preceding ones, using a lookup with one row per partition.
    """
    sorted_df, _ = checkpoint_and_count(
        df.orderBy(*order_by).withColumns(
            {
                "range_no": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    sizes_df = sorted_df.groupBy("range_no").agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    n_preceding_rows = F.sum("size").over(Window.orderBy("range_no")) - F.col("size")
    offsets_df = sizes_df.select(
        "range_no", (n_preceding_rows - F.col("first_serial")).alias("shift")
    )
    row_number = F.col("serial") + F.col("shift") + first
    return sorted_df.join(F.broadcast(offsets_df), "range_no").select(
        *df.columns, row_number.alias(output_col)
    )
