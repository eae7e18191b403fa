"""Corpus table readers and helpers for keying and filtering their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import lookup_side, spread
from ratehouse.session import apply_tuning
from ratehouse.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return apply_tuning(spark).read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, partitioned to use every core even if the table is a single small file."""
    return spread(read_table(spark, data_dir, "documents"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a non-null composite key that distinguishes documents with null or reused ids. Duplicate rows share it."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def key_texts_by_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` with ``row_key`` as ``doc_id``, so an operator's results can be joined back to source rows."""
    return docs.select(row_key().alias("doc_id"), "text")


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, listed: bool) -> DataFrame:
    """Keep documents whose ``row_key`` appears in ``keys.doc_id``, or drop them if ``listed`` is false.

    The keys are counted first. As long as they are small enough to broadcast, no text is shuffled.
    """
    temp_key_col = "key" + "_" * max(map(len, docs.columns))
    lookup = lookup_side(keys.select(F.col("doc_id").alias(temp_key_col)))
    return docs.join(
        lookup, row_key() == F.col(temp_key_col), "left_semi" if listed else "left_anti"
    )
