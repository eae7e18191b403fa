"""Reader for the drop folder where a fetcher writes API responses, one complete document per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_drop_folder(
    spark: SparkSession, path: str, source: str, streaming: bool = False
) -> DataFrame:
    """Read each file as an inbox row: ``file_name``, ``received_at`` (modification time), ``source`` and ``body``."""
    # By default, a file stream skips files more than a week older than the newest file it has seen.
    reader = (
        spark.readStream.option("maxFileAge", "36500d") if streaming else spark.read
    )
    return reader.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.lit(source).alias("source"),
        F.col("value").alias("body"),
    )
