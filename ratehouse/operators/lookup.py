"""Skew-aware join of a DataFrame to its own per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import BROADCAST_ROWS, lookup_side, checkpoint_and_check_size

ROWS_PER_SALT = 50_000


def join_summaries(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    broadcast_rows: int = BROADCAST_ROWS,
    salt_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join distinct rows to ``summary_df``, which has one row per key with that key's row count in ``n_rows``.

    ``summary_df`` is broadcast if it has at most ``broadcast_rows`` rows and fits the byte limit. Otherwise a salted
    shuffle join is used: each summary row is replicated once per ``salt_rows`` rows of its key, and the key's rows
    are distributed across the replicas.
    """
    summary_df, can_broadcast = checkpoint_and_check_size(summary_df, broadcast_rows)
    if can_broadcast:
        return df.join(F.broadcast(summary_df.drop("n_rows")), list(join_keys), "left")

    counts_df = summary_df.withColumn(
        "n_salts", F.ceil(F.col("n_rows") / salt_rows)
    ).drop("n_rows")
    hot_keys_df = lookup_side(
        counts_df.filter(F.col("n_salts") > 1).select(*join_keys, "n_salts")
    )
    replicas_df = counts_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    ).drop("n_salts")

    # Rows with a null join key never match, so they can be spread across all tasks.
    row_hash = F.xxhash64(*df.columns)
    has_null_key = F.array_contains(
        F.array(*[F.isnull(key) for key in join_keys]), True
    )
    salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("n_salts", F.lit(1)))
    )
    salted_df = (
        df.join(hot_keys_df, list(join_keys), "left")
        .withColumn("salt", salt)
        .drop("n_salts")
    )
    return salted_df.join(replicas_df.hint("merge"), [*join_keys, "salt"], "left").drop(
        "salt"
    )
