"""Find the wide table partitions needed to recompute the rolling metrics around changed rates.

Window frames are row-based, so they span more dates for a pair with gaps. The range is determined from row counts
per pair and month. Months near the changes are counted first, and a bucket's other months only if those have too
few rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.operators.rolling import LOOKBACK_ROWS, cumulative_window
from ratehouse.schemas import PAIR, PAIR_BUCKETS
from ratehouse.sources.table import PartitionIds, Table

# Two months of weekdays exceed one window frame. A bucket's partition ID increases by PAIR_BUCKETS each month.
_NEARBY_PARTITION_RANGE = 2 * PAIR_BUCKETS
_DIRECTIONS = (-1, 1)


def _probe_partitions(
    table: Table, partitions: set[int], changes_df: DataFrame
) -> tuple[set[int], set[tuple[int, int]]]:
    """Return the ``partitions`` within one window frame of a change.

    Also returns a ``(partition, direction)`` tuple wherever a changed partition has too few nearby rows.
    """
    union_df = table.read(partitions).select(
        *PAIR, table.part().alias("part"), F.lit(False).alias("changed")
    )
    union_df = union_df.union(changes_df.select(*PAIR, table.part(), F.lit(True)))
    partition = F.col("part")
    changed = F.col("changed")
    n_stored = F.col("n_stored")
    counts_df = union_df.groupBy(*PAIR, partition).agg(
        F.count_if(~changed).alias("n_stored"), F.max(changed).alias("changed")
    )

    def build_probe_columns(direction: int) -> list[Column]:
        window = Window.partitionBy(*PAIR).orderBy(partition * direction)
        running_total = F.sum(n_stored).over(cumulative_window(window))
        n_between = (
            running_total
            - n_stored
            - F.max(F.when(changed, running_total)).over(cumulative_window(window))
        )
        n_nearby = F.zeroifnull(
            F.sum(n_stored).over(window.rangeBetween(1, _NEARBY_PARTITION_RANGE))
        )
        return [
            F.when(n_between < LOOKBACK_ROWS, partition).alias(f"reached {direction}"),
            F.when(changed & (n_nearby < LOOKBACK_ROWS), partition).alias(
                f"sparse {direction}"
            ),
        ]

    probe_df = counts_df.select(
        [
            column
            for direction in _DIRECTIONS
            for column in build_probe_columns(direction)
        ]
    )
    result = probe_df.agg(
        *[F.collect_set(name).alias(name) for name in probe_df.columns]
    ).first()
    affected = {
        partition_id
        for direction in _DIRECTIONS
        for partition_id in result[f"reached {direction}"]
    }
    return affected, {
        (partition_id, direction)
        for direction in _DIRECTIONS
        for partition_id in result[f"sparse {direction}"]
    }


def find_affected_partitions(table: Table, changes_df: DataFrame) -> PartitionIds:
    """Return the partitions (by month and pair bucket) containing a changed row or a row within one frame of it.

    Counting rows also reads the partitions. If fewer partitions could be pruned than were changed, counting is
    skipped and all partitions of the changed buckets are returned.
    """
    changed = table.parts_of(changes_df)
    if not changed:
        return changed
    buckets = {partition % PAIR_BUCKETS for partition in changed}
    existing = {
        partition
        for partition in table.snapshot().parts
        if partition % PAIR_BUCKETS in buckets
    }
    if len(existing - changed) < len(changed):
        return existing | changed
    nearby = {
        partition + offset
        for partition in changed
        for offset in range(
            -_NEARBY_PARTITION_RANGE, _NEARBY_PARTITION_RANGE + 1, PAIR_BUCKETS
        )
    }
    affected, sparse = _probe_partitions(table, nearby, changes_df)
    candidates = {
        partition
        for partition in existing
        if any(
            (partition - start) % PAIR_BUCKETS == 0
            and (partition - start) * direction > 0
            for start, direction in sparse
        )
    }
    return (
        affected
        if candidates <= nearby
        else _probe_partitions(table, nearby | candidates, changes_df)[0]
    )
