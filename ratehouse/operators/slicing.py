"""Window functions over series that are too long for one task.

A window sends a whole series to one task. This module picks split points in long series by sampling, and
partitions the window by series and slice instead. For windows with a lookback, the rows just before a split
point are also copied into the next slice. Sampling affects only the partitioning, never the result, and the
rows are still scanned and shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratehouse.frames import with_columns_once, checkpoint_and_count
from ratehouse.session import shuffle_partitions

SLICE_ROWS = 100_000

_MIN_SLICES = 1_000
_SLICES_PER_TASK = 2
_MIN_SAMPLES_PER_SLICE = 100
_SAMPLES_PER_LOOKBACK_ROW = 10


@dataclass(frozen=True)
class SlicePlan:
    """The split points that divide a DataFrame's long series into slices.

    ``marks`` holds two boundaries per split, both sampled rows: the start of the overlap and the split point.
    """

    series: Sequence[str]
    order: Sequence[str]
    marks: DataFrame
    n_marks: int

    @property
    def has_cuts(self) -> bool:
        return self.n_marks > 0

    def window(self) -> WindowSpec:
        """Return a window partitioned by series and slice, for use on the output of ``assign``."""
        return Window.partitionBy(*self.series, "slice_no").orderBy(*self.order)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``slice_no``, which increases within a series, and ``is_cut``, whether the series is split."""
        if not self.has_cuts:
            return df.withColumns({"slice_no": F.lit(0), "is_cut": F.lit(False)})
        sliced = self._locate(df).withColumn(
            "slice_no", F.shiftright("marks_passed", 1)
        )
        return self._by_slice(sliced.drop("marks_passed"))

    def over(
        self, df: DataFrame, compute: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> DataFrame:
        """Apply ``compute(df, window)`` per slice, matching a whole-series window up to the planned lookback."""
        if not self.has_cuts:
            return compute(df, Window.partitionBy(*self.series).orderBy(*self.order))
        boundary_index = F.col("marks_passed")
        primary_slice = F.shiftright(boundary_index, 1)
        overlap_slice = F.shiftright(boundary_index + 1, 1)
        replicated = self._locate(df).withColumn(
            "slice_no", F.explode(F.sequence(primary_slice, overlap_slice))
        )
        computed = compute(self._by_slice(replicated.drop("is_cut")), self.window())
        return computed.filter(F.col("slice_no") == primary_slice).drop(
            "slice_no", "marks_passed"
        )

    def _by_slice(self, df: DataFrame) -> DataFrame:
        """Repartition by series and slice, since Spark would otherwise reuse an existing partitioning by series."""
        return df.repartition(*self.series, "slice_no")

    def _locate(self, df: DataFrame) -> DataFrame:
        """Count the boundaries that sort before each row, using binary search."""
        boundaries = self.marks.agg(F.sort_array(F.collect_list("mark"))).scalar()
        indexed = df.withColumns({"marks": boundaries, "low": F.lit(0)})
        low = F.col("low")
        for bit in reversed(range(self.n_marks.bit_length())):
            is_after_boundary = F.get("marks", low + (1 << bit) - 1) < _position(
                self.series, self.order
            )
            indexed = indexed.withColumn(
                "low", F.when(is_after_boundary, low + (1 << bit)).otherwise(low)
            )

        series_key = F.struct(*self.series)
        prev_key = F.get("marks", low - 1)["series"]
        next_key = F.get("marks", low)["series"]
        is_split = series_key.eqNullSafe(prev_key) | series_key.eqNullSafe(next_key)
        return with_columns_once(indexed, marks_passed=low, is_cut=is_split).drop(
            "marks", "low"
        )


def plan_slices(
    df: DataFrame,
    series: Sequence[str],
    order_by: Sequence[str],
    lookback: int = 0,
    slice_rows: int = SLICE_ROWS,
) -> SlicePlan:
    """Choose split points about every ``slice_rows`` rows in each series that is longer than that.

    ``order_by`` must uniquely identify rows within a series, except for exact duplicates. Each overlap holds
    ``lookback`` sampled rows, and so at least that many input rows. Slices grow beyond ``slice_rows`` only once
    there are two per shuffle partition, at which point more slices would not make any task smaller.
    """
    samples_per_slice = max(
        _MIN_SAMPLES_PER_SLICE, _SAMPLES_PER_LOOKBACK_ROW * lookback
    )
    sample = (
        df.select(*series, *order_by)
        .sample(min(1.0, samples_per_slice / slice_rows), seed=1)
        .distinct()
    )
    max_slices = max(
        _MIN_SLICES, _SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
    )
    capped_sample = sample.filter(
        F.rand(seed=2) * sample.agg(F.count("*")).scalar()
        < max_slices * samples_per_slice
    )

    window = Window.partitionBy(*series).orderBy(*order_by)
    sort_key = _position(series, order_by)
    overlap_start = F.lag(sort_key, lookback).over(window) if lookback else sort_key
    ranked = capped_sample.select(
        F.row_number().over(window).alias("rank"),
        F.array(overlap_start, sort_key).alias("bounds"),
    )
    boundaries = ranked.filter(F.col("rank") % samples_per_slice == 0).select(
        F.explode("bounds").alias("mark")
    )
    return SlicePlan(series, order_by, *checkpoint_and_count(boundaries))


def _position(series: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.struct(F.struct(*series).alias("series"), *order_by)
