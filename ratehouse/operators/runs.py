"""Run-length encoding of a series (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.frames import written
from ratehouse.operators.rolling import cumulative_window
from ratehouse.operators.slicing import SlicePlan


def find_value_runs(df: DataFrame, plan: SlicePlan, value_col: str) -> DataFrame:
    """Return one row per run of consecutive equal values in ``value_col``, which must be non-null.

    Columns: the series keys, ``run_no`` (from 1), the value column, ``start`` (a struct of the order columns of
    the run's first row), ``next_start`` (null for the last run) and ``n_rows``.
    """
    runs = _find_runs_within_slices(df, plan, value_col)
    columns = [*plan.series, "run_no", value_col, "start", "next_start", "n_rows"]
    if not plan.has_cuts:
        return runs.select(*columns)

    # Only the first and last runs of a slice can cross a slice boundary, so only those are merged.
    runs = written(runs, "runs")
    is_boundary = F.col("is_cut") & ((F.col("run_no") == 1) | F.isnull("next_start"))
    boundary_runs = _renumber_boundary_runs(
        runs.filter(is_boundary), plan.series, value_col
    )
    merged_runs = boundary_runs.groupBy(
        *plan.series, F.col("series_run_no").alias("run_no"), value_col
    ).agg(
        F.min("start").alias("start"),
        F.max_by("next_start", "slice_no").alias("next_start"),
        F.sum("n_rows").alias("n_rows"),
    )
    # Safe to broadcast: there is one offset per slice, and the number of slices is bounded.
    offsets = boundary_runs.filter(F.col("run_no") == 1).select(
        *plan.series, "slice_no", (F.col("series_run_no") - 1).alias("runs_before")
    )
    interior_runs = runs.filter(~is_boundary).join(
        F.broadcast(offsets), [*plan.series, "slice_no"], "left"
    )
    renumbered = interior_runs.withColumn(
        "run_no", F.col("run_no") + F.coalesce("runs_before", F.lit(0))
    )
    return renumbered.select(*columns).unionByName(merged_runs)


def _find_runs_within_slices(
    df: DataFrame, plan: SlicePlan, value_col: str
) -> DataFrame:
    window = plan.window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = plan.assign(df).withColumns(
        {
            "opens_run": ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window)),
            "row_no": F.row_number().over(window),
            "slice_end": F.count("*").over(unbounded_window) + 1,
        }
    )
    start = F.struct(*plan.order)
    return flagged.filter("opens_run").select(
        *plan.series,
        "slice_no",
        "is_cut",
        value_col,
        F.row_number().over(window).cast("long").alias("run_no"),
        start.alias("start"),
        F.lead(start).over(window).alias("next_start"),
        (
            F.coalesce(F.lead("row_no").over(window), "slice_end") - F.col("row_no")
        ).alias("n_rows"),
    )


def _renumber_boundary_runs(
    boundary_runs: DataFrame, series_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``series_run_no`` to the boundary runs (at most two per slice) and resolve ``next_start`` across slices."""
    window = Window.partitionBy(*series_cols).orderBy("slice_no", "run_no")
    run_increment = (
        F.when(F.col("run_no") > 1, F.col("run_no") - 1)
        .when(F.col(value_col) == F.lag(value_col).over(window), 0)
        .otherwise(1)
    )
    linked_runs = boundary_runs.withColumns(
        {
            "runs_opened": run_increment,
            "next_start": F.coalesce("next_start", F.lead("start").over(window)),
        }
    )
    return linked_runs.withColumn(
        "series_run_no", F.sum("runs_opened").over(cumulative_window(window))
    )
