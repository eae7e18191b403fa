"""Rolling metrics over rate series. Window frames count rows, not days, and missing days are not filled.

A daily series has one row per day, so the calendar bounds its length and one window partition per pair is
safe at any scale. For series without such a bound, see ``slicing``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ratehouse.frames import lookup_side, sort_prefix
from ratehouse.functions.decimals import (
    MICROS,
    from_micros,
    mean_rate,
    percent,
    round_double,
    to_micros,
)
from ratehouse.operators.merge import merge_rows
from ratehouse.schemas import PAIR, RATE_KEY

SHORT_FRAME = 7
LONG_FRAME = 30
LOOKBACK_ROWS = LONG_FRAME - 1
"""Number of preceding rows that a row's metrics depend on."""

_MIN_WEIGHT = 1e-200


def daily_series_window() -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by date."""
    return Window.partitionBy(*PAIR).orderBy("source_date")


def cumulative_window(series: WindowSpec) -> WindowSpec:
    """Return the window frame from the start of a series through the current row."""
    return series.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_metrics(rates: DataFrame, series: WindowSpec | None = None) -> DataFrame:
    """Add ``prev_rate``, ``daily_change_pct``, ``ma_7d``, ``ma_30d`` and ``volatility_30d``.

    Decimal rates give exact changes and averages; double rates give doubles. Changes are rounded to four
    decimals and the rest to six. All five share one shuffle and one sort.
    """
    series = series or daily_series_window()
    short = series.rowsBetween(1 - SHORT_FRAME, 0)
    long = series.rowsBetween(1 - LONG_FRAME, 0)
    is_decimal = isinstance(rates.schema["rate"].dataType, DecimalType)
    return (_with_exact_metrics if is_decimal else _with_float_metrics)(
        rates, series, short, long
    )


def _with_exact_metrics(
    rates: DataFrame, series: WindowSpec, short: WindowSpec, long: WindowSpec
) -> DataFrame:
    windowed = rates.withColumn("micros", to_micros(F.col("rate"))).select(
        "*",
        F.row_number().over(series).alias("row_no"),
        F.lag("micros").over(series).alias("previous"),
        F.sum("micros").over(short).alias("short_sum"),
        F.sum("micros").over(long).alias("long_sum"),
        F.stddev_samp("micros").over(long).alias("deviation"),
    )
    prev_micros = F.col("previous")
    return windowed.select(
        *rates.columns,
        from_micros(prev_micros).alias("prev_rate"),
        percent(F.col("micros") - prev_micros, prev_micros).alias("daily_change_pct"),
        mean_rate(F.col("short_sum"), F.least("row_no", F.lit(SHORT_FRAME))).alias(
            "ma_7d"
        ),
        mean_rate(F.col("long_sum"), F.least("row_no", F.lit(LONG_FRAME))).alias(
            "ma_30d"
        ),
        (F.rint("deviation") / MICROS).alias("volatility_30d"),
    )


def _with_float_metrics(
    rates: DataFrame, series: WindowSpec, short: WindowSpec, long: WindowSpec
) -> DataFrame:
    windowed = rates.select(
        "*",
        F.lag("rate").over(series).alias("prev_rate"),
        F.avg("rate").over(short).alias("ma_7d"),
        F.avg("rate").over(long).alias("ma_30d"),
        F.stddev_samp("rate").over(long).alias("volatility_30d"),
    )
    prev_rate = F.col("prev_rate")
    return windowed.select(
        *rates.columns,
        prev_rate,
        round_double(F.try_divide(F.col("rate") - prev_rate, prev_rate) * 100, 4).alias(
            "daily_change_pct"
        ),
        *[
            round_double(F.col(name), 6).alias(name)
            for name in ("ma_7d", "ma_30d", "volatility_30d")
        ],
    )


def recompute_affected(
    existing: DataFrame, changes: DataFrame, recency_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the wide-table rows inserted, updated or otherwise affected by ``changes``, with recomputed metrics.

    A changed rate affects the metrics of its own row and of the 29 that follow it. Only the changed pairs'
    dates and rates are read, and metrics are computed only within 29 rows of a change.
    """
    columns = [*RATE_KEY, "rate", *recency_cols]
    history = existing.select(*columns).join(
        lookup_side(changes.select(*PAIR).distinct()), list(PAIR), "left_semi"
    )
    merged = merge_rows(
        history,
        changes.select(*columns),
        RATE_KEY,
        ["rate"],
        recency_cols,
        partition_by=PAIR,
    )

    window = Window.partitionBy("prefix", *PAIR).orderBy("source_date")
    is_new_rate = F.col("outcome").isin("inserted", "changed")
    # Republishing the same rate changes no metrics, but the row's recency columns must still be updated.
    needs_write = F.col("outcome") != "kept" if recency_cols else is_new_rate
    flagged = merged.withColumn("prefix", sort_prefix(PAIR)).select(
        *columns,
        "prefix",
        (
            needs_write | F.max(is_new_rate).over(window.rowsBetween(-LOOKBACK_ROWS, 0))
        ).alias("affected"),
        F.max(needs_write).over(window.rowsBetween(0, LOOKBACK_ROWS)).alias("leads_up"),
    )
    affected_with_lookback = flagged.filter(F.col("affected") | F.col("leads_up"))
    return (
        with_metrics(affected_with_lookback, window)
        .filter("affected")
        .drop("prefix", "affected", "leads_up")
    )


def filter_positive_rates(rates: DataFrame) -> DataFrame:
    """Return the date, pair and rate of rows with a positive rate, as only those are usable for pricing."""
    return rates.filter(F.col("rate") > 0).select(*RATE_KEY, "rate")


def with_change(rates: DataFrame) -> DataFrame:
    """Add ``change``: the unrounded relative change of a positive rate from its pair's previous rate.

    It is a quotient of exact integers, so equal ratios give equal doubles.
    """
    micros = F.col("micros")
    prev_micros = F.lag(micros).over(daily_series_window())
    with_micros = rates.withColumn("micros", to_micros(F.col("rate")))
    return with_micros.withColumn("change", (micros - prev_micros) / prev_micros).drop(
        "micros"
    )


def with_decayed_sums(
    rates: DataFrame, terms: Sequence[str], decay: float
) -> DataFrame:
    """Replace each column in ``terms`` with its exponentially decayed sum over the daily series.

    The recurrence ``decay * previous sum + term`` is a running sum of ``term / decay^i``, rescaled by ``decay^i``.
    To keep the powers within double range, ``i`` restarts in blocks over which the weight decays to about 1e-200.
    Each block carries over the previous block's sum. Older terms weigh less than that and are dropped.
    """
    block_size = int(math.log(_MIN_WEIGHT) / math.log(decay))
    row_index = F.row_number().over(daily_series_window()) - 1
    indexed = rates.withColumns(
        {"block": F.floor(row_index / block_size), "step": row_index % block_size}
    )

    block_window = cumulative_window(
        Window.partitionBy(*PAIR, "block").orderBy("source_date")
    )
    weight = F.pow(F.lit(decay), "step")
    local_sums = indexed.withColumns(
        {
            term: weight * F.sum(F.col(term) / weight).over(block_window)
            for term in terms
        }
    )

    preceding_window = daily_series_window().rowsBetween(Window.unboundedPreceding, -1)

    def add_carryover(term: str) -> Column:
        block_sum = F.when(F.col("step") == block_size - 1, F.col(term))
        prev_block_sum = F.last(block_sum, ignorenulls=True).over(preceding_window)
        return F.col(term) + F.coalesce(prev_block_sum * weight * decay, F.lit(0.0))

    return local_sums.withColumns({term: add_carryover(term) for term in terms}).drop(
        "block", "step"
    )
