"""Graph analytics over each day's rates, with currencies as nodes and quotes as edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehouse.operators.components import connected_components
from ratehouse.operators.rolling import filter_positive_rates
from ratehouse.schemas import PAIR, RATE_KEY, STAGING
from ratehouse.sources.inputs import read_input

QUOTES_PER_TASK = 500_000
_ROLES = ("is_direct", "is_first_leg", "is_second_leg")


def find_currency_components(staged: DataFrame) -> DataFrame:
    """Find each day's connected components of mutually convertible currencies, flagging those that contain USD."""
    components = connected_components(
        filter_positive_rates(staged)
        .select(*RATE_KEY)
        .toDF("graph", "one_end", "other_end")
    )
    # Window partition size is bounded: a component has one row per three-character currency code.
    component_window = Window.partitionBy("graph", "component")
    return components.select(
        F.col("graph").alias("source_date"),
        F.col("node").alias("currency_code"),
        F.min("node").over(component_window).alias("island_code"),
        F.count("*").over(component_window).cast("int").alias("island_size"),
        F.max(F.col("node") == "USD").over(component_window).alias("has_usd"),
    )


def find_inconsistent_inverses(staged: DataFrame, tolerance_pct: int = 1) -> DataFrame:
    """Find pairs whose same-day direct and inverse rates do not multiply to 1 within ``tolerance_pct``.

    Also allows for each rate's rounding error: half a unit in the last decimal place, scaled by the other rate.
    """
    base, target = map(F.col, PAIR)
    paired_rates = (
        filter_positive_rates(staged)
        .groupBy(
            "source_date",
            F.least(base, target).alias(PAIR[0]),
            F.greatest(base, target).alias(PAIR[1]),
        )
        .agg(
            F.max(F.when(base < target, F.col("rate"))).alias("rate"),
            F.max(F.when(base > target, F.col("rate"))).alias("inverse_rate"),
        )
    )
    round_trips = paired_rates.withColumn(
        "product", F.col("rate") * F.col("inverse_rate")
    )
    rounding_tolerance = F.expr("(rate + inverse_rate) * 0.0000005")
    return round_trips.filter(
        (F.abs(F.col("product") - 1) - rounding_tolerance) * 100 > tolerance_pct
    )


def _replicate_to_cells(quotes: DataFrame, task_quotes: int) -> DataFrame:
    """Replicate each quote to every ``cell`` that needs it for that day, with flags for its roles in the cell.

    Each day's currencies are hashed into k buckets (colours), and a triangle's three colours determine its cell.
    Days with at most ``task_quotes`` quotes use one colour. On larger days, each quote is replicated to at most 3k of
    the k^3 cells, even if it involves a high-degree currency.
    """
    large_days = (
        quotes.groupBy("source_date").count().filter(F.col("count") > task_quotes)
    )
    colour_counts = large_days.select(
        "source_date",
        F.ceil(F.sqrt(F.col("count") * 3 / task_quotes)).alias("n_colours"),
    )
    k = F.coalesce("n_colours", F.lit(1))
    cell = F.col("cell")
    base, target = (F.pmod(F.xxhash64(col_name), k) for col_name in PAIR)

    def cell_id(start: Column, via: Column, end: Column) -> Column:
        return (start * k + via) * k + end

    third = F.col("free_colour")
    role_cells = dict(
        zip(
            _ROLES,
            (
                cell_id(base, third, target),
                cell_id(base, target, third),
                cell_id(third, base, target),
            ),
        )
    )
    return (
        quotes.join(F.broadcast(colour_counts), "source_date", "left")
        .withColumn("free_colour", F.explode(F.sequence(F.lit(0), k - 1)))
        .withColumn("cell", F.explode(F.array_distinct(F.array(*role_cells.values()))))
        .select(
            *RATE_KEY,
            "rate",
            cell,
            *[
                (cell == role_cell).alias(role)
                for role, role_cell in role_cells.items()
            ],
        )
    )


def enumerate_triangles(
    rates: DataFrame, task_quotes: int = QUOTES_PER_TASK
) -> DataFrame:
    """Return one row per direct quote and same-day route via a third currency, with the route's ``implied`` rate.

    Joining a hub's incoming and outgoing quotes would be quadratic. Instead, for each direct quote, scan the
    shorter adjacency list (quotes from its base or quotes into its target) and look up the leg that closes
    the triangle. This is O(quotes^1.5) for any graph and linear around hubs.
    Only quotes are shuffled, into cells of at most about ``task_quotes`` rows. Routes are enumerated per cell.
    """

    def expand_ranges(
        starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (range index, position) arrays covering every position in each range, in bounded-size batches."""
        ends = np.cumsum(sizes)
        for batch_start in range(0, sizes.sum(), task_quotes):
            offsets = np.arange(batch_start, min(batch_start + task_quotes, ends[-1]))
            range_idx = np.searchsorted(ends, offsets, side="right")
            yield range_idx, starts[range_idx] + sizes[range_idx] - (
                ends[range_idx] - offsets
            )

    def find_key_ranges(
        sorted_keys: np.ndarray, lower: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of the sorted keys in each range ``[lower, lower + width)``."""
        starts = np.searchsorted(sorted_keys, lower)
        return starts, np.searchsorted(sorted_keys, lower + width) - starts

    def find_cell_triangles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        quotes = pa.concat_batches(list(batches))
        codes = pa.concat_arrays(
            [quotes[col_name] for col_name in PAIR]
        ).dictionary_encode()
        (base, target), n_codes = np.split(
            codes.indices.to_numpy().astype(np.int64), 2
        ), len(codes.dictionary)
        direct, *legs = (
            np.flatnonzero(quotes[role].to_numpy(zero_copy_only=False))
            for role in _ROLES
        )
        # Sort each leg by the currency it shares with the direct quote, then by the third currency.
        keys = base * n_codes + target, target * n_codes + base
        legs = [rows[np.argsort(key[rows])] for rows, key in zip(legs, keys)]
        keys = [key[rows] for rows, key in zip(legs, keys)]
        key_prefixes = base[direct] * n_codes, target[direct] * n_codes
        starts, sizes = zip(
            *[
                find_key_ranges(key, prefix, n_codes)
                for key, prefix in zip(keys, key_prefixes)
            ]
        )
        shorter_side = np.argmin(sizes, axis=0)
        for scan_side, lookup_side in ((0, 1), (1, 0)):
            for direct_idx, scan_idx in expand_ranges(
                starts[scan_side], sizes[scan_side] * (shorter_side == scan_side)
            ):
                lookup_keys = (
                    key_prefixes[lookup_side][direct_idx]
                    + keys[scan_side][scan_idx] % n_codes
                )
                for match_idx, lookup_idx in expand_ranges(
                    *find_key_ranges(keys[lookup_side], lookup_keys, 1)
                ):
                    result = quotes.select([*RATE_KEY, "rate"]).take(
                        direct[direct_idx[match_idx]]
                    )
                    result = result.append_column(
                        "walked",
                        quotes["rate"].take(legs[scan_side][scan_idx[match_idx]]),
                    )
                    yield result.append_column(
                        "closing", quotes["rate"].take(legs[lookup_side][lookup_idx])
                    )

    base, target = map(F.col, PAIR)
    quotes = rates.filter((base != target) & F.isnotnull("source_date"))
    schema = quotes.select(
        *RATE_KEY,
        *[F.col("rate").alias(name) for name in ("rate", "walked", "closing")],
    ).schema
    triangles = (
        _replicate_to_cells(quotes, task_quotes)
        .groupBy("source_date", "cell")
        .applyInArrow(find_cell_triangles, schema)
    )
    return triangles.select(
        *RATE_KEY, "rate", (F.col("walked") * F.col("closing")).alias("implied")
    )


def find_triangular_inconsistencies(
    staged: DataFrame, tolerance_pct: int = 1
) -> DataFrame:
    """Find direct quotes that differ by more than ``tolerance_pct`` from a rate implied via a third currency."""
    rate = F.col("rate")
    is_inconsistent = F.abs(F.col("implied") - rate) * 100 > rate * tolerance_pct
    return (
        enumerate_triangles(filter_positive_rates(staged))
        .groupBy(*RATE_KEY, rate)
        .agg(
            F.count("*").alias("n_triangles"),
            F.count_if(is_inconsistent).alias("n_broken"),
        )
        .filter(F.col("n_broken") > 0)
    )


def currency_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged day's connected components, to identify currencies that are unreachable from USD."""
    return find_currency_components(read_input(spark, data_dir, STAGING))


def inverse_quote_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rates that are inconsistent with the same-day inverse quote."""
    return find_inconsistent_inverses(read_input(spark, data_dir, STAGING))


def triangle_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rates that are inconsistent with a same-day rate implied via a third currency."""
    return find_triangular_inconsistencies(read_input(spark, data_dir, STAGING))
