"""Currency conversion: cross rates, as-of conversion of amounts, and multi-hop conversion routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ratehouse.frames import (
    broadcast_if_small,
    checkpoint_and_count,
    lookup_side,
    union_all,
)
from ratehouse.functions.dates import utc_date
from ratehouse.operators.asof import join_rates_asof
from ratehouse.operators.rolling import filter_positive_rates
from ratehouse.schemas import PAIR, RATE_KEY, STAGING
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import input_path, read_input

# Union and checkpoint completed BFS levels once this many accumulate, to keep the query plan small.
_LEVELS_PER_UNION = 32


def derive_cross_rates(staged: DataFrame, settings: Settings) -> DataFrame:
    """Derive same-day cross rates from every currency quoted against the base to each configured currency.

    Each quote joins to at most one row per configured currency. The direct rate is included where available.
    """
    rates = filter_positive_rates(staged)
    target = F.col("target_currency")
    rate = F.col("rate").cast("double")
    legs = rates.filter(F.col("base_currency") == settings.base)
    sell_legs = legs.filter(target != settings.base).select(
        "source_date", target.alias("base_currency"), rate.alias("sold")
    )
    buy_legs = legs.filter(target.isin(*settings.quotes)).select(
        "source_date", target, rate.alias("bought")
    )
    cross_pairs = sell_legs.join(lookup_side(buy_legs), "source_date").filter(
        F.col("base_currency") != target
    )
    return cross_pairs.join(
        rates.filter(target.isin(*settings.quotes)), list(RATE_KEY), "left"
    ).select(
        *RATE_KEY,
        (F.col("bought") / F.col("sold")).alias("cross_rate"),
        F.col("rate").alias("direct_rate")
    )


def convert_amounts(
    amounts: DataFrame, date_col: str, staged: DataFrame, settings: Settings
) -> DataFrame:
    """Convert each base-currency ``amount`` to every configured currency, using the rate as of ``date_col``."""
    is_from_base = F.col("base_currency") == settings.base
    rates = filter_positive_rates(staged).filter(
        is_from_base & F.col("target_currency").isin(*settings.quotes)
    )
    targets = F.explode(F.lit(list(settings.quotes)))
    amounts_per_target = amounts.select(
        "*",
        F.lit(settings.base).alias("base_currency"),
        targets.alias("target_currency"),
    )
    amounts_with_rates = join_rates_asof(amounts_per_target, date_col, rates).drop(
        "base_currency"
    )
    return amounts_with_rates.withColumn(
        "converted", F.col("amount") * F.col("rate").cast("double")
    )


def get_latest_conversion_legs(rates: DataFrame) -> DataFrame:
    """Return the latest ``leg`` rate from ``via_currency`` to ``currency_code``.

    Uses the direct quote if there is one, and otherwise inverts the reverse pair's rate.
    """
    latest_rates = (
        rates.filter(F.col("base_currency") != F.col("target_currency"))
        .groupBy(*PAIR)
        .agg(
            F.max("source_date").alias("leg_date"),
            F.max_by("rate", "source_date").cast("double").alias("rate"),
        )
    )
    inverted = F.col("inverted")
    bidirectional_rates = latest_rates.withColumn(
        "inverted", F.explode(F.lit([False, True]))
    )
    return bidirectional_rates.groupBy(
        F.when(inverted, F.col("target_currency"))
        .otherwise(F.col("base_currency"))
        .alias("via_currency"),
        F.when(inverted, F.col("base_currency"))
        .otherwise(F.col("target_currency"))
        .alias("currency_code"),
    ).agg(
        F.min_by(
            F.when(inverted, 1 / F.col("rate")).otherwise(F.col("rate")), inverted
        ).alias("leg"),
        F.min_by("leg_date", inverted).alias("leg_date"),
    )


def find_shortest_routes(rates: DataFrame, origin: str) -> DataFrame:
    """Compute each currency's ``units`` per unit of ``origin`` along a shortest path of quoted pairs.

    Uses breadth-first search. Legs are bidirectional, so any visited neighbour is in the current or previous
    frontier, and no iteration needs to scan the full visited set.
    """
    legs, _ = checkpoint_and_count(
        get_latest_conversion_legs(rates).filter(F.col("currency_code") != origin)
    )
    frontier, n_frontier = checkpoint_and_count(
        legs.filter(F.col("via_currency") == origin).select(
            "currency_code",
            F.lit(1).alias("hops"),
            "via_currency",
            F.col("leg").alias("units"),
            F.col("leg_date").alias("oldest_date"),
        )
    )
    levels = [frontier]
    prev_frontier = frontier.limit(0)
    hops = 1
    while n_frontier:
        hops += 1
        source_nodes = frontier.select(
            F.col("currency_code").alias("via_currency"), "units", "oldest_date"
        )
        candidates = legs.join(
            broadcast_if_small(source_nodes, n_frontier), "via_currency"
        ).select(
            "currency_code",
            F.lit(hops).alias("hops"),
            "via_currency",
            (F.col("leg") * F.col("units")).alias("units"),
            F.least("oldest_date", "leg_date").alias("oldest_date"),
        )
        route = F.min(F.struct("hops", "via_currency", "units", "oldest_date")).alias(
            "route"
        )
        shortest = (
            union_all([candidates, frontier, prev_frontier])
            .groupBy("currency_code")
            .agg(route)
        )
        prev_frontier = frontier
        frontier, n_frontier = checkpoint_and_count(
            shortest.select("currency_code", "route.*").filter(F.col("hops") == hops)
        )
        levels.append(frontier)
        if len(levels) == _LEVELS_PER_UNION:
            levels = [checkpoint_and_count(union_all(levels))[0]]
    return union_all(levels)


def cross_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cross rates implied by the staged quotes, along with the direct rates."""
    return derive_cross_rates(read_input(spark, data_dir, STAGING), settings)


def amounts_converted_asof(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert each event's value, treated as a base-currency amount, using the rate as of its UTC date."""
    events = spark.read.parquet(input_path(data_dir, "events"))
    event_date = (
        utc_date("ts")
        if events.schema["ts"].dataType == TimestampType()
        else F.to_date("ts")
    )
    amounts = events.select(
        "event_id", event_date.alias("event_date"), F.col("value").alias("amount")
    )
    return convert_amounts(
        amounts, "event_date", read_input(spark, data_dir, STAGING), settings
    )


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a USD rate for every currency reachable from USD through quoted pairs."""
    routes = find_shortest_routes(
        filter_positive_rates(read_input(spark, data_dir, STAGING)), "USD"
    )
    return routes.withColumnRenamed("units", "units_per_usd")
