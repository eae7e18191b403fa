"""Trend, anomaly and gap detection on each pair's staged time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehouse.frames import lookup_side
from ratehouse.functions.decimals import MICROS, percent, to_micros
from ratehouse.operators.rolling import (
    LONG_FRAME,
    daily_series_window,
    filter_positive_rates,
    cumulative_window,
    with_metrics,
)
from ratehouse.schemas import PAIR, RATE_KEY, STAGING
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import read_input


def build_rate_snapshot(staged_df: DataFrame, as_of: date) -> DataFrame:
    """Return each pair's latest rate as of a date, with its age, 30-calendar-day change and 365-day range."""
    source_date = F.col("source_date")
    rate = F.col("rate")
    rates_df = filter_positive_rates(staged_df).filter(source_date <= as_of)
    lookback_df = rates_df.withColumn(
        "days_back",
        F.datediff(F.max(source_date).over(Window.partitionBy(*PAIR)), source_date),
    )
    rate_within_year = F.when(F.col("days_back") < 365, rate)
    latest_rate = F.max_by(rate, source_date)
    rate_30d_ago = F.max_by(rate, F.when(F.col("days_back") >= 30, source_date))
    return lookback_df.groupBy(*PAIR).agg(
        F.max(source_date).alias("source_date"),
        latest_rate.alias("rate"),
        F.datediff(F.lit(as_of), F.max(source_date)).alias("age_days"),
        rate_30d_ago.alias("rate_30d_ago"),
        percent(
            to_micros(latest_rate) - to_micros(rate_30d_ago), to_micros(rate_30d_ago)
        ).alias("change_30d_pct"),
        F.min(rate_within_year).alias("low_365d"),
        F.max(rate_within_year).alias("high_365d"),
    )


def find_top_movers(staged_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` pairs per date by absolute percent change. Each task shuffles only its local top N."""
    changes_df = with_metrics(filter_positive_rates(staged_df)).filter(
        F.isnotnull("prev_rate")
    )
    rank_window = Window.partitionBy("source_date").orderBy(
        F.abs("daily_change_pct").desc(), *PAIR
    )
    ranked_df = changes_df.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(F.col("rank_no") <= top_n)
    return ranked_df.select(
        "source_date", "rank_no", *PAIR, "rate", "prev_rate", "daily_change_pct"
    )


def find_crossovers(staged_df: DataFrame) -> DataFrame:
    """Find dates where a pair's 7-row moving average crosses above or below its full-window 30-row average."""
    series_window = daily_series_window()
    short_ma = F.col("ma_7d")
    long_ma = F.col("ma_30d")
    numbered_df = staged_df.withColumn("day_no", F.row_number().over(series_window))
    directions_df = (
        with_metrics(numbered_df)
        .filter((F.col("day_no") >= LONG_FRAME) & (short_ma != long_ma))
        .withColumn("direction", F.when(short_ma > long_ma, "up").otherwise("down"))
    )
    crossovers_df = directions_df.withColumn(
        "crosses", F.col("direction") != F.lag("direction").over(series_window)
    ).filter("crosses")
    return crossovers_df.select(*RATE_KEY, "rate", short_ma, long_ma, "direction")


def find_spikes(staged_df: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Find rates more than ``threshold`` standard deviations from the mean of the preceding 30 rates."""
    lookback_window = daily_series_window().rowsBetween(-LONG_FRAME, -1)
    # Integer micros keep the mean of equal rates exact, so a constant series never triggers an alert.
    stats_df = staged_df.withColumn("micros", to_micros(F.col("rate"))).withColumns(
        {
            "day_no": F.row_number().over(daily_series_window()),
            "mean": F.sum("micros").over(lookback_window) / LONG_FRAME,
            "spread": F.stddev_samp("micros").over(lookback_window),
        }
    )
    deviation = F.col("micros") - F.col("mean")
    stddev = F.col("spread")
    return stats_df.filter(
        (F.col("day_no") > LONG_FRAME) & (F.abs(deviation) > threshold * stddev)
    ).select(
        *RATE_KEY,
        "rate",
        (F.col("mean") / MICROS).alias("prior_mean"),
        (stddev / MICROS).alias("prior_volatility"),
        F.try_divide(deviation, stddev).alias("z_score"),
    )


def find_stale_runs(staged_df: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least ``min_rows`` rows with an unchanged rate, indicating a currency peg or a stale feed."""
    series_window = daily_series_window()
    change_flag = (~F.col("rate").eqNullSafe(F.lag("rate").over(series_window))).cast(
        "int"
    )
    runs_df = (
        staged_df.withColumn("moved", change_flag)
        .withColumn("run_no", F.sum("moved").over(cumulative_window(series_window)))
        .groupBy(*PAIR, "run_no", "rate")
        .agg(
            F.min("source_date").alias("first_date"),
            F.max("source_date").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
        )
    )
    return runs_df.filter(F.col("n_days") >= min_rows).drop("run_no")


def find_gaps(staged_df: DataFrame) -> DataFrame:
    """Find each pair's ranges of missing publishing days: weekdays on which another pair has a rate.

    Each staged date is indexed by a cumulative count of publishing days, so a gap's length is the difference of
    two counts. This avoids a cross join of pairs and dates. The index has at most one row per calendar day.
    """
    source_date = F.col("source_date")
    publishing_day = F.when(F.weekday(source_date) < 5, source_date)
    preceding_window = Window.orderBy(source_date).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = Window.orderBy(source_date.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    calendar_position = F.struct(
        F.count(publishing_day).over(preceding_window).alias("n_before"),
        F.count(publishing_day)
        .over(cumulative_window(Window.orderBy(source_date)))
        .alias("n_through"),
        F.max(publishing_day).over(preceding_window).alias("previous"),
        F.min(publishing_day).over(following_window).alias("next"),
    )
    date_index_df = lookup_side(
        staged_df.select(source_date)
        .distinct()
        .select(source_date, calendar_position.alias("around"))
    )

    intervals_df = staged_df.select(
        *PAIR,
        F.lag(source_date).over(daily_series_window()).alias("from_day"),
        source_date.alias("to_day"),
    )
    candidate_gaps_df = (
        intervals_df.filter(F.datediff("to_day", "from_day") > 1)
        .join(date_index_df.toDF("from_day", "start"), "from_day")
        .join(date_index_df.toDF("to_day", "end"), "to_day")
    )
    n_missing = F.col("end.n_before") - F.col("start.n_through")
    return candidate_gaps_df.filter(n_missing > 0).select(
        *PAIR,
        F.col("start.next").alias("first_missing"),
        F.col("end.previous").alias("last_missing"),
        n_missing.cast("int").alias("n_missing"),
    )


def latest_rate_board(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a snapshot of the latest staged rates as of the run date."""
    return build_rate_snapshot(read_input(spark, data_dir, STAGING), settings.run_date)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pairs with the largest absolute percent change on each staged date."""
    return find_top_movers(read_input(spark, data_dir, STAGING))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average crossovers in the staged series, which signal trend changes."""
    return find_crossovers(read_input(spark, data_dir, STAGING))


def rate_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rates that are outliers against their pair's recent history, which a range check can miss."""
    return find_spikes(read_input(spark, data_dir, STAGING))


def stale_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of five or more staged rows over which a pair's rate is unchanged."""
    return find_stale_runs(read_input(spark, data_dir, STAGING))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges that are missing from staging and need a backfill."""
    return find_gaps(read_input(spark, data_dir, STAGING))
