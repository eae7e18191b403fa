"""Tests for rolling metrics and their incremental refresh."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratehouse.functions.decimals import round_double
from ratehouse.operators.reach import find_affected_partitions
from ratehouse.operators.rolling import with_decayed_sums, with_metrics
from ratehouse.plans.wide import refresh_wide, upsert_wide
from ratehouse.schemas import EXACT_WIDE, METRICS
from tests.awkward_tables import make_timestamp
from tests.rows import (
    assert_same_rows,
    day,
    make_df,
    make_publications_df,
    make_rates_df,
    values,
)


@pytest.mark.parametrize(
    ("rate_type", "number"), [("decimal(12,6)", Decimal), ("double", float)]
)
def test_metrics_for_series_with_date_gap(spark, rate_type, number):
    rates_df = make_rates_df(
        (day(n), "USD", "THB", rate)
        for n, rate in ((2, "34.1"), (3, "34.25"), (5, "34"))
    )
    metrics_df = with_metrics(
        rates_df.withColumn("rate", F.col("rate").cast(rate_type))
    )
    assert values(metrics_df, "source_date", *METRICS) == [
        (day(2), None, None, number("34.1"), number("34.1"), None),
        (day(3), *map(number, ("34.1", "0.4399", "34.175", "34.175")), 0.106066),
        (
            day(5),
            *map(number, ("34.25", "-0.7299", "34.116667", "34.116667")),
            0.125831,
        ),
    ]


def test_doubles_of_any_magnitude_round_half_away_from_zero(spark):
    numbers = [0.125, -0.125, -0.001, 1e300, float("inf"), None]
    rounded_df = make_df("x double", [(x,) for x in numbers]).select(
        round_double(F.col("x"), 2)
    )
    assert [repr(x) for (x,) in rounded_df.collect()] == [
        "0.13",
        "-0.13",
        "0.0",
        "1e+300",
        "inf",
        "None",
    ]


def test_affected_partitions_span_date_gaps_but_stay_within_window_frames(warehouse):
    table = warehouse[EXACT_WIDE]
    upsert_wide(
        warehouse,
        make_rates_df(
            (day(n), "USD", "THB", 1) for n in [*range(1, 101), *range(250, 367)]
        ),
    )
    affected_df = table.read(
        find_affected_partitions(
            table,
            make_rates_df([(day(100), "USD", "THB", 2), (day(400), "USD", "NEW", 2)]),
        )
    )
    assert values(
        affected_df.select(F.month("source_date").alias("month")).distinct()
    ) == [(3,), (4,), (9,), (10,)]


def test_affected_partition_lookup_scans_only_nearby_months_for_dense_series(
    warehouse, monkeypatch
):
    table = warehouse[EXACT_WIDE]
    scanned_segments = []
    upsert_wide(
        warehouse,
        make_rates_df(
            (day(n), "USD", code, 1)
            for n in range(1, 367)
            for code in ("THB", "EUR", "JPY")
        ),
    )
    monkeypatch.setattr(
        table,
        "scan",
        lambda segments, scan=table.scan: scanned_segments.extend(segments)
        or scan(segments),
    )
    assert (
        len(
            find_affected_partitions(
                table, make_rates_df([(day(170), "USD", "THB", 2)])
            )
        )
        == 3
    )
    assert len(scanned_segments) == 5


def test_affected_partition_lookup_skips_scan_when_most_months_change(
    warehouse, monkeypatch
):
    table = warehouse[EXACT_WIDE]
    scanned_segments = []
    upsert_wide(
        warehouse, make_rates_df((day(n), "USD", "THB", 1) for n in range(1, 367))
    )
    monkeypatch.setattr(
        table,
        "scan",
        lambda segments, scan=table.scan: scanned_segments.extend(segments)
        or scan(segments),
    )
    changes_df = make_rates_df((day(n), "USD", "THB", 2) for n in range(10, 330, 20))
    assert find_affected_partitions(table, changes_df) == set(table.snapshot().parts)
    assert not scanned_segments


def test_initial_refresh_writes_one_file_per_partition(spark, warehouse, many_tasks):
    table = warehouse[EXACT_WIDE]
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        refresh_wide(
            table,
            make_publications_df(
                (n, make_timestamp(1), "bank", day(n), "USD", "THB", n)
                for n in range(1, 731)
            ),
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_shuffle_partitions)
    assert len(table.read().inputFiles()) == len(table.snapshot().parts) == 24


def test_refresh_rewrites_30_rows_per_change_and_is_idempotent(warehouse):
    table = warehouse[EXACT_WIDE]
    upsert_wide(
        warehouse,
        make_rates_df(
            (day(n), "USD", code, n) for n in range(1, 200) for code in ("THB", "EUR")
        ),
        make_timestamp(200),
    )
    revision_df = make_publications_df(
        [(1, make_timestamp(200), "bank", day(70), "USD", "THB", 5)]
    )

    assert refresh_wide(table, revision_df, make_timestamp(201)) == 30
    assert refresh_wide(table, revision_df, make_timestamp(202)) == 0
    rewritten_df = table.read().filter(F.to_date("refreshed_at") > day(200))
    assert values(rewritten_df, "source_date", "target_currency") == [
        (day(n), "THB") for n in range(70, 100)
    ]


def test_incremental_refresh_matches_full_rebuild_for_sparse_and_dense_series(
    warehouse,
):
    rng = random.Random(3)
    densities = {"THB": 1.0, "EUR": 0.4, "JPY": 0.05}
    current_rates = {
        (day(n), "USD", code): rng.randint(-3, 50)
        for n in range(900)
        for code in densities
        if rng.random() < densities[code]
    }
    upsert_wide(
        warehouse, make_rates_df((*key, rate) for key, rate in current_rates.items())
    )
    for codes in (["THB", "THB", "EUR"], ["JPY", "NEW"]):
        changes = {
            (day(rng.randint(-20, 920)), "USD", code): rng.randint(51, 99)
            for code in codes
        }
        refresh_wide(
            warehouse[EXACT_WIDE],
            make_publications_df(
                (1, make_timestamp(1), "bank", *key, changes[key]) for key in changes
            ),
        )
        current_rates |= changes
    rebuilt_df = with_metrics(
        make_rates_df((*key, rate) for key, rate in current_rates.items())
    )
    assert_same_rows(warehouse[EXACT_WIDE].read(), rebuilt_df)


def test_decayed_sums_match_recurrence_across_blocks(spark):
    rng, decay = random.Random(4), 0.5
    terms = [rng.randint(1, 999_999) for _ in range(2500)]
    expected = [0.0]
    for term in terms:
        expected.append(decay * expected[-1] + term)

    rates_df = make_rates_df(
        (day(n), "USD", "THB", term) for n, term in enumerate(terms)
    )
    sums_df = with_decayed_sums(
        rates_df.withColumn("total", F.col("rate").cast("double")), ["total"], decay
    )
    assert [
        total for _, total in values(sums_df, "source_date", "total")
    ] == pytest.approx(expected[1:], rel=1e-12)
