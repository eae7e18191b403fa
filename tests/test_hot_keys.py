"""Tests for hot-key splitting, forced on small inputs. Each strategy must reduce skew without changing the result."""

import random
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratehouse.analytics.conversion import find_shortest_routes
from ratehouse.analytics.network import enumerate_triangles
from ratehouse.operators.components import connected_components
from ratehouse.operators.lookup import join_summaries
from ratehouse.operators.numbering import with_row_number
from ratehouse.operators.rolling import LOOKBACK_ROWS, with_metrics
from ratehouse.operators.runs import find_value_runs
from ratehouse.operators.slicing import plan_slices
from ratehouse.schemas import PAIR, PUBLICATION_ORDER
from ratehouse.streaming.monitors import find_corrections
from tests.awkward_tables import make_timestamp
from tests.rows import (
    assert_same_rows,
    day,
    make_df,
    make_publications_df,
    make_rates_df,
    values,
)


@pytest.fixture
def lopsided(many_tasks):
    """Return skewed publications where one currency pair has about 90% of the rows, with many tied timestamps."""
    rng = random.Random(5)
    codes = rng.choices(["AAA", "EUR", "ZZZ"], [1, 18, 1], k=8000)
    return make_publications_df(
        (
            n,
            make_timestamp(rng.randint(1, 3)),
            "bank",
            day(1),
            "USD",
            code,
            rng.randint(-1, 3),
        )
        for n, code in enumerate(codes)
    )


def largest_partition_share(df) -> float:
    partition_sizes = Counter(df.select(F.spark_partition_id()).collect())
    return max(partition_sizes.values()) / partition_sizes.total()


def test_sliced_metrics_match_unsliced(lopsided):
    slices = plan_slices(
        lopsided, PAIR, PUBLICATION_ORDER, LOOKBACK_ROWS, slice_rows=400
    )
    assert slices.has_cuts
    series_window = Window.partitionBy(*PAIR).orderBy(*PUBLICATION_ORDER)
    assert_same_rows(
        slices.over(lopsided, with_metrics), with_metrics(lopsided, series_window)
    )


def test_slicing_rebalances_input_partitioned_by_series(lopsided):
    slices = plan_slices(
        lopsided, PAIR, PUBLICATION_ORDER, LOOKBACK_ROWS, slice_rows=300
    )
    assert (
        largest_partition_share(slices.over(lopsided.repartition(*PAIR), with_metrics))
        < 0.4
    )


def test_sliced_corrections_match_unsliced(lopsided):
    assert_same_rows(
        find_corrections(lopsided, slice_rows=150), find_corrections(lopsided)
    )


def test_runs_are_merged_across_slices(many_tasks):
    rng = random.Random(6)
    series = {
        "flat": [1] * 700,
        "restless": [n % 2 for n in range(700)],
        "mixed": [
            value
            for _ in range(30)
            for value in [rng.randint(1, 2)] * rng.choice([1, 2, 100, 250])
        ],
        "short": [1, 1, 2],
    }
    expected = []
    for name, numbers in series.items():
        start = 0
        for run_no, (value, run) in enumerate(groupby(numbers), 1):
            end = start + len(list(run))
            expected.append(
                (
                    name,
                    run_no,
                    value,
                    start,
                    end if end < len(numbers) else None,
                    end - start,
                )
            )
            start = end

    rows = [
        (name, pos, value) for name in series for pos, value in enumerate(series[name])
    ]
    df = make_df("name string, pos int, value int", rows)
    runs_df = find_value_runs(
        df, plan_slices(df, ["name"], ["pos"], slice_rows=100), "value"
    )
    assert values(
        runs_df, "name", "run_no", "value", "start.pos", "next_start.pos", "n_rows"
    ) == sorted(expected)


@pytest.mark.parametrize("task_links", [1_000_000, 60])
def test_connected_components_match_set_merging_reference(many_tasks, task_links):
    rng = random.Random(7)
    edges = (
        [("chain", n, n + 1) for n in range(200)]
        + [("hub", 0, n) for n in range(200)]
        + [("loop", 1, 1)]
    )
    edges += [("random", rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    expected: list[set] = []
    for graph, *endpoints in edges:
        nodes = {(graph, endpoint) for endpoint in endpoints}
        overlapping = [component for component in expected if component & nodes]
        expected = [component for component in expected if not component & nodes] + [
            nodes.union(*overlapping)
        ]

    components_df = connected_components(
        make_df("graph string, one_end int, other_end int", edges), task_links
    )
    rows = values(components_df, "graph", "component", "node")
    actual = [
        [(graph, node) for graph, _, node in members]
        for _, members in groupby(rows, lambda row: row[:2])
    ]
    assert sorted(actual) == sorted(map(sorted, expected))


@pytest.mark.parametrize("task_quotes", [500_000, 40])
def test_triangles_match_brute_force(many_tasks, task_quotes):
    rng = random.Random(9)
    codes = ["USD"] * 6 + [f"C{n:02}" for n in range(14)] + [None]
    dates = rng.choices([day(1), day(2), None], [8, 1, 1], k=250)
    quotes = [
        (quote_date, *rng.choices(codes, k=2), rng.randint(1, 999_999))
        for quote_date in dates
    ]
    valid_quotes = [
        quote for quote in quotes if None not in quote and quote[1] != quote[2]
    ]
    expected = [
        (*direct, first_leg[3] * second_leg[3])
        for first_leg, second_leg in product(valid_quotes, repeat=2)
        if (first_leg[0], first_leg[2]) == second_leg[:2]
        for direct in valid_quotes
        if direct[:3] == (*first_leg[:2], second_leg[2])
    ]
    assert values(enumerate_triangles(make_rates_df(quotes), task_quotes)) == sorted(
        expected
    )


def test_triangles_for_hot_date_are_distributed_across_partitions(many_tasks):
    quotes_df = make_rates_df(
        (day(1), f"C{base:02}", f"C{target:02}", 1)
        for base, target in product(range(20), repeat=2)
    )
    assert largest_partition_share(enumerate_triangles(quotes_df, task_quotes=60)) < 0.3


def test_salted_join_matches_unsalted_join(many_tasks):
    df = make_df(
        "n int, key string",
        enumerate(["hot"] * 2000 + [None] * 2000 + ["cold", "unlisted"] * 5),
    )
    filtered_df = df.filter("key != 'unlisted'")
    summaries_df = filtered_df.groupBy("key").agg(
        F.max("n").alias("top"), F.count("*").alias("n_rows")
    )
    salted_df = join_summaries(
        df, summaries_df, ["key"], broadcast_rows=0, salt_rows=40
    )
    assert_same_rows(salted_df, df.join(summaries_df.drop("n_rows"), "key", "left"))
    assert largest_partition_share(salted_df) < 0.25


def test_rows_are_numbered_consecutively_across_partitions(many_tasks):
    keys = random.Random(8).sample(range(10**6), 3000)
    numbered_df = with_row_number(
        make_df("key int", zip(keys)), ["key"], "number", first=11
    )
    assert values(numbered_df, "number", "key") == list(enumerate(sorted(keys), 11))
    assert largest_partition_share(numbered_df) < 0.25


def test_shortest_routes_reach_end_of_long_quote_chain(spark):
    chain_df = make_rates_df(
        (day(n), f"C{n:02d}", f"C{n + 1:02d}", 2) for n in range(34)
    )
    assert values(find_shortest_routes(chain_df, "C00"), "hops", "units") == [
        (hops, 2**hops) for hops in range(1, 35)
    ]
