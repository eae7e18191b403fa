"""Tests for approximate queries against exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from ratehouse.analytics.providers import approx_busiest_pairs
from ratehouse.analytics.raw_log import approx_raw_coverage
from ratehouse.analytics.risk import approx_change_quantiles
from ratehouse.operators import duckdb_sql as sql
from tests.compare import connect
from tests.rows import values


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_busiest_pairs_are_those_with_at_least_one_percent_of_rows(spark, data_dir):
    counts = run_reference_query(
        f"select {sql.PAIR}, count(*) from provider_rates group by all", data_dir
    )
    counts = [row for row in counts if None not in row]
    total = sum(n_rows for *_, n_rows in counts)
    expected = sorted(
        (*pair, n_rows, total) for *pair, n_rows in counts if n_rows * 100 >= total
    )
    assert values(approx_busiest_pairs(spark, data_dir)) == expected


def test_coverage_is_within_five_percent(spark, data_dir):
    query = f"""
        select source, count(*), count(distinct ({sql.PAIR})), count(distinct ({sql.RATE_KEY}))
        from ({sql.COMPLETE_FLOAT_RECORDS}) group by rollup (source)"""
    expected = {
        source: counts for source, *counts in run_reference_query(query, data_dir)
    }
    rows = values(approx_raw_coverage(spark, data_dir))
    assert len(rows) == len(expected)
    assert rows[0][:2] == ("all", "")
    for scope, source, n_records, *estimates in rows:
        expected_records, *exact_counts = expected[
            source if scope == "source" else None
        ]
        assert n_records == expected_records
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantiles_are_observed_changes_within_rank_tolerance(spark, data_dir):
    query = f"""
        select target_currency, list(change * 100 order by change) from ({sql.CHANGES})
        where change is not null group by all"""
    expected = dict(run_reference_query(query, data_dir))
    rows = values(approx_change_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (target, len(changes)) for target, changes in expected.items()
    )
    for target, n_changes, *estimates in rows:
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(expected[target], estimate) + 1,
                bisect_right(expected[target], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * n_changes) <= 0.001 * n_changes + 1
                for rank in ranks
            )
