"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ratehouse import Warehouse, frames
from ratehouse.analytics import network, trends
from ratehouse.frames import create_empty_df
from ratehouse.operators.merge import merge_rows, upsert
from ratehouse.plans import landing, mirror, request, staging, star
from ratehouse.schemas import DIM_CURRENCY, FACT, INBOX, MIRROR, RATE_KEY, RAW, STAGING
from ratehouse.sources.inputs import read_input
from tests.rows import day, make_rates_df


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast disabled to simulate large tables.

    The plan excludes the subqueries that a view uses to look up its table's latest commit.
    """

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out.partition("===== Subqueries")[0]

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def write_plans(plan_of, monkeypatch) -> list[str]:
    """Capture the plans of all subsequent table writes, with repartitioning of small inputs disabled."""
    plans, original_save = [], DataFrameWriter.save

    def explain_and_save(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    monkeypatch.setattr(frames, "_SMALL_BYTES_PER_CORE", 0)
    return plans


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_all_metrics_share_one_shuffle_and_one_sort(spark, sample_dir, plan_of):
    plan = plan_of(star.star_metrics_view(spark, sample_dir))
    assert [count(operator, plan) for operator in ("Exchange", "Sort", "Window")] == [
        1,
        1,
        1,
    ]
    assert "refreshed_at" not in plan


def test_currency_pair_filter_is_pushed_down_through_view(spark, sample_dir, plan_of):
    plan = plan_of(
        star.star_metrics_view(spark, sample_dir).filter("target_currency = 'THB'")
    )
    assert "EqualTo(target_currency,THB)" in plan


def test_watermark_filters_are_pushed_down(spark, sample_dir, plan_of):
    assert "GreaterThan(id,7)" in plan_of(
        mirror.filter_above_watermark(read_input(spark, sample_dir, RAW), 7)
    )
    assert "GreaterThanOrEqual(source_date," in plan_of(
        request.request_window_extract(spark, sample_dir)
    )


def test_staging_parses_json_once_and_uses_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(staging.staging_view_float(spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert "partial_max" in plan


def test_foreign_keys_are_checked_without_a_shuffle(spark, sample_dir, plan_of):
    assert count("Exchange", plan_of(star.check_references(spark, sample_dir))) == 0


def test_merge_shuffles_once_and_skips_union_for_empty_target(
    spark, sample_dir, plan_of
):
    staging_df = read_input(spark, sample_dir, STAGING)
    plan = plan_of(merge_rows(staging_df, staging_df, RATE_KEY, ["rate"]))
    assert [count(operator, plan) for operator in ("Exchange", "Sort")] == [1, 0]
    assert (
        count(
            "Union",
            plan_of(
                merge_rows(
                    create_empty_df(spark, STAGING.schema),
                    staging_df,
                    RATE_KEY,
                    ["rate"],
                )
            ),
        )
        == 0
    )


def test_top_movers_applies_window_group_limit_before_and_after_shuffle(
    spark, sample_dir, plan_of
):
    assert (
        count("WindowGroupLimit", plan_of(trends.daily_top_movers(spark, sample_dir)))
        == 2
    )


def test_upsert_write_shuffles_once(spark, sample_dir, write_plans):
    upsert(
        Warehouse.scratch(spark, sample_dir, STAGING)[STAGING],
        read_input(spark, sample_dir, STAGING),
    )
    assert [count("Exchange", plan) for plan in write_plans] == [1]


def test_mirror_sync_does_not_shuffle(spark, sample_dir, write_plans):
    mirror.sync_mirror(Warehouse.scratch(spark, sample_dir, RAW, MIRROR))
    assert [count("Exchange", plan) for plan in write_plans] == [0, 0]


def test_ordered_export_sorts_once(spark, sample_dir, write_plans, plan_of):
    assert count("Exchange", plan_of(mirror.ndjson_export(spark, sample_dir))) == 0
    assert [plan.count("rangepartitioning") for plan in write_plans] == [1]


def test_landing_shuffles_bodies_once_without_range_partitioning(
    spark, sample_dir, write_plans
):
    landing.land_files(
        Warehouse.scratch(spark, sample_dir, RAW), read_input(spark, sample_dir, INBOX)
    )
    exchanges = re.findall(r"\) Exchange\n(.*)\n(.*)", write_plans[-1])
    assert [
        partitioning.split("(")[0]
        for columns, partitioning in exchanges
        if "valueSet" in columns
    ] == ["Arguments: hashpartitioning"]
    assert "rangepartitioning" not in write_plans[-1]


def test_fact_and_quarantine_writes_reuse_cached_foreign_key_check(
    spark, sample_dir, write_plans
):
    star.load_fact(Warehouse.scratch(spark, sample_dir, STAGING, FACT, DIM_CURRENCY))
    assert [count("InMemoryTableScan", plan) for plan in write_plans] == [1, 1]


def test_triangle_enumeration_shuffles_only_quotes_and_daily_counts(plan_of):
    plan = plan_of(
        network.enumerate_triangles(
            make_rates_df((day(1), *pair, 1) for pair in ("AB", "BC", "AC"))
        )
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert "SortMergeJoin" not in plan
