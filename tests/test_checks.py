"""Tests for data quality checks and the constraint audit of stored tables."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratehouse.errors import LoadAborted
from ratehouse.operators import checks
from ratehouse.plans.constraints import warehouse_constraint_audit
from ratehouse.plans.quality import quality_failing_rows
from ratehouse.plans.wide import build_wide, check_stored_wide, model_test_suite
from ratehouse.schemas import RAW, WIDE
from ratehouse.settings import DEFAULT_SETTINGS
from tests.awkward_tables import (
    make_timestamp,
    make_element,
    make_payload,
    write_tables,
)
from tests.rows import make_batches_df, day, make_df, values


@pytest.fixture
def amounts(spark):
    return make_df("amount int", [(None,), (None,), (0,), (1,), (1,), (5,)])


def test_nulls_fail_only_not_null_and_uniqueness(amounts):
    reference_df = make_df("code int, amount int", [(1, 0), (1, 5), (None, 0)])
    suite = {
        "missing": (checks.not_null("amount", "missing"), 2),
        "listed": (checks.accepted_values("amount", [1], "listed"), 2),
        "closed": (checks.accepted_range("amount", 0, 5, name="closed"), 0),
        "open": (
            checks.accepted_range("amount", 0, 5, inclusive=False, name="open"),
            2,
        ),
        "small": (checks.expression_is_true("amount", "amount < 1", "small"), 3),
        "known": (checks.references("amount", reference_df, "code", "known"), 2),
        "unique": (checks.unique_combination(["amount"], "unique"), 4),
    }
    results_df = checks.run_checks(amounts, [check for check, _ in suite.values()])
    expected = sorted(
        (name, failures, failures == 0) for name, (_, failures) in suite.items()
    )
    assert values(results_df, "check_name", "failures", "passed") == expected
    assert values(suite.pop("unique")[0].failing_rows(amounts)) == [(None, 2), (1, 2)]
    assert [check.failing_rows(amounts).count() for check, _ in suite.values()] == [
        n for _, n in suite.values()
    ]


def test_quality_gate_reports_check_name_and_sample_failing_row(amounts):
    checks.gate(amounts, [checks.accepted_range("amount", 0)], "sales")
    with pytest.raises(LoadAborted, match='sales: 1 .*"amount":5.* amount_range'):
        checks.gate(amounts, [checks.accepted_range("amount", highest=4)], "sales")
    with pytest.raises(LoadAborted, match="amount_unique"):
        checks.gate(amounts, [checks.unique_combination(["amount"])], "sales")


def test_audit_counts_match_python_reference(spark, data_dir):
    def read_table(name: str) -> dict[str, list]:
        return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pydict()

    fact = read_table("fact_exchange_rate")
    codes = set(read_table("dim_currency")["currency_code"])
    date_keys = {
        int(f"{day(n):%Y%m%d}")
        for n in range(-2000, 3000)
        if 2020 <= day(n).year <= 2030
    }
    expected = {
        ("mirror_response", "unique_key"): sum(
            n for n in Counter(read_table("mirror_response")["id"]).values() if n > 1
        ),
        ("fact_exchange_rate", "date_key"): sum(
            key not in date_keys for key in fact["date_key"]
        ),
        ("fact_exchange_rate", "base_currency"): sum(
            code not in codes for code in fact["base_currency"]
        ),
        ("fact_exchange_rate", "target_currency"): sum(
            code not in codes for code in fact["target_currency"]
        ),
    }
    audit_rows = values(
        warehouse_constraint_audit(spark, data_dir),
        "table_name",
        "check_name",
        "failures",
    )
    actual = {(table, check): failures for table, check, failures in audit_rows}
    assert len(actual) == 25
    assert actual == dict.fromkeys(actual, 0) | expected


def test_required_columns_bounds_and_checks_are_configurable(spark, tmp_path):
    records = [
        (1, make_timestamp(1), "bank", day(1), None, "THB", 5),
        (2, make_timestamp(1), "bank", day(1), "USD", None, 50),
    ]
    data_dir = write_tables(tmp_path, provider_rates=records)

    def get_failures(**options) -> list[tuple]:
        return values(
            quality_failing_rows(spark, data_dir, **options), "record_id", "check_name"
        )

    assert get_failures() == [(1, "base_not_null"), (2, "target_not_null")]
    custom_settings = replace(
        DEFAULT_SETTINGS, required_columns=("base_currency",), highest_rate=10
    )
    assert get_failures(settings=custom_settings) == [
        (1, "base_not_null"),
        (2, "rate_range"),
    ]
    assert get_failures(
        rules=[checks.accepted_values("target_currency", ["EUR"], "euro")]
    ) == [(1, "euro")]
    assert get_failures(rules=[]) == []


def test_model_suite_checks_can_be_added_and_removed(spark, tmp_path):
    doubled_rate_payload = make_payload(
        make_element("1"), make_element("2", '"2024-01-03"')
    )
    data_dir = write_tables(
        tmp_path, api_response=[(1, make_timestamp(3), "bank", doubled_rate_payload)]
    )
    daily_change_check = checks.accepted_range("daily_change_pct", -20, 20, name="calm")
    assert values(
        model_test_suite(spark, data_dir, on_staging=[], on_mart=[daily_change_check])
    ) == [("calm", 1, False)]


def test_stored_table_suites_pass_or_fail_independently(warehouse):
    warehouse[RAW].append(make_batches_df([(1, 3, make_payload(make_element("1")))]))
    build_wide(warehouse)
    snapshot_before = warehouse[WIDE].snapshot()
    lenient_checks = [checks.not_null("rate")]
    suites = {
        "strict": [checks.not_null("prev_rate"), *lenient_checks],
        "lax": lenient_checks,
        "none": [],
    }
    assert check_stored_wide(warehouse, suites) == {
        "strict": False,
        "lax": True,
        "none": True,
    }
    assert warehouse[WIDE].snapshot() == snapshot_before
