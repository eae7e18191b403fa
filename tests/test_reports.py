"""Tests for the analytics reports, using series small enough to verify by hand."""

import math
from datetime import date
from decimal import Decimal

import pytest

from ratehouse.analytics import conversion, network, revisions, risk, trends
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from tests.awkward_tables import make_element, make_payload
from tests.rows import make_batches_df, day, make_df, make_rates_df, values

pytestmark = pytest.mark.usefixtures("spark")


def series(**rates_by_code: list | dict):
    """Build a DataFrame of USD rates. Each target currency takes a list starting at day 1 or a dict keyed by day."""
    daily_rates_by_code = {
        code: rates if isinstance(rates, dict) else dict(enumerate(rates, 1))
        for code, rates in rates_by_code.items()
    }
    return make_rates_df(
        (day(n), "USD", code, rate)
        for code, rates in daily_rates_by_code.items()
        for n, rate in rates.items()
    )


def test_max_drawdown_breaks_ties_by_earliest_date_and_recovers_at_peak_rate():
    drawdowns_df = risk.max_drawdowns(
        series(EUR=[8, 10, 10, 6, 0, 6, 10, 20, 15], JPY=[3, 1], THB=[1, 2])
    )
    assert [row[1:] for row in values(drawdowns_df)] == [
        ("EUR", day(2), 10, day(4), 6, 40, day(7)),
        ("JPY", day(1), 3, day(2), 1, Decimal("66.6667"), None),
        ("THB", day(1), 1, day(1), 1, 0, day(2)),
    ]


def test_gap_detection_ignores_weekends_and_days_without_any_rates():
    # Day 1 is a Monday. No pair has a rate on day 4, and EUR has an extra rate on Saturday, day 6.
    staging_df = series(
        EUR=dict.fromkeys([1, 2, 3, 5, 6, 8, 9, 10, 11], 1),
        THB=dict.fromkeys([2, 9, 10], 1),
    )
    assert values(trends.find_gaps(staging_df)) == [("USD", "THB", day(3), day(8), 3)]


def test_crossover_requires_prior_trend_and_skips_ties():
    # The moving averages are equal on rows 30 and 32; row 31 sets the initial trend.
    crossovers_df = trends.find_crossovers(series(THB=[10] * 30 + [17, 3, 3, 24]))
    assert values(crossovers_df, "source_date", "ma_7d", "ma_30d", "direction") == [
        (day(33), 9, Decimal("9.766667"), "down"),
        (day(34), 11, Decimal("10.233333"), "up"),
    ]


def test_spike_detection_uses_preceding_30_rows_as_baseline():
    baseline_rates = [9, 11] * 15
    spikes_df = trends.find_spikes(
        series(
            EUR=[*baseline_rates, 15],
            GBP=[*baseline_rates, 14],
            JPY=[5] * 30 + [6],
            THB=[5] * 29 + [99],
        )
    )
    stddev = math.sqrt(30 / 29)
    assert values(
        spikes_df, "target_currency", "prior_mean", "prior_volatility", "z_score"
    ) == [
        ("EUR", 10, pytest.approx(stddev), pytest.approx(5 / stddev)),
        ("JPY", 5, 0, None),
    ]


def test_rate_snapshot_uses_calendar_days_and_ignores_future_and_zero_rates():
    staging_df = series(
        EUR={-310: 99, -309: 9, 25: 4, 26: 1, 55: 5, 58: 0, 62: 77}, THB={61: 2}
    )
    assert [
        row[1:] for row in values(trends.build_rate_snapshot(staging_df, day(61)))
    ] == [
        ("EUR", day(55), 5, 6, 4, 25, 1, 9),
        ("THB", day(61), 2, 0, None, None, 2, 2),
    ]


def test_month_end_rates_are_point_in_time_correct():
    revised_payload = make_payload(
        make_element("2", '"2024-01-30"'), make_element("3", '"2024-01-31"')
    )
    initial_payload = make_payload(make_element("1", '"2024-01-30"'))
    latest_payload = make_payload(make_element("4", '"2024-01-31"'))
    raw_df = make_batches_df(
        [(1, 30, initial_payload), (2, 32, revised_payload), (3, 61, latest_payload)]
    )
    month_end_df = revisions.month_end_rates(raw_df, DEFAULT_SETTINGS)
    assert values(
        month_end_df, "month_end", "source_date", "known_rate", "current_rate"
    ) == [
        (day(31), day(30), 1, 2),
        (day(60), day(31), 3, 4),
    ]


def test_triangle_check_flags_deviations_above_one_percent_in_quoted_directions_only():
    quotes = {
        "AC": 100,
        "AB": 10,
        "BC": "10.1",
        "AD": 10,
        "DC": "10.11",
        "AE": 10,
        "CE": 1,
    }
    inconsistencies_df = network.find_triangular_inconsistencies(
        make_rates_df((day(1), *pair, rate) for pair, rate in quotes.items())
    )
    assert [row[1:] for row in values(inconsistencies_df)] == [
        ("A", "C", 100, 2, 1),
        ("A", "E", 10, 1, 1),
    ]


def test_correctly_rounded_inverse_is_consistent():
    inverses = {1: "0.000011", 2: "0.000012", 3: "0.00011"}
    quotes = [(day(n), "LBP", "USD", rate) for n, rate in inverses.items()]
    quotes += [(day(n), "USD", "LBP", 89500) for n in inverses]
    assert values(
        network.find_inconsistent_inverses(make_rates_df(quotes)), "source_date"
    ) == [(day(2),), (day(3),)]


def test_conversion_uses_as_of_rate_despite_far_future_date(capsys):
    staging_df = series(THB={2: 30, 4: 0, 5: 40}).union(
        make_rates_df([(date(9024, 1, 3), "USD", "THB", 99)])
    )
    amounts_df = make_df(
        "day date, amount double",
        [(None, 1), *[(day(n), 2) for n in (1, 2, 4, 4, 5, 900)]],
    )
    converted_df = conversion.convert_amounts(
        amounts_df, "day", staging_df, Settings(day(61), quotes=("THB",))
    )
    assert [value for _, value in values(converted_df, "day", "converted")] == [
        None,
        None,
        60,
        60,
        60,
        80,
        80,
    ]
    converted_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
