"""Tests for payload parsing, using Python's JSON parser as the reference. All payloads, valid or not, are synthetic."""

import json
import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ratehouse.frames import apply_pipe_steps
from ratehouse.functions.json_text import DUPLICATE_KEYS_CONF, allow_duplicate_keys
from ratehouse.operators import payloads
from ratehouse.operators.unnest import unnest_steps
from ratehouse.schemas import RATE_KEY
from tests.awkward_tables import make_element, make_payload
from tests.rows import assert_same_rows, make_batches_df, day, values

EDGE_CASE_VALUES = {
    "date": [
        '"2024-02-30"',
        '"2024-1-2"',
        '"0000-01-01"',
        '"2024-01-02\\n"',
        "20240102",
        "null",
        '["2024-01-02"]',
    ],
    "base": [
        '"USDX"',
        '""',
        '"\\u0055S"',
        '"a,1"',
        '"😀é"',
        '"123"',
        "123",
        "false",
        "null",
        "{}",
    ],
    "quote": ['" eu"', '"true"', '"\\"\\\\"', "-1.5", "[]", "null"],
    "rate": [
        *[
            "1.2345675",
            "-0.0000005",
            "5e-7",
            "12345675E-7",
            "0.12345649999999999999999",
            "1.00000050000000000001",
        ],
        *[
            "999999.9999994",
            "999999.9999995",
            "1e7",
            "1e-400",
            "1e400",
            "-0.0",
            "0",
            "123456789012345678901234567890",
        ],
        *[
            '"0.91"',
            '"1.5e2"',
            '"NaN"',
            '"Infinity"',
            '"01"',
            '"1."',
            '"+1"',
            '"1d"',
            '""',
            "true",
            "null",
            "[1]",
        ],
    ],
}
VALID_VALUES = {
    "date": '"2024-01-02"',
    "base": '"USD"',
    "quote": '"THB"',
    "rate": "34.125",
}


def generate_payload(rng: random.Random) -> str:
    def generate_value(key: str) -> str:
        return (
            rng.choice(EDGE_CASE_VALUES[key])
            if rng.random() < 0.2
            else VALID_VALUES[key]
        )

    def generate_element() -> str:
        if rng.random() < 0.04:
            return rng.choice(
                [
                    "null",
                    "7",
                    '"text"',
                    '""',
                    "[]",
                    make_payload(make_element("1")),
                    json.dumps(make_element("1")),
                ]
            )
        keys = [key for key in VALID_VALUES if rng.random() < 0.97] + rng.sample(
            list(VALID_VALUES), rng.random() < 0.1
        )
        members = [f'"{key}": {generate_value(key)}' for key in keys]
        members += rng.sample(
            ['"Rate": 2', '"note": {"rate": 3}', '"error": "]"'], rng.random() < 0.2
        )
        rng.shuffle(members)
        return "{" + ",\n".join(members) + "}"

    text = make_payload(*[generate_element() for _ in range(rng.randrange(4))])
    malformed_payloads = [
        text[:-1],
        text + "]",
        text + ",[]",
        text[1:-1],
        text.replace('"', "'"),
        text[:-1] + ",]",
        "[NaN]",
    ]
    return rng.choice(malformed_payloads) if rng.random() < 0.1 else text


def read_element(value: object) -> tuple | str:
    """Return the parsed record with a decimal rate, or the rejection reason if the element is invalid."""
    if not isinstance(value, dict):
        return "not_object"
    rate = value.get("rate")
    date_text = value.get("date")
    codes = (value.get("base"), value.get("quote"))
    if rate is None:
        return "no_rate"
    if isinstance(rate, str) and re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", rate
    ):
        rate = Decimal(rate)
    if not isinstance(rate, Decimal) or math.isinf(rate):
        return "bad_rate"
    if abs(rate) >= Decimal("999999.9999995"):
        return "rate_overflow"
    try:
        source_date = date.fromisoformat(date_text)
    except (TypeError, ValueError):
        return "bad_date"
    if not all(isinstance(code, str) for code in codes):
        return "bad_code"
    return (
        source_date,
        *[code[:3].ljust(3) for code in codes],
        rate.quantize(Decimal("0.000001"), ROUND_HALF_UP),
    )


def reference_parse_payload(text: str) -> dict[int, tuple | str]:
    """Map each array position to its parsed record or rejection reason."""
    try:
        parsed = json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        parsed = None
    return (
        dict(enumerate(map(read_element, parsed)))
        if isinstance(parsed, list)
        else {-1: "not_array"}
    )


def test_parser_matches_python_reference_on_random_payloads(spark):
    rng = random.Random(1)
    raw_payloads = [generate_payload(rng) for _ in range(4000)]
    expected = {
        (n, pos): result
        for n, text in enumerate(raw_payloads)
        for pos, result in reference_parse_payload(text).items()
    }

    elements_df = payloads.parse_exact_elements(
        make_batches_df((n, 1, text) for n, text in enumerate(raw_payloads)),
        with_content=True,
    )
    rows = values(elements_df, "id", "pos", "reason", *RATE_KEY, "rate")
    assert len(rows) == len(expected)
    assert {
        (n, pos): reason or tuple(record) for n, pos, reason, *record in rows
    } == expected


def test_rates_round_half_away_from_zero(spark):
    rng = random.Random(12)
    midpoints = [
        Decimal(rng.randrange(-(10**digits), 10**digits) * 10 + 5).scaleb(-7)
        for digits in [*range(12)] * 1000
    ]
    elements_df = payloads.parse_exact_elements(
        make_batches_df(
            [
                (
                    1,
                    1,
                    make_payload(
                        *[make_element(str(midpoint)) for midpoint in midpoints]
                    ),
                )
            ]
        )
    )
    expected_rates = [
        midpoint.quantize(Decimal("0.000001"), ROUND_HALF_UP) for midpoint in midpoints
    ]
    assert values(elements_df, "pos", "rate") == list(enumerate(expected_rates))


def test_deduplication_prefers_latest_fetch_then_highest_id_then_last_position(spark):
    date_1, date_2, date_3, date_4 = (f'"{day(n)}"' for n in (1, 2, 3, 4))
    raw_df = make_batches_df(
        [
            (
                1,
                9,
                make_payload(
                    make_element("1", date_1),
                    make_element("9", date_2),
                    make_element("4", date_4),
                ),
            ),
            (
                2,
                9,
                make_payload(
                    make_element("2", date_2),
                    make_element("9", date_3),
                    make_element("3", date_3),
                ),
            ),
            (3, 5, make_payload(make_element("9", date_1))),
            (4, 10, make_payload(make_element("null", date_4))),
        ]
    )
    latest_df = payloads.get_latest_rates(payloads.parse_exact_elements(raw_df))
    assert values(latest_df, "source_date", "rate") == [
        (day(n), n) for n in (1, 2, 3, 4)
    ]


def test_splits_elements_into_latest_rates_and_distinct_rejects(spark):
    rng = random.Random(2)
    raw_df = make_batches_df(
        [(n, n % 5, generate_payload(rng)) for n in range(200)] * 2
    )
    elements_df = payloads.parse_float_elements(raw_df, with_content=True)
    with payloads.sifted(elements_df) as (latest_df, rejects_df):
        assert_same_rows(latest_df, payloads.get_latest_rates(elements_df))
        assert_same_rows(rejects_df, payloads.get_rejects(elements_df).distinct())


def test_multi_megabyte_payload_is_fully_parsed(spark):
    text = make_payload(*[make_element("1")] * 50_000, '"no object"', make_element("2"))
    with payloads.sifted(
        payloads.parse_exact_elements(
            make_batches_df([(1, 1, text)]), with_content=True
        )
    ) as (latest_df, rejects_df):
        assert values(latest_df, "pos", "rate") == [(50_001, 2)]
        assert values(rejects_df, "pos", "content") == [(50_000, '"no object"')]


def test_element_text_is_extracted_only_for_payloads_with_possible_rejects(spark):
    valid_elements = [
        make_element("0.00012"),
        make_element('"34.5"'),
        make_element("-7"),
    ]
    invalid_elements = [make_element(rate) for rate in ('"1,5"', "1000000", "null")]
    invalid_elements += [
        make_element("1", '"2024-02-30"'),
        make_element("1", quote="null"),
    ]
    raw_df = make_batches_df(
        [
            (0, 1, make_payload(*valid_elements)),
            *[
                (n, 1, make_payload(*valid_elements, element))
                for n, element in enumerate(invalid_elements, 1)
            ],
        ]
    )
    assert values(
        apply_pipe_steps(raw_df, unnest_steps(with_content=True)).filter("id = 0"),
        "content",
    ) == [("null",)] * len(valid_elements)
    rejects_df = payloads.get_rejects(
        payloads.parse_exact_elements(raw_df, with_content=True)
    )
    assert [
        json.loads(text) for _, text in values(rejects_df, "id", "content")
    ] == list(map(json.loads, invalid_elements))


def test_allow_duplicate_keys_raises_instead_of_overriding_session_conf(spark):
    session = spark.newSession()
    session.conf.set(DUPLICATE_KEYS_CONF, "false")
    with pytest.raises(RuntimeError, match=DUPLICATE_KEYS_CONF):
        allow_duplicate_keys(session)
    assert session.conf.get(DUPLICATE_KEYS_CONF) == "false"
