"""Small input tables that cover edge cases. All content, including the malformed JSON, is synthetic test data."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_INSTANT = pa.timestamp("us", "UTC")
_CLOCK = pa.timestamp("us")
_RATE = pa.decimal128(12, 6)
_TEXT = pa.string()
_PAIR_RATE_COLUMNS = {"base_currency": _TEXT, "target_currency": _TEXT, "rate": _RATE}
_BATCH_COLUMNS = {
    "id": pa.int64(),
    "fetched_at": _INSTANT,
    "source": _TEXT,
    "payload": _TEXT,
}
_PUBLICATION_COLUMNS = {
    "record_id": pa.int64(),
    "published_at": _INSTANT,
    "provider": _TEXT,
}

TABLE_SCHEMAS = {
    "api_response": _BATCH_COLUMNS,
    "mirror_response": _BATCH_COLUMNS,
    "response_inbox": {
        "file_name": _TEXT,
        "received_at": _INSTANT,
        "source": _TEXT,
        "body": _TEXT,
    },
    "export_lines": {"file_name": _TEXT, "line_no": pa.int64(), "line_text": _TEXT},
    "provider_rates": {
        **_PUBLICATION_COLUMNS,
        "source_date": pa.date32(),
        **_PAIR_RATE_COLUMNS,
    },
    "stg_exchange_rate": {
        "source_date": pa.date32(),
        **_PAIR_RATE_COLUMNS,
        "loaded_at": _CLOCK,
    },
    "fact_exchange_rate": {
        "date_key": pa.int32(),
        **_PAIR_RATE_COLUMNS,
        "refreshed_at": _CLOCK,
    },
    "dim_currency": {"currency_code": _TEXT, "currency_name": _TEXT},
    "stored_calendar": {
        "date_key": pa.int64(),
        "full_date": pa.date32(),
        **dict.fromkeys(["year_number", "quarter_number", "month_number"], pa.int32()),
        "month_name": _TEXT,
        **dict.fromkeys(["week_of_year", "day_of_week"], pa.int32()),
        "day_name": _TEXT,
    },
    "events": {"event_id": pa.int64(), "ts": _CLOCK, "value": pa.float64()},
}

LOADED_AT = datetime(2024, 2, 1, 12)
LARGEST = Decimal("999999.999999")
SMALLEST = Decimal("0.000001")


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_timestamp(day: int, hour: int = 0, microsecond: int = 0) -> datetime:
    """Build a UTC timestamp, where day 1 is 2024-01-01."""
    return datetime(2024, 1, 1, hour, microsecond=microsecond, tzinfo=UTC) + timedelta(
        days=day - 1
    )


def make_element(
    rate: str, day: str = '"2024-01-02"', base: str = '"USD"', quote: str = '"THB"'
) -> str:
    """Build a payload element from four JSON-encoded values."""
    return f'{{"date": {day}, "base": {base}, "quote": {quote}, "rate": {rate}}}'


def make_payload(*elements: str) -> str:
    """Build a JSON array from the given elements."""
    return f"[{', '.join(elements)}]"


def _make_payloads() -> list[str]:
    rates = [
        "1.2345675",
        "-1.2345675",
        '"0.91"',
        "1.5e2",
        "0",
        "999999.9999994",
        "999999.9999995",
        "1e7",
        "null",
    ]
    rates += [
        '"NaN"',
        '""',
        '"1,5"',
        '" 1"',
        "true",
        "[1]",
        '{"a": 1}',
        "0.0000004",
        "5e-7",
    ]
    days = [
        '"2024-02-30"',
        '"2024-1-2"',
        "null",
        "20240102",
        '"0001-01-01"',
        '"9999-12-31"',
        '"2024-01-02 "',
    ]
    codes = [
        '"USDX"',
        '"US"',
        '""',
        '"usd"',
        '"É€😀x"',
        "null",
        "123",
        "true",
        '"123"',
        '["USD"]',
    ]
    return [
        make_payload(
            *[
                make_element(rate, f'"2024-01-{day:02d}"')
                for day, rate in enumerate(rates, 1)
            ]
        ),
        make_payload(*[make_element("2.5", day) for day in days]),
        make_payload(
            *[make_element(f"3.{index}", base=code) for index, code in enumerate(codes)]
        ),
        make_payload(
            *[
                make_element(f"4.{index}", quote=code)
                for index, code in enumerate(codes)
            ]
        ),
        make_payload(
            "null",
            "5",
            '"text"',
            "[]",
            "{}",
            json.dumps(make_element("9")),
            make_element("6", quote='"EUR"'),
        ),
        make_payload(
            make_element("1"), make_element("2"), make_element("2"), make_element("1")
        ),
        f"\n[\r\n{make_element('7', quote=json.dumps('JPY'))}\n] ",
        *[
            "[]",
            "null",
            "503",
            '"closed"',
            make_element("8"),
            "",
            "[1] trailing",
            '[{"date": "2024-',
            "<html>\n</html>",
        ],
        make_payload(
            make_element("null"),
            make_element("5.5", '"2023-12-29"'),
            make_element("5.6", '"2024-03-05"'),
        ),
    ]


def _make_staged_rates(rng: random.Random) -> dict[tuple[date, str, str], Decimal]:
    days = [date(2023, 12, 10) + timedelta(days=offset) for offset in range(70)]
    currency_pairs = [
        ("USD", "THB"),
        ("USD", "EUR"),
        ("EUR", "THB"),
        ("THB", "USD"),
        ("USD", "K7Q"),
        ("usd", "EU "),
    ]
    rates = {
        (day, *pair): Decimal(rng.randint(980_000, 1_020_000)).scaleb(-6)
        for pair in currency_pairs
        for day in days
        if rng.random() < (0.9 if day.weekday() < 5 else 0.1)
    }
    rates |= {(day, "USD", "JPY"): Decimal("0.1") for day in days[:45]}
    rates |= {
        (day, "EUR", "JPY"): Decimal("0.3" if day == days[40] else "0.7")
        for day in days[:45]
    }
    boundary_rates = [
        SMALLEST,
        LARGEST,
        -LARGEST,
        Decimal(0),
        SMALLEST,
        -SMALLEST,
        LARGEST,
    ]
    rates |= {(day, "USD", "GBP"): rate for day, rate in zip(days[20:], boundary_rates)}
    currency_chain = ["K7Q", "AAA", "BBB", "CCC"]
    rates |= {
        (days[3], base, target): Decimal("2.5")
        for target, base in zip(currency_chain, currency_chain[1:])
    }
    rates |= {(days[3], "XXX", "YYY"): Decimal(3)} | {
        (days[3], code, code): Decimal(1) for code in ("ZZZ", "USD")
    }
    return rates | {
        (date(999, 6, 1), "USD", "EUR"): Decimal(2),
        (date(2021, 1, 1), "USD", "THB"): Decimal(2),
    }


def _make_published_rows(rng: random.Random) -> list[tuple]:
    days = [
        None,
        date(2019, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 16),
        date(2024, 3, 1),
        date(2024, 3, 2),
    ]
    rates = [
        None,
        Decimal(0),
        Decimal(-1),
        Decimal("1.5"),
        Decimal("1.5"),
        Decimal("1.500001"),
        LARGEST,
    ]
    rows = [
        (
            record_id,
            make_timestamp(rng.choice([1, 46, 47, 60]), rng.choice([0, 16])),
            rng.choice(["central_ref", "central_ref", "other", ""]),
            rng.choice(days),
            rng.choice(["USD", "USD", "USD", "usd", None]),
            rng.choice(["EUR", "EUR", "SGD", "", None]),
            rng.choice(rates),
        )
        for record_id in range(-5, 500)
    ]
    return rows + rows[::7]


def _make_export_lines() -> list[tuple]:
    valid = [
        '{"id": 1, "fetched_at": "2024-01-02T03:04:05.678901+05:30", "source": "a", "payload": [1, {"b": null}]}',
        '{"payload": "[1]", "id": -9223372036854775808, "fetched_at": "2024-01-02T03:04:05Z"}',
        '{"id": null, "payload": null }',
        *["{}", "{}", "", " \t", '{"payload": {"payload": 1}}\r'],
    ]
    invalid = [
        '{"id": 1.0}',
        '{"id": "1"}',
        '{"id": 9223372036854775808}',
        '{"source": 1}',
        '{"other": 1}',
        "[{}]",
        "null",
    ]
    invalid += [
        '{"fetched_at": "2024-02-30T00:00:00Z"}',
        '{"fetched_at": "2024-01-02T03:04:05"}',
        '{"id": 1',
        "{} {}",
    ]
    files = {"good é/ü.jsonl": valid, "": valid[:1]} | {
        f"bad{n}.jsonl": [valid[0], line] for n, line in enumerate(invalid)
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all input tables with ties, duplicates, nulls, boundary values and malformed text."""
    rng = random.Random(7)
    raw = [
        (3 * n - 3, make_timestamp(5 + n % 3 * 30, 0, n % 2), f'source "{n % 2}"', text)
        for n, text in enumerate(_make_payloads())
    ]
    reserialized = json.dumps(json.loads(raw[2][3]), sort_keys=True, indent=1)
    mirror = [
        raw[1],
        raw[1],
        (*raw[2][:3], reserialized),
        (raw[3][0], None, None, None),
        (10, *raw[0][1:]),
        raw[5],
    ]
    inbox = [
        (f"{'éZa'[n % 3]}{n}.json", make_timestamp(59, n % 2), "inbox", text)
        for n, text in enumerate([*_make_payloads(), None])
    ]

    staged_rates = _make_staged_rates(rng)
    facts = [
        (
            day.year * 10_000 + day.month * 100 + day.day,
            base,
            target,
            rate if day.day % 9 else SMALLEST,
            LOADED_AT,
        )
        for (day, base, target), rate in staged_rates.items()
        if day < date(2024, 2, 8)
    ]
    facts += [
        (key, "USD", "THB", SMALLEST, LOADED_AT)
        for key in (20240230, 20301231, 20310101, -1)
    ]
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(2024, 1, 6, 23, 59, 59, 999_999),
        datetime(2030, 1, 1),
    ]
    return write_tables(
        output_dir,
        api_response=raw,
        mirror_response=mirror,
        response_inbox=inbox + inbox[::3],
        export_lines=_make_export_lines(),
        provider_rates=_make_published_rows(rng),
        stg_exchange_rate=[
            (*key, rate, LOADED_AT) for key, rate in staged_rates.items()
        ],
        fact_exchange_rate=facts,
        dim_currency=[
            (code, "Same, 'name'")
            for code in ("USD", "THB", "EUR", "JPY", "GBP", "K7Q", "US ", "sgd")
        ],
        stored_calendar=[
            (key, date(1999, 1, 1), 0, 0, 0, "Jan ", 0, 0, "")
            for key in (0, 20240102, 1 << 40)
        ],
        events=[
            (1, ts, value)
            for ts in timestamps
            for value in (None, 2.5, 2.5, float("inf"), float("nan"))
        ],
    )
