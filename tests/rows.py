"""Helpers for creating small DataFrames and collecting them as Python values."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratehouse.schemas import INBOX, PROVIDER_RATES, RAW
from ratehouse.sources.table import Snapshot, Table
from tests.awkward_tables import make_timestamp


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def make_df(schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples, with all columns nullable."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl).toNullable())
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return SparkSession.active().createDataFrame(pa.Table.from_pylist(records, schema))


def _to_decimal(rate: object) -> Decimal | None:
    return None if rate is None else Decimal(str(rate))


def make_rates_df(rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of decimal rates from ``(date, base, target, rate)``."""
    schema_ddl = "source_date date, base_currency string, target_currency string, rate decimal(12,6)"
    return make_df(schema_ddl, [(*key, _to_decimal(rate)) for *key, rate in rows])


def make_publications_df(rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of published rates from ``(record_id, published_at, provider, date, base, target, rate)``."""
    return make_df(
        PROVIDER_RATES.columns, [(*record, _to_decimal(rate)) for *record, rate in rows]
    )


def make_batches_df(rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of raw batches from ``(id, fetch_day, payload)``."""
    return make_df(
        RAW.columns,
        [
            (batch_id, make_timestamp(fetch_day), "service", payload, None)
            for batch_id, fetch_day, payload in rows
        ],
    )


def inbox(rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of inbox files from ``(name, received_day, body)``."""
    return make_df(
        INBOX.columns,
        [
            (name, make_timestamp(received_day), "service", body)
            for name, received_day, body in rows
        ],
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_new_segments(table: Table, previous_snapshot: Snapshot) -> DataFrame:
    """Read the segments added since ``previous_snapshot``, to check how much data a change rewrote."""
    return table.scan(
        [
            segment
            for segment in table.snapshot().segments
            if segment not in previous_snapshot.segments
        ]
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames match on the columns of ``expected``, counting duplicates and ignoring row order."""
    assert Counter(actual.select(*expected.columns).collect()) == Counter(
        expected.collect()
    )
