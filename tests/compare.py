"""Comparing a query's rows with those of a DuckDB statement."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# These hold JSON, whose spelling is free.
JSON_COLUMNS = {"payload", "content", "line_text"}
# Doubles that are rounded for display may fall on either side of a half, so they may differ by one last digit.
COLUMN_TOLERANCES = {
    "daily_change_pct": 1e-4,
    "ma_7d": 1e-6,
    "ma_30d": 1e-6,
    "volatility_30d": 1e-6,
    "volatility_30": 1e-6,
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection in this process, with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"create view {path.stem} as from '{path}'")
    return connection


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if name in JSON_COLUMNS:
            column = pa.array(
                [_normalize_json(text) for text in column.to_pylist()], pa.string()
            )
        elif pa.types.is_timestamp(column.type) and column.type.tz:
            column = column.cast(pa.timestamp("us", "UTC"))
        columns[name] = column
    exact_first = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in exact_first])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """The same columns, types and rows in any order. Only doubles have a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        found, wanted = actual[name], expected[name]
        if pa.types.is_floating(found.type):
            assert found.is_null().equals(wanted.is_null()), f"nulls in {name}"
            tolerance = 1.001 * COLUMN_TOLERANCES.get(name, 1e-12)
            np.testing.assert_allclose(
                found.to_numpy(),
                wanted.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        elif not found.equals(wanted):
            row = next(
                i for i, (one, other) in enumerate(zip(found, wanted)) if one != other
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def assert_matches_sql(rows: DataFrame, sql: str, data_dir: str | Path) -> None:
    """The rows are what the statement gives over the tables in the folder."""
    with connect(data_dir) as connection:
        assert_same_table(rows.toArrow(), connection.sql(sql).to_arrow_table())
