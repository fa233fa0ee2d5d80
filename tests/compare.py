"""Helpers for comparing Spark and DuckDB results on the same directory of tables."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallyline.crosscheck import prepend_source_definitions
from tallyline.sources.layouts import EXPORTS, RECEIPTS
from tallyline.sources.ledger import METHODS_TABLE, OWNERS_TABLE, WATCH_LIST_TABLE

_TABLES = [
    *(layout.table for layout in (*EXPORTS, RECEIPTS)),
    WATCH_LIST_TABLE,
    OWNERS_TABLE,
    METHODS_TABLE,
]


def run_sql(data_dir: str, sql: str, tables: Sequence[str] = _TABLES) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def query_typed_lines(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement against the typed lines in ``data_dir``."""
    return run_sql(data_dir, prepend_source_definitions(statement)).to_pylist()


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_order)


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a small tolerance for floats."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        expected_values = expected[name].to_pylist()
        if name in float_columns:
            expected_values = [
                x if x is None else pytest.approx(x, rel=1e-11, abs=0)
                for x in expected_values
            ]
        assert actual[name].to_pylist() == expected_values, name


def _order(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
