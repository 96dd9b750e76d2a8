"""Helpers for comparing results regardless of row order, time zone and floating-point rounding."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.queries.catalog import duckdb_sql
from tickloom.sources.inputs import INPUTS


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUTS:
            path = Path(table.path(str(data_dir)))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table.name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: Path) -> pa.Table:
    """Run the named reference query from the library's catalog in DuckDB."""
    return run_sql(duckdb_sql(name), data_dir)


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def values(df: DataFrame, *columns: str, order: str = "ts") -> list:
    """Collect values sorted by `order`: scalars for a single column, tuples for multiple columns."""
    rows = [tuple(row.values()) for row in records(df.orderBy(order).select(*columns))]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, including duplicates, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(records(result), key=_sort_key) for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_equal(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"
