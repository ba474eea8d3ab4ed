"""Collect results as tuples and compare them with DuckDB query results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.build import SCHEMAS


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows without sorting, selecting the given columns or all by default."""
    return _rows(df.select(*columns or "*").toArrow())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in ascending order, nulls first."""
    return sorted(collect_in_order(df, *columns), key=_nulls_first_key)


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query in ascending order, nulls first."""
    return sorted(_rows(run_sql(sql, data_dir)), key=_nulls_first_key)


def run_sql(sql: str, data_dir: str | Path, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and any `extra_tables`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that columns and rows match, within a floating-point tolerance."""
    assert actual.columns == expected.column_names
    actual_rows = _rows(actual.toArrow())
    expected_rows = _rows(expected)
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    differences = [
        pair for pair in zip(actual_rows, expected_rows) if not _approx_equal(*pair)
    ]
    assert not differences, f"{len(differences)} rows differ, first {differences[0]}"
    assert len(actual_rows) == len(expected_rows)


def _rows(table: pa.Table) -> list[tuple]:
    return [_normalize_value(row) for row in table.to_pylist()]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _approx_equal(found, wanted) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, tuple):
        return len(found) == len(wanted) and all(map(_approx_equal, found, wanted))
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
