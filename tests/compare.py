"""Helpers for comparing query results across engines."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orderwake.sources.dataset import TABLE_SCHEMAS, get_table_path


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(get_table_path(str(data_dir), name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    normalized = [
        tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(normalized, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance to allow for summation order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that `result` has the same columns and rows as running `sql` on the dataset in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        "float" if isinstance(value, float) else repr(value) for value in row
    ]
    return non_float_key, [
        repr(round(value, 4) + 0.0) for value in row if isinstance(value, float)
    ]
