"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a snapshot directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against a snapshot directory and return an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: Result, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with naive UTC timestamps."""
    return sorted(
        _to_tuples(result.select(list(columns)) if columns else result), key=_sort_key
    )


def assert_same_rows(actual: Result, expected: Result, tolerance: float = 1e-9) -> None:
    """Assert that column names and order match, and that rows match within a float tolerance."""
    actual = _as_table(actual)
    expected = _as_table(expected)
    assert actual.column_names == expected.column_names
    assert_close(_to_tuples(actual), _to_tuples(expected), tolerance)


def assert_close(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that two lists contain the same tuples, in any order and within a float tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        value_pairs = zip(actual_row, expected_row, strict=True)
        rows_match = actual_row == expected_row or all(
            _values_match(a, b, tolerance) for a, b in value_pairs
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _as_table(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_tuples(result: Result) -> list[tuple]:
    return list(
        zip(
            *[
                _strip_timezone(column).to_pylist()
                for column in _as_table(result).columns
            ]
        )
    )


def _strip_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error can't change the order."""
    exact_values = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    null_mask = [value is None for value in row]
    return (
        exact_values,
        null_mask,
        [round(value, 6) for value in row if isinstance(value, float)],
    )
