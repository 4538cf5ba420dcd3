"""Helpers for comparing Spark results with DuckDB and with each other."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

import kerbside

REFERENCE_SQL_FILES = {
    path.stem: path
    for package in ("plans", "streaming")
    for path in sorted(Path(kerbside.__file__).with_name(package).rglob("*.sql"))
}

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def run_duckdb_query(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet source tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "**/*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(query)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.collect()))


def assert_matches_statement(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_duckdb_query(data_dir, query)
    expected_types = [
        _SPARK_TYPES.get(str(data_type).lower(), str(data_type).lower())
        for data_type in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def assert_matches_sql(result_df: DataFrame, data_dir: str, job_name: str) -> None:
    assert_matches_statement(
        result_df, data_dir, REFERENCE_SQL_FILES[job_name].read_text()
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
