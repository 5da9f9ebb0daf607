"""Helpers for comparing a Spark result with its reference SQL query, run by DuckDB over the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.plans.plain_sql import statement

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file or directory in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(
    result_df: DataFrame,
    query_name: str,
    data_dir: str,
    package: str = "tallyhouse.plans",
) -> int:
    """Assert that column names, types and rows match the reference query, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        cursor = connection.execute(statement(query_name, package))
        duckdb_dtypes = [
            (column[0], str(column[1]).lower()) for column in cursor.description
        ]
        expected = cursor.fetchall()
    assert result_df.dtypes == [
        (column, SPARK_TYPE_NAMES.get(dtype, dtype)) for column, dtype in duckdb_dtypes
    ]
    assert_same_rows([tuple(row) for row in result_df.collect()], expected)
    return len(expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for rounding error in floating-point values only."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), f"got {got}, wanted {wanted}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
