"""Helpers for building small test DataFrames and checking their contents."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schemas


def table(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples.

    Decimals, dates and timestamps may be given as strings. Omitted trailing columns are null.
    """
    records = [
        {
            field.name: _coerce_value(value, field.dataType)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ledger(spark: SparkSession, *entries: tuple) -> DataFrame:
    """Create a transactions DataFrame from (account_id, time, amount[, type]) tuples.

    Transaction IDs start at 1. A time without a date defaults to 2024-05-01.
    """
    rows = [
        (
            transaction_id,
            account_id,
            parse_timestamp(time),
            amount,
            None,
            *transaction_type,
        )
        for transaction_id, (account_id, time, amount, *transaction_type) in enumerate(
            entries, start=1
        )
    ]
    return table(spark, schemas.TRANSACTIONS.schema, rows)


def make_landing_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Create a landing lines DataFrame from each file's data lines, prepending a header line per file."""
    rows = [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(["header", *lines], 1)
    ]
    return table(spark, schemas.LANDING_LINES, rows)


def parse_timestamp(time: str | None) -> datetime | None:
    return time and datetime.fromisoformat(
        time if "-" in time else f"2024-05-01 {time}"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, with decimals as strings. A single column is returned as scalars."""
    rows = [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.select(*columns).orderBy(*columns).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_rows(df: DataFrame, expected: str, in_order: bool = False) -> None:
    """Assert that `df` matches a pipe-delimited table, comparing only the columns in its header.

    Strings must be quoted if they are empty or have leading or trailing whitespace.
    """
    columns, *expected_rows = (
        [cell.strip() for cell in line.split("|")]
        for line in expected.strip().splitlines()
    )
    actual_rows = [
        [_format_value(row[column]) for column in columns] for row in df.collect()
    ]
    assert (actual_rows if in_order else sorted(actual_rows)) == (
        expected_rows if in_order else sorted(expected_rows)
    ), actual_rows


def _format_value(value) -> str:
    if isinstance(value, str):
        return value if value and value == value.strip() else repr(value)
    return (
        "null"
        if value is None
        else str(round(value, 6) if isinstance(value, float) else value)
    )


def _coerce_value(value, data_type: DataType):
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return parse_timestamp(value)
    return value
