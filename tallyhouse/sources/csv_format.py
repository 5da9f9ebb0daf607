"""Parsing and serialization for the CSV interchange format.

Spark's CSV reader tolerates stray quotes, rounds excess decimal places and reports no line numbers, and its
writer alters line feeds inside text. A bank has to account for every line, so this module splits lines with
built-in string functions and validates them against the declared schema.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.schemas import TableSpec

LINE_END = "\r\n"
LINE_COLUMNS = ("file_name", "line_no", "raw_line")

# A field either contains no quotes, or is enclosed in quotes with any inner quotes doubled.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


class FieldRule(NamedTuple):
    """A column's validation rule: its name, and SQL expressions that validate and cast a non-null field."""

    name: str
    is_valid: str
    typed: str


def get_field_rule(table: TableSpec, column: str) -> FieldRule:
    data_type = table.columns[column]
    cast_expr = f"try_cast({column} AS {data_type.simpleString()})"

    def full_match(pattern: str) -> str:
        return rf"{column} RLIKE r'\A{pattern}\z'"

    if column in table.listed_values:
        return FieldRule(
            "not_listed",
            f"lower({column}) IN {table.listed_values[column]}",
            f"lower({column})",
        )
    if isinstance(data_type, StringType):
        return FieldRule(
            "length", f"length({column}) <= {table.max_lengths[column]}", column
        )
    if isinstance(data_type, LongType):
        return FieldRule("id", full_match(r"\d{1,18}"), cast_expr)
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        scale = data_type.scale
        return FieldRule(
            "decimal",
            full_match(rf"-?\d{{1,{integer_digits}}}(\.\d{{1,{scale}}})?"),
            cast_expr,
        )
    if isinstance(data_type, DateType):
        return FieldRule(
            "date",
            f"{full_match(_DATE_PATTERN)} AND {cast_expr} IS NOT NULL",
            cast_expr,
        )
    return FieldRule(
        "timestamp",
        f"{full_match(f'{_DATE_PATTERN} {_TIME_PATTERN}')} AND {cast_expr} IS NOT NULL",
        cast_expr,
    )


def filter_table_lines(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Select the lines from a table's `FOLDER/TABLE.csv` files and add a `folder` column."""
    suffix = f"/{table.name}.csv"
    return lines.filter(F.col("file_name").endswith(suffix)).selectExpr(
        *LINE_COLUMNS, f"left(file_name, length(file_name) - {len(suffix)}) AS folder"
    )


def split_lines(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Split a table's data lines into one unquoted string column per field, plus an `is_well_formed` flag.

    The header (line 1) and empty lines are skipped, and one trailing carriage return is treated as part of the line
    ending. Whitespace is not trimmed. Empty fields and `\\N` become null.
    """
    unquote_expr = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    split_expr = rf"""CASE
        WHEN NOT contains(line, '"') THEN split(line, ',')
        WHEN line RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
        THEN transform(regexp_extract_all(line || ',', r'({_FIELD_PATTERN}),'), field -> {unquote_expr})
    END"""
    field_exprs = [
        rf"nullif(nullif(get(fields, {index}), ''), r'\N') AS {name}"
        for index, name in enumerate(table.columns)
    ]
    passthrough_columns = (*LINE_COLUMNS, "folder")
    return (
        filter_table_lines(lines, table)
        .filter(r"line_no != 1 AND raw_line NOT IN ('', '\r')")
        .selectExpr(
            "*",
            r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line) AS line",
        )
        # Explode a one-element array so that downstream filters do not each re-evaluate the split.
        .selectExpr(*passthrough_columns, f"explode(array({split_expr})) AS fields")
        .selectExpr(
            *passthrough_columns,
            f"array_size(fields) <=> {len(table.columns)} AS is_well_formed",
            *field_exprs,
        )
    )


def parse_lines(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Parse a table's data lines into typed columns, plus `fault`: the line's first validation error, or null.

    `fault` is a struct of `outcome` ('malformed', 'missing_value' or 'bad_value') and the offending `column_name`.
    """
    rules = {name: get_field_rule(table, name) for name in table.columns}
    fault_cases = [
        f"WHEN NOT is_well_formed THEN {fault('malformed', '*')}",
        *(
            f"WHEN {name} IS NULL THEN {fault('missing_value', name)}"
            for name in table.required
        ),
        *(
            f"WHEN {name} IS NOT NULL AND NOT ({rule.is_valid}) THEN {fault('bad_value', name)}"
            for name, rule in rules.items()
        ),
    ]
    return split_lines(lines, table).selectExpr(
        *LINE_COLUMNS,
        "folder",
        f"CASE {' '.join(fault_cases)} END AS fault",
        *(f"{rule.typed} AS {name}" for name, rule in rules.items()),
    )


def compact_raw_lines(parsed_lines: DataFrame, table: TableSpec) -> DataFrame:
    """Save space by setting `raw_line` to null where `record` can rebuild it from the typed columns."""
    with_ending = parsed_lines.selectExpr(
        "*", r"if(endswith(raw_line, '\r'), '\r', '') AS ending"
    )
    return with_ending.withColumn(
        "raw_line", F.nullif("raw_line", F.concat(record(table.schema), "ending"))
    )


def restore_raw_lines(parsed_lines: DataFrame, table: TableSpec) -> DataFrame:
    """Rebuild the `raw_line` values that `compact_raw_lines` set to null."""
    return parsed_lines.withColumn(
        "raw_line", F.coalesce("raw_line", F.concat(record(table.schema), "ending"))
    )


def fault(outcome: str, column_name: str) -> str:
    """Return the SQL expression for a `fault` struct."""
    return f"named_struct('outcome', '{outcome}', 'column_name', '{column_name}')"


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rows to quarantine: each invalid raw line with its file, line number and rejection reason."""
    return parsed_lines.filter("fault IS NOT NULL").select(*LINE_COLUMNS, "fault.*")


def record(schema: StructType) -> Column:
    """Serialize a row as a CSV record without a line ending, quoting strings only where necessary.

    Records must not span lines, so line feeds in strings are replaced with spaces.
    """

    def serialize_field(field: StructField) -> str:
        if isinstance(field.dataType, StringType):
            text = rf"replace({field.name}, '\n', ' ')"
            quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
            return rf"""if({text} RLIKE '[,"\r]', {quoted}, {text})"""
        if isinstance(field.dataType, TimestampNTZType):
            return f"substring_index(string({field.name}), '.', 1)"
        return f"string({field.name})"

    fields_sql = ", ".join(
        f"coalesce({serialize_field(field)}, '')" for field in schema
    )
    return F.expr(f"concat_ws(',', {fields_sql})")
