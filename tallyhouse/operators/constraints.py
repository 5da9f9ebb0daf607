"""Table constraint validation on raw CSV lines: violation reports before a load, and row-level errors during one.

`lines` arguments have the columns `file_name`, `line_no` and `raw_line`.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.hot_keys import overall, with_window_measures, skew_join
from tallyhouse.schemas import BANK_TABLES, TableSpec
from tallyhouse.sources.csv_format import fault, get_field_rule, split_lines
from tallyhouse.sources.scratch import materialize


def check_types(lines: DataFrame) -> DataFrame:
    """Report malformed lines and fields that violate their column's type, precision or length."""

    def find_violations(table: TableSpec) -> DataFrame:
        rules = {
            name: get_field_rule(table, name)
            for name in table.columns
            if name not in table.listed_values
        }
        violation_exprs = [
            _violation_sql("NOT is_well_formed", "*", "malformed", "string(NULL)")
        ]
        violation_exprs += [
            _violation_sql(
                f"is_well_formed AND {name} IS NOT NULL AND NOT ({rule.is_valid})",
                name,
                rule.name,
                name,
            )
            for name, rule in rules.items()
        ]
        return _explode_violations(split_lines(lines, table), violation_exprs)

    return _union_all(find_violations(table) for table in BANK_TABLES)


def check_enums(lines: DataFrame) -> DataFrame:
    """Report account types, transaction types and loan statuses that are invalid, or required but missing."""

    def find_violations(table: TableSpec) -> DataFrame:
        violation_exprs = []
        for name in table.listed_values:
            rule = get_field_rule(table, name)
            violation_exprs.append(
                _violation_sql(f"NOT ({rule.is_valid})", name, rule.name, name)
            )
            if name in table.required:
                violation_exprs.append(
                    _violation_sql(f"{name} IS NULL", name, "missing", name)
                )
        return _explode_violations(
            split_lines(lines, table).filter("is_well_formed"), violation_exprs
        )

    return _union_all(
        find_violations(table) for table in BANK_TABLES if table.listed_values
    )


def check_primary_keys(lines: DataFrame) -> DataFrame:
    """Report duplicate primary keys and the number of null keys in each table."""

    def extract_keys(table: TableSpec) -> DataFrame:
        rule = get_field_rule(table, table.key)
        return (
            split_lines(lines, table)
            .filter(f"is_well_formed AND ({table.key} IS NULL OR {rule.is_valid})")
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"{rule.typed} AS key_value",
                "file_name",
            )
        )

    return (
        _union_all(extract_keys(table) for table in BANK_TABLES)
        .groupBy("table_name", "key_value")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT file_name) AS file_count"),
        )
        .filter("key_value IS NULL OR line_count > 1")
        .selectExpr(
            "table_name",
            "if(key_value IS NULL, 'null_key', 'duplicate_key') AS rule",
            "key_value",
            "line_count",
            "file_count",
        )
    )


def check_foreign_keys(lines: DataFrame) -> DataFrame:
    """Report lines whose foreign key matches no well-formed parent line. Parents with other errors still match."""

    def extract_valid_keys(table: TableSpec, column: str) -> DataFrame:
        rule = get_field_rule(table, column)
        return (
            split_lines(lines, table)
            .filter(f"is_well_formed AND {rule.is_valid}")
            .selectExpr(
                "file_name",
                "line_no",
                f"'{column}' AS column_name",
                f"{rule.typed} AS missing_key",
            )
        )

    child_tables = [table for table in BANK_TABLES if table.parent]
    parent_tables = dict.fromkeys(child.parent for child in child_tables)
    join_keys = ["column_name", "missing_key"]
    parent_keys = (
        _union_all(extract_valid_keys(parent, parent.key) for parent in parent_tables)
        .select(*join_keys)
        .distinct()
    )
    foreign_keys = _union_all(
        extract_valid_keys(child, child.parent.key) for child in child_tables
    )
    return skew_join(
        foreign_keys, parent_keys, join_keys, "file_name, line_no", "left_anti"
    ).select(*foreign_keys.columns)


def mark_orphans(
    parsed: DataFrame, table: TableSpec, parents: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Set `fault` on each valid line whose foreign key has no match in the loaded `parents` within its `scope`.

    Only keys are shuffled to find the missing parents. Those are usually few enough to broadcast.
    """
    join_keys = [*scope, table.parent.key]
    foreign_keys = (
        parsed.filter(f"fault IS NULL AND {table.parent.key} IS NOT NULL")
        .select(*join_keys)
        .distinct()
    )
    missing_keys = materialize(
        foreign_keys.join(parents, join_keys, "left_anti"), "missing_parents"
    )
    is_orphan = "fault IS NULL AND lacks_parent"
    return (
        skew_join(
            parsed,
            missing_keys.selectExpr(*join_keys, "true AS lacks_parent"),
            join_keys,
            "file_name, line_no",
            "left",
        )
        .withColumn(
            "fault",
            F.expr(f"if({is_orphan}, {fault('orphan', table.parent.key)}, fault)"),
        )
        .drop("lacks_parent")
    )


def mark_duplicates(
    parsed: DataFrame, table: TableSpec, scope: Sequence[str] = ()
) -> DataFrame:
    """Set `fault` on each valid line that duplicates the key of an earlier valid line within its `scope`.

    Only keys and line positions are shuffled to find the duplicate keys. Those are usually few enough to broadcast.
    """
    key_cols = [*scope, table.key]
    position = "struct(file_name, line_no)"
    valid_rows = parsed.filter("fault IS NULL").select(
        *key_cols, "file_name", "line_no"
    )
    windowed = with_window_measures(
        valid_rows,
        key_cols,
        "0L",
        "file_name, line_no",
        first_place=overall("min", position),
    )
    duplicates = windowed.filter(f"{position} > first_place").select(
        *key_cols, "first_place"
    )
    duplicate_keys = materialize(duplicates.distinct(), "repeated_keys")
    is_duplicate = f"fault IS NULL AND {position} > first_place"
    return (
        skew_join(parsed, duplicate_keys, key_cols, "file_name, line_no", "left")
        .withColumn(
            "fault",
            F.expr(f"if({is_duplicate}, {fault('duplicate_key', table.key)}, fault)"),
        )
        .drop("first_place")
    )


def _violation_sql(condition: str, column_name: str, rule: str, raw_value: str) -> str:
    return f"if({condition}, struct('{column_name}' AS column_name, '{rule}' AS rule, {raw_value} AS raw_value), NULL)"


def _explode_violations(df: DataFrame, violation_exprs: list[str]) -> DataFrame:
    return (
        df.selectExpr(
            "file_name",
            "line_no",
            f"explode(array({', '.join(violation_exprs)})) AS finding",
        )
        .filter("finding IS NOT NULL")
        .select("file_name", "line_no", "finding.*")
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)
