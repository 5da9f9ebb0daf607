"""Data quality checks for loaded tables."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clock
from tallyhouse.operators.hot_keys import overall, with_window_measures
from tallyhouse.schemas import CREDIT_TYPES, DEBIT_TYPES, TableSpec
from tallyhouse.sources.scratch import materialize_lookup

# Duplicate transactions match on every column except their id.
_DUPLICATE_MATCH_COLUMNS = (
    "account_id",
    "transaction_date",
    "amount",
    "merchant_category",
    "transaction_type",
)
_IS_INCOMPLETE = "account_id IS NULL OR transaction_date IS NULL OR amount IS NULL"


def control_total_aggregates(column: str) -> list[Column]:
    """Return reconciliation aggregates: `row_count`, and the sum of `column` as `control_total`."""
    return [
        F.expr("count(*) AS row_count"),
        F.expr(f"coalesce(sum(cast({column} AS decimal(38,2))), 0) AS control_total"),
    ]


def count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    counts = [
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each column's position, data type and null count, scanning each named table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_structs = ", ".join(
            f"struct('{field.name}' AS column_name, {position} AS column_no,"
            f" '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,"
            f" count_if({field.name} IS NULL) AS null_count)"
            for position, field in enumerate(df.schema, start=1)
        )
        return df.agg(F.expr(f"array({column_structs}) AS columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )

    return functools.reduce(
        DataFrame.unionByName, [profile_table(name, df) for name, df in tables.items()]
    )


def ledger_convention_audit(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per transaction and data quality issue that would distort the reports.

    Suspect accounts are rare, so they are found with an aggregation and only they are joined to the ledger. The
    duplicate match key is nearly unique, so aggregating by it would hold almost every row. Duplicates are instead
    detected by sorting, in tasks of bounded size.
    """
    issue_conditions = {
        "missing_value": _IS_INCOMPLETE,
        "sign_mismatch": (
            f"(amount > 0 AND transaction_type IN {DEBIT_TYPES}) OR (amount < 0 AND transaction_type IN {CREDIT_TYPES})"
        ),
        "unknown_account": "is_unknown",
        "before_opening": f"{clock.day_of.sql()} < opened_date",
        "double_booking": f"transaction_id > first_id AND NOT ({_IS_INCOMPLETE})",
    }
    issue_exprs = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in issue_conditions.items()
    )
    return (
        with_window_measures(
            transactions,
            _DUPLICATE_MATCH_COLUMNS,
            "0L",
            "transaction_id",
            first_id=overall("min", "transaction_id"),
        )
        .join(
            materialize_lookup(
                _find_suspect_accounts(transactions, accounts), "doubtful_accounts"
            ),
            "account_id",
            "left",
        )
        .selectExpr(
            "transaction_id", f"explode(array({issue_exprs})) AS issue", "account_id"
        )
        .filter("issue IS NOT NULL")
    )


def _find_suspect_accounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    return (
        transactions.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(F.min(clock.day_of()).alias("first_used"))
        .join(
            accounts.selectExpr("account_id", "opened_date", "true AS is_known"),
            "account_id",
            "left",
        )
        .filter("is_known IS NULL OR first_used < opened_date")
        .selectExpr("account_id", "opened_date", "is_known IS NULL AS is_unknown")
    )


def constraint_audit(tables: dict[TableSpec, DataFrame]) -> DataFrame:
    """Return one row per constraint violation in the typed tables, with its location, `rule` and `found_value`.

    An invalid parent row still satisfies foreign key checks, and each duplicate key is reported once.
    """
    violations = [
        _find_constraint_violations(table, df, tables.get(table.parent))
        for table, df in tables.items()
    ]
    return functools.reduce(DataFrame.union, violations)


def _find_constraint_violations(
    table: TableSpec, df: DataFrame, parent_df: DataFrame | None
) -> DataFrame:
    duplicate_keys = (
        df.filter(F.col(table.key).isNotNull())
        .groupBy(table.key)
        .count()
        .filter("count > 1")
    )
    row_checks = [
        *((column, "missing", f"{column} IS NULL") for column in table.required),
        *(
            (column, "not_listed", f"{column} NOT IN {allowed}")
            for column, allowed in table.listed_values.items()
        ),
        *(
            (column, "too_long", f"length({column}) > {limit}")
            for column, limit in table.max_lengths.items()
        ),
    ]
    if parent_df is not None:
        parent_key = table.parent.key
        orphan_keys = (
            df.select(parent_key)
            .dropna()
            .distinct()
            .join(parent_df, parent_key, "left_anti")
        )
        df = df.join(
            materialize_lookup(
                orphan_keys.withColumn("is_orphan", F.lit(True)), "unknown_parents"
            ),
            parent_key,
            "left",
        )
        row_checks.append((parent_key, "orphan", "is_orphan"))

    def apply_checks(input_df: DataFrame, *checks: tuple[str, str, str]) -> DataFrame:
        violation_template = "if({2}, struct('{0}' AS column_name, '{1}' AS rule, string({0}) AS found_value), NULL)"
        violations_expr = f"inline(array({', '.join(violation_template.format(*check) for check in checks)}))"
        return (
            input_df.filter(" OR ".join(condition for *_, condition in checks))
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.key} AS record_id",
                violations_expr,
            )
            .filter("rule IS NOT NULL")
        )

    return apply_checks(df, *row_checks).union(
        apply_checks(duplicate_keys, (table.key, "duplicate_key", "true"))
    )
