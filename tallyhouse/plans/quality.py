"""Data quality checks for raw CSV files and loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import audit, constraints
from tallyhouse.schemas import BANK_TABLES
from tallyhouse.sources.bank import DataFolder


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the raw files."""
    return constraints.check_primary_keys(DataFolder(spark, data_dir).landing_lines)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw lines whose foreign key has no matching parent row."""
    return constraints.check_foreign_keys(DataFolder(spark, data_dir).landing_lines)


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw lines whose type or status is not an allowed value."""
    return constraints.check_enums(DataFolder(spark, data_dir).landing_lines)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed raw lines and values that do not fit their column's type."""
    return constraints.check_types(DataFolder(spark, data_dir).landing_lines)


def ledger_convention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded transactions that violate ledger conventions and would distort the reports."""
    bank = DataFolder(spark, data_dir)
    return audit.ledger_convention_audit(bank.transactions, bank.accounts)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each core table."""
    bank = DataFolder(spark, data_dir)
    return audit.count_table_rows(
        {table.name: bank.scan(table) for table in BANK_TABLES}
    )


def bank_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the typed tables for foreign key, enum, length, not-null and uniqueness violations."""
    bank = DataFolder(spark, data_dir)
    return audit.constraint_audit({table: bank.scan(table) for table in BANK_TABLES})
