"""Creating, loading and exporting the core tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs import loading
from tallyhouse.operators import changes
from tallyhouse.sources import csv_export
from tallyhouse.sources.bank import DataFolder, Warehouse
from tallyhouse.sources.scratch import new_scratch_path


def create_bank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a namespace with the four typed tables and profile their columns."""
    return loading.create_tables(
        DataFolder(spark, data_dir), Warehouse.scratch(spark, "bank")
    )


def load_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers table from raw CSV files."""
    return _load_table(spark, data_dir, schemas.CUSTOMERS)


def load_accounts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts table from raw CSV files, after loading customers."""
    return _load_table(spark, data_dir, schemas.ACCOUNTS)


def load_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions table from raw CSV files, after loading customers and accounts."""
    return _load_table(spark, data_dir, schemas.TRANSACTIONS)


def load_loans_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loans table from raw CSV files, after loading customers."""
    return _load_table(spark, data_dir, schemas.LOANS)


def load_bank_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four tables from raw CSV files and return a reconciliation covering every input line."""
    return loading.load_csv_files(
        DataFolder(spark, data_dir).landing_lines, Warehouse.scratch(spark, "bank")
    )


def strict_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each export folder independently, stopping at its first invalid line, and return each file's status."""
    lines_df = DataFolder(spark, data_dir).landing_lines
    load_log_df = loading.load_folders_strict(
        lines_df, Warehouse.scratch(spark, "bank")
    )
    return load_log_df.select("file_name", "status", "first_bad_line", "loaded_rows")


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform new loans to the loans schema, filling missing columns with their defaults."""
    return changes.apply_defaults(
        DataFolder(spark, data_dir).new_loans, schemas.LOANS
    ).distinct()


def export_bank_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four tables as CSV files and read their records back."""
    export_dirs = loading.export_tables(
        DataFolder(spark, data_dir), new_scratch_path(spark, "export")
    )
    record_dfs = [
        csv_export.read_records(
            spark, export_dirs[table.name], list(table.columns)
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "bigint(substring_index(record, ',', 1)) AS record_id",
            "record",
        )
        for table in schemas.BANK_TABLES
    ]
    return functools.reduce(DataFrame.union, record_dfs)


def export_reload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four tables, reload the files and reconcile the result against the source rows."""
    bank = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "bank")
    return loading.export_and_reload(bank, new_scratch_path(spark, "export"), warehouse)


def _load_table(
    spark: SparkSession, data_dir: str, table: schemas.TableSpec
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, "bank")
    loading.load_csv_files(
        DataFolder(spark, data_dir).landing_lines, warehouse, [table]
    )
    return warehouse.scan(table)
