"""Incremental updates to persisted copies of the tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import closing, loading, upkeep
from tallyhouse.operators import customer_history
from tallyhouse.sources.bank import DataFolder, Warehouse
from tallyhouse.sources.stored import StoredTable


def book_new_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new loans into the loan book and return the updated table."""
    bank = DataFolder(spark, data_dir)
    return upkeep.insert_new_loans(
        StoredTable.scratch(spark, "loan_book"), bank.loans, bank.new_loans
    )


def merge_ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge restated, missing and voided transactions into the ledger and return the updated table."""
    bank = DataFolder(spark, data_dir)
    ledger_table = StoredTable.scratch(spark, "ledger")
    return upkeep.merge_ledger_corrections(
        ledger_table, bank.transactions, bank.corrections
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest update and return the updated customers table."""
    bank = DataFolder(spark, data_dir)
    customers_table = StoredTable.scratch(spark, "customers")
    return upkeep.upsert_customers(
        customers_table, bank.customers, bank.customer_updates
    ).drop("update_id")


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's region and income tier."""
    bank = DataFolder(spark, data_dir)
    history_df = customer_history.customer_tier_history(
        bank.customers, bank.customer_updates
    )
    return StoredTable.scratch(spark, "customer_tier_history").replace(history_df)


def refresh_monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ledger corrections to the persisted monthly cash flow report and return it."""
    bank = DataFolder(spark, data_dir)
    report_table = StoredTable.scratch(spark, "monthly_cash_flow")
    return upkeep.refresh_monthly_cash_flow(
        report_table, bank.transactions, bank.corrections
    )


def refresh_fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the persisted fraud dashboard from the feed and return the flags that changed."""
    bank = DataFolder(spark, data_dir)
    return upkeep.refresh_fraud_flags(
        StoredTable.scratch(spark, "fraud_flags"), bank.transactions, bank.feed
    )


def bank_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the core tables, apply all pending changes and return control totals for the tables and dashboards."""
    bank = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "bank")
    loading.create_tables(bank, warehouse)
    return closing.update_bank(warehouse, bank)
