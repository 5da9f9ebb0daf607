"""Approximate aggregations with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import sketches
from tallyhouse.sources.bank import DataFolder
from tallyhouse.sources.stored import StoredTable


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active customers per region from persisted daily sketches."""
    bank = DataFolder(spark, data_dir)
    sketches_df = sketches.build_daily_customer_sketches(
        bank.transactions, bank.accounts, bank.customers
    )
    return sketches.approx_active_customers(
        StoredTable.scratch(spark, "daily_customers").replace(sketches_df)
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate debit amount quantiles per merchant category."""
    return sketches.approx_spend_quantiles(DataFolder(spark, data_dir).transactions)


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts with at least 0.1% of all transactions."""
    return sketches.approx_busiest_accounts(DataFolder(spark, data_dir).transactions)


def approx_regional_spend_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active customer's spend percentile within their region."""
    bank = DataFolder(spark, data_dir)
    return sketches.approx_regional_spend_percentile(
        bank.transactions, bank.accounts, bank.customers
    )
