"""Balance, spending and cash flow reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cash_flow, ledger
from tallyhouse.sources.bank import DataFolder


def account_statement(
    spark: SparkSession, data_dir: str, account_id: int = 1
) -> DataFrame:
    """Return one account's transactions in chronological order, with the running balance."""
    return ledger.account_statement(
        DataFolder(spark, data_dir).transactions, account_id
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's balance after every transaction."""
    return ledger.running_balance(DataFolder(spark, data_dir).transactions)


def monthly_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening, closing and average daily balances per account and month, including inactive months."""
    return ledger.monthly_account_balances(DataFolder(spark, data_dir).transactions)


def monthly_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly spend and the change from their previous active month."""
    bank = DataFolder(spark, data_dir)
    return ledger.monthly_spend_change(bank.transactions, bank.accounts).orderBy(
        "customer_id", "month"
    )


def regional_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active customers by lifetime spend within their region."""
    bank = DataFolder(spark, data_dir)
    ranked_df = ledger.regional_spend_rank(
        bank.transactions, bank.accounts, bank.customers
    )
    return ranked_df.orderBy("region", "region_rank", "customer_id")


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bank's inflow, outflow and net cash flow per month."""
    return cash_flow.monthly_cash_flow(
        DataFolder(spark, data_dir).transactions
    ).orderBy("month")


def regional_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflow and outflow per region and month."""
    bank = DataFolder(spark, data_dir)
    cash_flow_df = cash_flow.regional_cash_flow(
        bank.transactions, bank.accounts, bank.customers
    )
    return cash_flow_df.orderBy("region", "month")


def regional_cash_flow_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional cash flow using each customer's region as of the transaction time."""
    bank = DataFolder(spark, data_dir)
    return cash_flow.regional_cash_flow_as_of(
        bank.transactions, bank.accounts, bank.customers, bank.customer_updates
    )


def cash_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net cash flow by region and month, with subtotals that reconcile to the ledger."""
    bank = DataFolder(spark, data_dir)
    return cash_flow.cash_flow_rollup(bank.transactions, bank.accounts, bank.customers)
