"""Risk reports for credit accounts and loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import amortization, credit, loans
from tallyhouse.sources.bank import DataFolder


def credit_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debt, utilization and risk tier of credit accounts in debt, highest utilization first."""
    bank = DataFolder(spark, data_dir)
    utilization_df = credit.credit_utilization(bank.transactions, bank.accounts)
    return utilization_df.orderBy(F.desc("utilization_pct"), "account_id")


def credit_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between utilization tiers."""
    bank = DataFolder(spark, data_dir)
    return credit.credit_tier_history(bank.transactions, bank.accounts)


def high_risk_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contiguous period that a credit account spent in the high-risk tier."""
    bank = DataFolder(spark, data_dir)
    return credit.high_risk_spells(bank.transactions, bank.accounts)


def loan_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan default rates by region and income tier, highest first."""
    bank = DataFolder(spark, data_dir)
    default_rates_df = loans.loan_default_rates(bank.loans, bank.customers)
    return default_rates_df.orderBy(F.desc("default_rate_pct"), "region", "income_tier")


def loan_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's default probability using the fixed scoring formula."""
    bank = DataFolder(spark, data_dir)
    return loans.loan_default_scores(bank.loans, bank.customers)


def loan_vintage_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected defaults by origination quarter and income tier."""
    bank = DataFolder(spark, data_dir)
    return loans.loan_vintage_defaults(bank.loans, bank.customers)


def loan_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the due date of each new loan."""
    new_loans_df = (
        DataFolder(spark, data_dir)
        .new_loans.select("loan_id", "issue_date", "term_months")
        .distinct()
    )
    return loans.with_due_date(new_loans_df).drop("term_months")


def loan_amortization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the amortization schedule for every loan."""
    return amortization.loan_amortization(DataFolder(spark, data_dir).loans)


def loan_book_runoff(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Project monthly repayments, outstanding principal and expected losses for current loans."""
    bank = DataFolder(spark, data_dir)
    return amortization.loan_book_runoff(bank.loans, bank.customers, as_of).orderBy(
        "month"
    )


def pre_loan_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's cash flow in the 90 days before a loan and their balance at origination."""
    bank = DataFolder(spark, data_dir)
    return loans.pre_loan_cash_flow(bank.loans, bank.accounts, bank.transactions)
