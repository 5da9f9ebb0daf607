"""Loan portfolio analytics: default rates, default scores and borrower cash flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import bands, clock, lending, money
from tallyhouse.operators.activity import join_account_lookup, join_customers
from tallyhouse.operators.hot_keys import skew_join

_IS_DEFAULTED = "status = 'defaulted'"


def loan_default_rates(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the default rate, by loan count, for each borrower region and income tier."""
    return (
        join_customers(
            loans,
            customers,
            "loan_id",
            "region",
            bands.income_tier().alias("income_tier"),
        )
        .groupBy("region", "income_tier")
        .agg(
            F.expr("count(*) AS total_loans"),
            F.expr(f"count_if({_IS_DEFAULTED}) AS defaulted_loans"),
        )
        .withColumn(
            "default_rate_pct", money.percentage("defaulted_loans", "total_loans")
        )
    )


def loan_default_scores(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each loan's probability of default using the bank's fixed scoring formula."""
    return join_customers(loans, customers, "loan_id", "income").select(
        "loan_id", "customer_id", lending.default_probability().alias("default_prob")
    )


def loan_vintage_defaults(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare observed default rates with the scoring formula's expected rates, by issue quarter and income tier."""
    vintage_expr = (
        "concat(date_format(issue_date, 'yyyy'), '-Q', quarter(issue_date)) AS vintage"
    )
    return (
        join_customers(loans, customers, "loan_id", "income")
        .groupBy(F.expr(vintage_expr), bands.income_tier().alias("income_tier"))
        .agg(
            F.expr("count(*) AS total_loans"),
            F.expr(f"count_if({_IS_DEFAULTED}) AS defaulted_loans"),
            money.total("loan_amount").alias("total_amount"),
            money.total(f"if({_IS_DEFAULTED}, loan_amount, NULL)").alias(
                "defaulted_amount"
            ),
            F.expr(f"count_if({_IS_DEFAULTED}) / count(*) AS observed_rate"),
            F.avg(lending.default_probability()).alias("expected_rate"),
        )
    )


def with_due_date(loans: DataFrame, term_months: str = "term_months") -> DataFrame:
    """Add a `due_date` column derived from `term_months`, a column name or SQL expression."""
    return loans.withColumn("due_date", lending.due_date(term_months=term_months))


def pre_loan_cash_flow(
    loans: DataFrame, accounts: DataFrame, transactions: DataFrame, days: int = 90
) -> DataFrame:
    """Compute the borrower's cash flow in the `days` before each loan's issue date, and their balance at issue.

    To avoid joining loans to individual transactions, activity is aggregated to one row per borrower and day with a
    transaction or loan. Totals for the lookback period are the difference of two cumulative sums over those rows.
    """
    issued_loans = loans.dropna(subset=["customer_id", "issue_date"]).selectExpr(
        "loan_id", "customer_id", "status", "issue_date AS day"
    )
    borrowers = issued_loans.select("customer_id").distinct()
    borrower_accounts = join_customers(
        accounts.select("account_id", "customer_id"), borrowers, "account_id"
    )
    borrower_txns = join_account_lookup(
        transactions.filter("transaction_date IS NOT NULL"), borrower_accounts
    ).select("customer_id", clock.day_of().alias("day"), "transaction_id", "amount")
    daily_df = (
        borrower_txns.unionByName(issued_loans.drop("status"), allowMissingColumns=True)
        .groupBy("customer_id", "day")
        .agg(
            F.expr("count(transaction_id) AS txn_count"),
            money.inflow().alias("inflow"),
            money.outflow().alias("outflow"),
            F.expr("count(loan_id) > 0 AS is_issue_day"),
        )
    )

    def cumulative_sum(lag_days: int, expr: str) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {lag_days} PRECEDING"
        return f"coalesce(sum({expr}) OVER (PARTITION BY customer_id ORDER BY day {frame}), 0)"

    def lookback_sum(expr: str) -> str:
        return f"{cumulative_sum(1, expr)} - {cumulative_sum(days + 1, expr)}"

    issue_day_metrics = daily_df.select(
        "customer_id",
        "day",
        "is_issue_day",
        F.expr(lookback_sum("txn_count")).alias("txn_count"),
        money.or_zero(lookback_sum("inflow")).alias("inflow"),
        money.or_zero(lookback_sum("outflow")).alias("outflow"),
        money.or_zero(cumulative_sum(1, "inflow - outflow")).alias("balance_at_issue"),
    ).filter("is_issue_day")
    return skew_join(
        issued_loans, issue_day_metrics, ["customer_id", "day"], "loan_id"
    ).select(
        "loan_id",
        "customer_id",
        "status",
        "txn_count",
        "inflow",
        "outflow",
        "balance_at_issue",
    )
