"""Current and historical utilization of credit accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import bands, clock, money
from tallyhouse.operators.activity import (
    forward_fill_months,
    latest_transaction_date,
    join_account_lookup,
)
from tallyhouse.operators.hot_keys import SlicedGroups, earlier, so_far
from tallyhouse.sources.scratch import materialize


def credit_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter("account_type = 'credit'").select(
        "account_id", "customer_id", "credit_limit"
    )


def utilization_columns(debt: str) -> list[Column]:
    """Build the `utilization_pct` and `risk_tier` columns for `debt` relative to `credit_limit`."""
    return [
        money.percentage(debt, "credit_limit", precision=26).alias("utilization_pct"),
        bands.risk_tier(debt).alias("risk_tier"),
    ]


def credit_utilization(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the amount owed, utilization and risk tier of each credit account with outstanding debt."""
    debts = (
        transactions.groupBy("account_id")
        .agg(F.expr("-sum(amount) AS amount_owed"))
        .filter("amount_owed > 0")
    )
    return (
        credit_accounts(accounts)
        .join(debts, "account_id")
        .select("*", *utilization_columns("amount_owed"))
    )


def credit_tier_history(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly roll rates: the account count and total debt for each risk tier transition."""
    month_end_debts = (
        transactions.dropna(subset=["transaction_date", "amount"])
        .groupBy("account_id", clock.month_of().alias("month"))
        .agg(F.expr("sum(amount) AS net"))
        .join(credit_accounts(accounts), "account_id")
        .selectExpr(
            "*", "-sum(net) OVER (PARTITION BY account_id ORDER BY month) AS debt"
        )
    )
    return (
        forward_fill_months(
            month_end_debts, "account_id", latest_transaction_date(transactions)
        )
        .selectExpr(
            "*", f"if(debt > 0, {bands.risk_tier.sql('debt')}, 'No Debt') AS to_tier"
        )
        .selectExpr(
            "*",
            "lag(to_tier, 1, 'New') OVER (PARTITION BY account_id ORDER BY month) AS from_tier",
        )
        .groupBy("month", "from_tier", "to_tier")
        .agg(
            F.expr("count(*) AS account_count"),
            money.total("greatest(debt, 0)").alias("amount_owed"),
        )
        .withColumn("month", clock.month_label())
    )


def high_risk_spells(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each continuous period in which a credit account's running debt was in the high-risk tier.

    Transactions with the same timestamp are applied together. A period ends at the first timestamp that is no
    longer high risk; an ongoing period has a null `ended_at`.
    """
    limits = (
        credit_accounts(accounts)
        .filter("credit_limit > 0")
        .select("account_id", "credit_limit")
    )
    valid_transactions = transactions.select(
        "transaction_id", "account_id", "transaction_date", "amount"
    ).dropna()
    card_transactions = materialize(
        join_account_lookup(valid_transactions, limits), "card_charges"
    )
    account_groups = SlicedGroups(
        card_transactions, ["account_id"], clock.micros.sql(), "transaction_id"
    )
    high_risk_or_exit_rows = (
        account_groups.measure(
            account_groups.rows,
            debt=so_far("sum", "-amount"),
            old_debt=earlier("sum", "-amount"),
        )
        .withColumns(
            {
                "is_high": bands.is_high_risk("debt"),
                "was_high": bands.is_high_risk("coalesce(old_debt, 0)"),
            }
        )
        .filter("is_high OR was_high")
    )
    return (
        account_groups.measure(
            high_risk_or_exit_rows,
            started_at=so_far("max", "if(was_high, NULL, transaction_date)"),
        )
        .groupBy("account_id", "started_at")
        .agg(
            F.expr("min(if(is_high, NULL, transaction_date)) AS ended_at"),
            F.expr("max(debt) AS peak_owed"),
            F.expr("bool_or(debt > credit_limit) AS over_limit"),
        )
    )
