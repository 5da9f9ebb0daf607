"""Balances and spending over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clock, money
from tallyhouse.operators.activity import (
    aggregate_customer_totals,
    forward_fill_months,
    select_monthly_amounts,
    join_account_lookup,
)
from tallyhouse.operators.hot_keys import earlier, with_window_measures, so_far
from tallyhouse.sizing import fits_broadcast
from tallyhouse.sources.scratch import materialize


def running_balance(transactions: DataFrame) -> DataFrame:
    """Compute the account balance after each transaction, starting from zero.

    Transactions with the same timestamp get the same balance, null timestamps sort first, and null account ids are
    treated as one account. The balance is null until the account's first non-null amount.
    """
    df = transactions.select(
        "transaction_id", "account_id", "transaction_date", "amount", "transaction_type"
    )
    return with_window_measures(
        df,
        ["account_id"],
        clock.micros.sql(),
        "transaction_id",
        running_balance=so_far("sum", "amount"),
    )


def account_statement(transactions: DataFrame, account_id: int) -> DataFrame:
    """Return one account's transactions in time order with a running balance. A large ledger is scanned only once."""
    account_txns = transactions.filter(F.col("account_id") == account_id).drop(
        "merchant_category"
    )
    balances = running_balance(
        account_txns
        if fits_broadcast(account_txns)
        else materialize(account_txns, "statement")
    )
    return balances.orderBy("transaction_date", "transaction_id").drop("transaction_id")


def monthly_spend_change(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each customer's monthly spend and the change since their previous month with a transaction."""
    return (
        join_account_lookup(
            select_monthly_amounts(transactions),
            accounts.select("account_id", "customer_id"),
        )
        .groupBy("customer_id", "month")
        .agg(money.outflow().alias("total_spend"))
        .selectExpr(
            "customer_id",
            f"{clock.month_label.sql()} AS month",
            "total_spend",
            "lag(total_spend) OVER (PARTITION BY customer_id ORDER BY month) AS prev_month_spend",
        )
        .selectExpr(
            "*",
            f"cast(total_spend - prev_month_spend AS {money.TOTAL_TYPE}) AS spend_change",
        )
    )


def customer_spend(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute lifetime spend for each customer in `customers` with at least one transaction."""
    return (
        aggregate_customer_totals(transactions, accounts)
        .join(customers, "customer_id")
        .select("customer_id", "full_name", "region", "total_spend")
    )


def regional_spend_rank(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank active customers by spend within each region. Ties share a rank and leave a gap, as with SQL `rank()`.

    There are few regions, so a ranking window would process each in a single task. The rank is instead computed as
    one plus the number of higher spenders, which can be counted in parallel across slices.
    """
    spend_df = materialize(
        customer_spend(transactions, accounts, customers), "customer_spend"
    )
    sort_key = money.cents.sql("-total_spend")
    ranked_df = with_window_measures(
        spend_df, ["region"], sort_key, "customer_id", ahead=earlier("sum", "1")
    )
    return ranked_df.selectExpr(
        *spend_df.columns, "coalesce(ahead, 0) + 1 AS region_rank"
    )


def monthly_account_balances(transactions: DataFrame) -> DataFrame:
    """Compute monthly balances and cash flows for each account, from its first transaction to its last.

    Each amount contributes to the end-of-day balance of every remaining day in its month, so the average daily
    balance can be computed as a weighted sum without generating a row per day.
    """
    txn_day = clock.day_of.sql()
    monthly_df = (
        transactions.dropna(subset=["account_id", "transaction_date", "amount"])
        .groupBy("account_id", clock.month_of().alias("month"))
        .agg(
            money.inflow().alias("inflow"),
            money.outflow().alias("outflow"),
            F.expr(
                f"sum(amount * tinyint(datediff(last_day({txn_day}), {txn_day}) + 1)) AS balance_days"
            ),
        )
        .selectExpr(
            "*",
            "sum(inflow - outflow) OVER (PARTITION BY account_id ORDER BY month) AS closing",
        )
    )
    num_days = "day(last_day(month))"
    return (
        forward_fill_months(monthly_df, "account_id")
        .withColumns(
            {
                name: F.expr(f"if(is_quiet, 0, {name})")
                for name in ("inflow", "outflow", "balance_days")
            }
        )
        .withColumn("opening_balance", money.or_zero("closing - inflow + outflow"))
        .select(
            "account_id",
            clock.month_label().alias("month"),
            "opening_balance",
            "inflow",
            "outflow",
            money.or_zero("closing").alias("closing_balance"),
            money.rounded_ratio(
                f"opening_balance * {num_days} + balance_days", num_days, 22, 2
            ).alias("avg_daily_balance"),
        )
    )
