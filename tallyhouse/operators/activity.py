"""Shared helpers for joining and aggregating transactions by customer and calendar month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clock, money
from tallyhouse.operators.hot_keys import salted_shuffle_join, skew_join
from tallyhouse.sizing import fits_broadcast, input_bytes


def latest_transaction_date(transactions: DataFrame) -> Column:
    """Return the latest transaction date as a scalar subquery. Recency is measured from this date, not from today."""
    return transactions.agg(clock.day_of("max(transaction_date)")).scalar()


def select_monthly_amounts(transactions: DataFrame) -> DataFrame:
    """Select the columns monthly reports need. Shuffling `month` is much cheaper than shuffling the timestamp."""
    return transactions.select(
        "transaction_id", "account_id", clock.month_of().alias("month"), "amount"
    )


def join_customers(
    df: DataFrame,
    customers: DataFrame,
    id_col: str,
    *columns: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join the given customer columns to accounts or loans."""
    return skew_join(
        df, customers.select("customer_id", *columns), ["customer_id"], id_col, how
    )


def join_account_lookup(
    transactions: DataFrame, account_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join transactions to a lookup table with one row per account."""
    return skew_join(
        transactions, account_lookup, ["account_id"], "transaction_id", how
    )


def get_account_owners(
    accounts: DataFrame,
    customers: DataFrame,
    *columns: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Return `account_id`, `customer_id` and the given customer columns for each account."""
    return join_customers(
        accounts.select("account_id", "customer_id"),
        customers,
        "account_id",
        *columns,
        how=how,
    )


def join_account_owners(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    *columns: str | Column,
    how: str = "inner",
    gathered: bool = False,
) -> DataFrame:
    """Add the owner's `customer_id` and the given customer columns to transactions. A left join keeps unmatched rows.

    Unless both lookups can be broadcast, they are joined to each other first so the ledger is shuffled at most once.
    If `gathered`, a large ledger is always shuffled and the result has the `_salt` column from `salted_shuffle_join`.
    Without that shuffle, a downstream aggregation by customer may hold every customer in every task.
    """
    if gathered:
        account_owners = get_account_owners(accounts, customers, *columns, how=how)
        # A hash join streams the ledger but cannot spill, so only use it when the owners are known to be the smaller side.
        if input_bytes(accounts) and input_bytes(account_owners) <= input_bytes(
            transactions
        ):
            account_owners = account_owners.hint("shuffle_hash")
        return salted_shuffle_join(
            transactions, account_owners, ["account_id"], "transaction_id", how
        )
    account_lookup = accounts.select("account_id", "customer_id")
    customer_lookup = customers.select("customer_id", *columns)
    if fits_broadcast(account_lookup) and fits_broadcast(customer_lookup):
        return transactions.join(account_lookup, "account_id", how).join(
            customer_lookup, "customer_id", how
        )
    return join_account_lookup(
        transactions, get_account_owners(accounts, customers, *columns, how=how), how
    )


def build_account_profiles(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the lookup of accounts and owner income used to decide whether an amount is large."""
    return join_customers(accounts, customers, "account_id", "income").select(
        "account_id", "customer_id", "account_type", "credit_limit", "income"
    )


def aggregate_customer_totals(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate transaction count, spend and latest timestamp per account owner, including unknown customers.

    The ledger is pre-aggregated to one row per account before it is joined to the accounts table.
    """
    per_account = transactions.groupBy("account_id").agg(
        F.expr("count(*) AS txn_count"),
        money.outflow().alias("total_spend"),
        F.expr("max(transaction_date) AS last_txn_at"),
    )
    return (
        per_account.join(accounts, "account_id")
        .groupBy("customer_id")
        .agg(
            F.expr("sum(txn_count) AS txn_count"),
            money.total("total_spend").alias("total_spend"),
            F.expr("max(last_txn_at) AS last_txn_at"),
        )
    )


def customer_activity(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Extend `aggregate_customer_totals` with the calendar days from the last transaction to the ledger's end."""
    return aggregate_customer_totals(transactions, accounts).withColumn(
        "days_since_last_txn",
        F.datediff(latest_transaction_date(transactions), "last_txn_at"),
    )


def forward_fill_months(
    monthly: DataFrame, key: str, through: Column | None = None
) -> DataFrame:
    """Forward-fill the missing months of a table keyed by (`key`, `month`).

    Filled rows have `is_quiet` set to true. If `through` is given, each key's last row is filled up to and including
    that date's month. Window partitions are bounded by the number of months, even for hot keys.
    """
    next_month = F.expr(f"lead(month) OVER (PARTITION BY {key} ORDER BY month)")
    final_month = F.col("month") if through is None else F.trunc(through, "month")
    return (
        monthly.withColumn("until", F.add_months(next_month, -1))
        .withColumn("until", F.coalesce("until", final_month))
        .selectExpr(
            "*",
            "explode(sequence(0, (year(until) - year(month)) * 12 + month(until) - month(month))) AS step",
        )
        .withColumns(
            {"month": F.expr("add_months(month, step)"), "is_quiet": F.expr("step > 0")}
        )
        .drop("until", "step")
    )
