"""Cash inflow and outflow by month and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clock, money
from tallyhouse.operators.activity import select_monthly_amounts, join_account_owners
from tallyhouse.operators.customer_history import deduplicate_updates
from tallyhouse.operators.hot_keys import with_window_measures, so_far
from tallyhouse.sources.scratch import materialize


def cash_flow_aggregates() -> list[Column]:
    """Return aggregate expressions for transaction count, inflow and outflow."""
    return [
        F.expr("count(*) AS txn_count"),
        money.inflow().alias("total_inflow"),
        money.outflow().alias("total_outflow"),
    ]


def cash_flow_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial results of `cash_flow_aggregates`."""
    return [
        F.expr("coalesce(sum(txn_count), 0) AS txn_count"),
        money.total("total_inflow").alias("total_inflow"),
        money.total("total_outflow").alias("total_outflow"),
    ]


def with_net_cash_flow(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "net_cash_flow", money.or_zero("total_inflow - total_outflow")
    )


def monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Aggregate inflow, outflow and net cash flow per month. The net is null if all of a month's amounts are null."""
    return (
        transactions.groupBy(clock.month_of().alias("month"))
        .agg(*cash_flow_aggregates(), F.expr("sum(amount) AS net_cash_flow"))
        .withColumn("month", clock.month_label())
        .drop("txn_count")
    )


def regional_cash_flow(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate inflow and outflow by month and the account owner's current region."""
    return (
        join_account_owners(
            select_monthly_amounts(transactions), accounts, customers, "region"
        )
        .groupBy("region", "month")
        .agg(*cash_flow_aggregates())
        .withColumn("month", clock.month_label())
        .drop("txn_count")
    )


def cash_flow_rollup(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate cash flow by region and month with all subtotals. Each grouping level sums to the ledger total.

    Transactions without a known owner are grouped under a null region. Subtotals are computed from the finest grain
    rather than from the ledger, and the grand total row is returned even when the ledger is empty.
    """
    region_month_totals = (
        join_account_owners(transactions, accounts, customers, "region", how="left")
        .groupBy("region", clock.month_of().alias("month"))
        .agg(*cash_flow_aggregates())
    )
    by_level = region_month_totals.selectExpr(
        "*", "explode(array('region_month', 'region', 'month', 'total')) AS group_level"
    )
    empty_total = transactions.sparkSession.sql("SELECT 'total' AS group_level")
    return with_net_cash_flow(
        by_level.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(
            "group_level",
            F.expr("if(startswith(group_level, 'region'), region, NULL) AS region"),
            F.expr(
                f"if(endswith(group_level, 'month'), {clock.month_label.sql()}, NULL) AS month"
            ),
        )
        .agg(*cash_flow_merge_aggregates())
    )


def regional_cash_flow_as_of(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Aggregate monthly cash flow, attributing each transaction to its owner's region at transaction time.

    The as-of join uses a union and a window instead of pairing rows: a customer's cash flows and updates form one
    timeline, and each flow takes the most recent region. Flows are pre-aggregated where possible. They need an exact
    timestamp only in months with an update, and no timeline position at all if the customer's region never changed.
    """
    month = clock.month_of.sql()
    event_time = f"if(array_contains(update_months, {month}), transaction_date, cast({month} AS timestamp_ntz))"
    dated_transactions = transactions.filter("transaction_date IS NOT NULL")
    cash_flows = (
        join_account_owners(
            dated_transactions,
            accounts,
            _summarize_region_history(customers, updates),
            "first_region",
            "has_moved",
            "update_months",
        )
        .groupBy(
            "first_region",
            F.expr(f"{month} AS month"),
            F.expr("if(has_moved, customer_id, NULL) AS customer_id"),
            F.expr(f"if(has_moved, {event_time}, NULL) AS happened_at"),
        )
        .agg(*cash_flow_aggregates())
    )
    region_updates = deduplicate_updates(updates, "region").selectExpr(
        "customer_id", "updated_at AS happened_at", "struct(updated_at, region) AS move"
    )
    timeline = materialize(
        cash_flows.unionByName(region_updates, allowMissingColumns=True),
        "residence_timeline",
    )
    return (
        with_window_measures(
            timeline,
            ["customer_id"],
            clock.micros.sql("happened_at"),
            "month",
            latest=so_far("max", "move"),
        )
        .filter("move IS NULL")
        .groupBy(
            F.expr("if(latest IS NULL, first_region, latest.region) AS region"), "month"
        )
        .agg(*cash_flow_merge_aggregates())
        .withColumn("month", clock.month_label())
    )


def _summarize_region_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each known customer's initial region, whether it ever changed, and the months that have an update."""
    return (
        customers.unionByName(updates, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.expr("bool_or(updated_at IS NULL) AS is_known"),
            F.expr("max(if(updated_at IS NULL, region, NULL)) AS first_region"),
            F.expr("min(struct(region)) != max(struct(region)) AS has_moved"),
            F.collect_set(clock.month_of("updated_at")).alias("update_months"),
        )
        .filter("is_known")
    )
