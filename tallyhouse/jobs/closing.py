"""Periodic close job: apply pending changes to the warehouse and refresh the dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.concurrency import map_concurrently
from tallyhouse.jobs import reporting, upkeep
from tallyhouse.jobs.reporting import Report
from tallyhouse.operators import cash_flow, changes, credit, fraud, loans, segments
from tallyhouse.operators.activity import customer_activity
from tallyhouse.schemas import (
    BANK_TABLES,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    LOANS,
    TRANSACTIONS,
)
from tallyhouse.sources.bank import Bank, DataFolder, Warehouse
from tallyhouse.sources.keyed import KeyIndexedTable


def update_bank(warehouse: Warehouse, pending: DataFolder) -> DataFrame:
    """Apply customer updates, new loans, the feed and corrections, rewrite five reports, and return control totals.

    Each write is atomic and applying a change is idempotent, so an interrupted run leaves all tables readable
    and can be completed by rerunning the job.
    """
    warehouse.attach()
    map_concurrently(
        warehouse.spark,
        (_update_customers, _insert_new_loans, _update_ledger),
        lambda step: step(warehouse, pending),
    )
    reports = dashboard_reports(warehouse)
    reporting.write_reports(warehouse, reports)
    totals_df = reporting.compute_control_totals_by_kind(
        warehouse, table=BANK_TABLES, report=reports
    )
    return totals_df.toDF("stage", "output_name", "row_count", "control_total")


def dashboard_reports(bank: Bank) -> list[Report]:
    transactions = bank.transactions
    accounts = bank.accounts
    customers = bank.customers
    activity = customer_activity(transactions, accounts)
    return [
        Report("fraud_flags", "amount", lambda: fraud.fraud_flags(transactions)),
        Report(
            "customer_segments",
            "total_spend",
            lambda: segments.customer_segments(activity, customers),
        ),
        Report(
            "loan_default_rates",
            "total_loans",
            lambda: loans.loan_default_rates(bank.loans, customers),
        ),
        Report(
            "credit_utilization",
            "amount_owed",
            lambda: credit.credit_utilization(transactions, accounts),
        ),
        Report(
            "monthly_cash_flow",
            "net_cash_flow",
            lambda: cash_flow.monthly_cash_flow(transactions),
        ),
    ]


def _update_customers(warehouse: Warehouse, pending: DataFolder) -> None:
    """Upsert customers, persisting each one's latest update so that a late-arriving older one cannot overwrite it."""
    updates_table = warehouse.stored(CUSTOMERS.name).companion(
        "updates", CUSTOMER_UPDATES
    )
    updates_df = updates_table.read().unionByName(pending.customer_updates)
    latest_df = updates_table.replace(
        changes.latest_per_key(updates_df, CUSTOMERS.key, "updated_at", "update_id")
    )
    unchanged_df = warehouse.customers.join(latest_df, CUSTOMERS.key, "left_anti")
    warehouse.write(
        CUSTOMERS.name, unchanged_df.unionByName(latest_df.select(*CUSTOMERS.columns))
    )


def _insert_new_loans(warehouse: Warehouse, pending: DataFolder) -> None:
    loans_table = warehouse.stored(LOANS.name)
    loans_table.append(
        changes.find_unbooked_loans(loans_table.read(), pending.new_loans)
    )
    warehouse.publish(loans_table)


def _update_ledger(warehouse: Warehouse, pending: DataFolder) -> None:
    """Append new feed rows and rewrite the files affected by corrections.

    Feed rows with a corrected id are skipped, so voided transactions are never reinserted.
    """
    ledger = KeyIndexedTable.over(warehouse.stored(TRANSACTIONS.name), TRANSACTIONS.key)
    corrections_df = upkeep.record_corrections(ledger, pending.corrections)
    feed_df = pending.feed.select(*TRANSACTIONS.columns)
    feed_ids = feed_df.select(ledger.key)
    existing_df = ledger.read_around(feed_ids)
    corrected_df = upkeep.get_corrections_table(ledger).read_around(feed_ids)
    new_df = changes.unseen(
        feed_df, existing_df.select(ledger.key).union(corrected_df.select(ledger.key))
    )
    ledger.rewrite(
        corrections_df.select(ledger.key),
        lambda df: changes.apply_corrections(df, corrections_df).drop("row_state"),
    )
    ledger.append(ledger.arranged(new_df))
    warehouse.publish(ledger)
