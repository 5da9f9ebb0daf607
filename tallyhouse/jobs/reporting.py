"""The four reporting jobs. Each writes its reports as warehouse tables and returns their control totals."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.jobs import views
from tallyhouse.operators import cash_flow, credit, fraud, ledger, loans, segments
from tallyhouse.operators.activity import customer_activity
from tallyhouse.operators.audit import control_total_aggregates
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.bank import Bank, Warehouse
from tallyhouse.sources.scratch import cached


class Report(NamedTuple):
    """A report definition. `build` is only called when writing, and `control_column` is summed for reconciliation."""

    name: str
    control_column: str
    build: Callable[[], DataFrame]


Output = TableSpec | Report | views.View


def ledger_reports(bank: Bank, account_id: int | None) -> list[Report]:
    """Return the spending reports plus one account's statement, or all running balances if `account_id` is None."""
    transactions = bank.transactions
    accounts = bank.accounts
    if account_id is None:
        balance_report = Report(
            "running_balance",
            "running_balance",
            lambda: ledger.running_balance(transactions),
        )
    else:
        balance_report = Report(
            "account_statement",
            "running_balance",
            lambda: ledger.account_statement(transactions, account_id),
        )
    return [
        balance_report,
        Report(
            "monthly_spend_change",
            "spend_change",
            lambda: ledger.monthly_spend_change(transactions, accounts),
        ),
        Report(
            "regional_spend_rank",
            "region_rank",
            lambda: ledger.regional_spend_rank(transactions, accounts, bank.customers),
        ),
    ]


@contextmanager
def fraud_reports(bank: Bank) -> Iterator[list[Report]]:
    """Yield the four fraud reports, which share one cached shuffle of the ledger."""
    with cached(
        fraud.find_fraud_candidates(bank.transactions.drop("merchant_category"))
    ) as candidates:
        yield [
            Report(
                "amount_outliers",
                "amount",
                lambda: fraud.find_amount_outliers(candidates),
            ),
            Report(
                "odd_hour_purchases",
                "amount",
                lambda: fraud.odd_hour_purchases(candidates),
            ),
            Report(
                "rapid_fire_debits",
                "minutes_since_last",
                lambda: fraud.find_rapid_fire_debits(candidates),
            ),
            Report(
                "fraud_flags",
                "amount",
                lambda: fraud.with_fraud_flag(candidates).dropna(subset="fraud_flag"),
            ),
        ]


@contextmanager
def segmentation_reports(bank: Bank) -> Iterator[list[Report]]:
    """Yield the four segmentation reports, using a single cached aggregation of the ledger."""
    customers = bank.customers
    with cached(customer_activity(bank.transactions, bank.accounts)) as activity:
        yield [
            Report("income_tiers", "income", lambda: segments.income_tiers(customers)),
            Report(
                "segment_activity",
                "avg_total_spend",
                lambda: segments.segment_activity(activity, customers),
            ),
            Report(
                "frequency_recency",
                "days_since_last_txn",
                lambda: segments.frequency_recency(activity),
            ),
            Report(
                "customer_segments",
                "total_spend",
                lambda: segments.customer_segments(activity, customers),
            ),
        ]


def business_reports(bank: Bank) -> list[Report]:
    """Return the loan default, credit utilization and cash flow reports."""
    transactions = bank.transactions
    accounts = bank.accounts
    customers = bank.customers
    return [
        Report(
            "loan_default_rates",
            "defaulted_loans",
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
        Report(
            "regional_cash_flow",
            "total_outflow",
            lambda: cash_flow.regional_cash_flow(transactions, accounts, customers),
        ),
    ]


def run_ledger_reports(
    bank: Bank, warehouse: Warehouse, account_id: int | None = 1
) -> DataFrame:
    """Write an account's statement, month-over-month spend and the regional ranking of spenders."""
    return _run_reports(bank, warehouse, ledger_reports(bank, account_id), [])


def run_fraud_detection(bank: Bank, warehouse: Warehouse) -> DataFrame:
    """Write each fraud rule's results and the combined flags, and publish the dashboard view."""
    with fraud_reports(bank) as reports:
        return _run_reports(bank, warehouse, reports, [views.FRAUD_FLAGS])


def run_segmentation(bank: Bank, warehouse: Warehouse) -> DataFrame:
    """Write income tiers, segment activity, frequency and recency bands and profiles, and publish the view."""
    with segmentation_reports(bank) as reports:
        return _run_reports(bank, warehouse, reports, [views.CUSTOMER_SEGMENTS])


def run_business_reports(bank: Bank, warehouse: Warehouse) -> DataFrame:
    """Write loan default rates, credit utilization and both cash flow reports, and publish three views."""
    report_views = [
        views.LOAN_DEFAULT_RATES,
        views.CREDIT_UTILIZATION,
        views.MONTHLY_CASH_FLOW,
    ]
    return _run_reports(bank, warehouse, business_reports(bank), report_views)


def publish_report_views(bank: Bank, warehouse: Warehouse) -> DataFrame:
    """Publish all five views and return their control totals."""
    views.register_views(bank, warehouse)
    return compute_control_totals(warehouse, views.ALL_VIEWS).withColumnRenamed(
        "report_name", "view_name"
    )


def write_reports(
    warehouse: Warehouse, reports: Iterable[Report], tag: str = ""
) -> None:
    """Write each report as a table, skipping those already completed by an earlier attempt with the same `tag`."""

    def write_report(report: Report) -> None:
        if not warehouse.resume(report.name, tag):
            warehouse.write(report.name, report.build(), tag)

    map_concurrently(warehouse.spark, reports, write_report)


def compute_control_totals(
    warehouse: Warehouse, outputs: Sequence[Output]
) -> DataFrame:
    """Read each output back from the warehouse by name and return its row count and control total."""
    totals = [
        warehouse.read(output.name).select(
            F.lit(output.name).alias("report_name"),
            *control_total_aggregates(output.control_column),
        )
        for output in outputs
    ]
    return functools.reduce(DataFrame.unionByName, totals)


def compute_control_totals_by_kind(
    warehouse: Warehouse, **kinds: Sequence[Output]
) -> DataFrame:
    """Return the control totals for several kinds of output, with a leading `kind` column."""
    totals = [
        compute_control_totals(warehouse, outputs).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, outputs in kinds.items()
    ]
    return functools.reduce(DataFrame.unionByName, totals)


def write_all_reports(
    warehouse: Warehouse, account_id: int | None = 1, tag: str = ""
) -> list[Report]:
    """Write all fifteen reports from the warehouse's own tables, publish the five views and return the reports."""
    with fraud_reports(warehouse) as fraud_defs, segmentation_reports(
        warehouse
    ) as segment_defs:
        reports = [
            *ledger_reports(warehouse, account_id),
            *fraud_defs,
            *segment_defs,
            *business_reports(warehouse),
        ]
        write_reports(warehouse, reports, tag)
    views.register_views(warehouse, warehouse)
    return reports


def _run_reports(
    bank: Bank,
    warehouse: Warehouse,
    reports: list[Report],
    report_views: list[views.View],
) -> DataFrame:
    write_reports(warehouse, reports)
    views.register_views(bank, warehouse, report_views)
    return compute_control_totals(warehouse, reports)
