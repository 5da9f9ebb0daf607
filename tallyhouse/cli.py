"""Command-line interface for running individual jobs against input and output paths."""

from __future__ import annotations

import argparse
import functools
import importlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs import closing, full_run, loading, reporting, upkeep
from tallyhouse.models import dormancy, fraud_score, income, loan_default
from tallyhouse.models.training import ModelFolder
from tallyhouse.operators import constraints
from tallyhouse.operators.audit import constraint_audit, count_table_rows
from tallyhouse.session import get_spark_session
from tallyhouse.sources import csv_files
from tallyhouse.sources.bank import Bank, DataFolder, Warehouse
from tallyhouse.sources.scratch import releasing_scratch
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming import alerts, cases, ledger
from tallyhouse.streaming.csv_ingest import CsvIngest
from tallyhouse.streaming.job import StreamJob, read_parquet_stream


class Run:
    """Parsed options and lazily initialized sources and sinks for a command."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.output = options.output

    def required(self, option: str) -> str:
        value = getattr(self.options, option)
        if value is None:
            raise SystemExit(
                f"{self.options.command} needs --{option.replace('_', '-')}"
            )
        return value

    @functools.cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.output, self.options.namespace)

    @functools.cached_property
    def folder(self) -> DataFolder:
        return DataFolder(self.spark, self.required("input"))

    @functools.cached_property
    def bank(self) -> Bank:
        """The source of the core tables: `--input` if set, otherwise the warehouse."""
        return self.folder if self.options.input else self.warehouse.attach()

    @functools.cached_property
    def lines(self) -> DataFrame:
        """Raw CSV lines from `--landing` if set, otherwise the archived lines in `--input`."""
        if self.options.input and not self.options.landing:
            return self.folder.landing_lines
        return csv_files.read_lines(self.spark, self.required("landing"))

    @property
    def feed(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.required("feed_inbox"), schemas.FEED
        )

    @property
    def reviews(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.required("review_inbox"), schemas.FRAUD_REVIEWS
        )

    @property
    def model_folder(self) -> ModelFolder:
        return ModelFolder(self.spark, self.output)

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/{name}")


COMMANDS: dict[str, Callable[[Run], DataFrame | StreamJob | None]] = {}


def command(action):
    """Register a function as a CLI command of the same name, using its docstring as the help text."""
    COMMANDS[action.__name__.replace("_", "-")] = action
    return action


@command
def create_tables(run: Run) -> DataFrame:
    """Write the four typed input tables to the warehouse."""
    return loading.create_tables(run.folder, run.warehouse)


@command
def check_files(run: Run) -> DataFrame:
    """Validate the raw CSV files without loading them."""
    checks = (
        constraints.check_types,
        constraints.check_enums,
        constraints.check_primary_keys,
        constraints.check_foreign_keys,
    )
    return count_table_rows(
        {
            check.__name__: run.warehouse.write(check.__name__, check(run.lines))
            for check in checks
        }
    )


@command
def check_tables(run: Run) -> DataFrame:
    """Report schema constraint violations in the typed tables."""
    tables = {table: run.bank.scan(table) for table in schemas.BANK_TABLES}
    return run.warehouse.write("constraint_audit", constraint_audit(tables))


@command
def load(run: Run) -> DataFrame:
    """Load the raw CSV files, quarantining invalid lines."""
    return loading.load_csv_files(run.lines, run.warehouse)


@command
def load_strictly(run: Run) -> DataFrame:
    """Load each export folder independently, failing it on its first invalid line."""
    return loading.load_folders_strict(run.lines, run.warehouse)


@command
def export(run: Run) -> None:
    """Export the four core tables as CSV files."""
    for name, path in loading.export_tables(run.bank, f"{run.output}/export").items():
        print(f"{name}: {path}")


@command
def export_and_reload(run: Run) -> DataFrame:
    """Export the input tables, load the files into the warehouse, and reconcile every row."""
    return loading.export_and_reload(run.folder, f"{run.output}/export", run.warehouse)


@command
def reopen(run: Run) -> DataFrame:
    """Register the stored tables, reports and views in the catalog, then list them or run --sql."""
    run.warehouse.attach()
    if run.options.sql:
        return run.spark.sql(run.options.sql)
    return (
        run.spark.sql(f"SHOW TABLES IN {run.warehouse.namespace}")
        .filter("NOT isTemporary")
        .drop("isTemporary")
    )


@command
def update_bank(run: Run) -> DataFrame:
    """Apply pending changes from --input to the warehouse and refresh the dashboard reports."""
    return closing.update_bank(run.warehouse, run.folder)


@command
def files_to_reports(run: Run) -> DataFrame:
    """Load the raw CSV files, write all reports and publish the views. Resumes an interrupted run."""
    return full_run.run_files_to_reports(run.lines, run.warehouse)


@command
def ledger_reports(run: Run) -> DataFrame:
    """Write an account's statement, month-over-month spend and the regional ranking."""
    return reporting.run_ledger_reports(run.bank, run.warehouse, run.options.account)


@command
def fraud_detection(run: Run) -> DataFrame:
    """Write the fraud rule results and flags, and publish the dashboard view."""
    return reporting.run_fraud_detection(run.bank, run.warehouse)


@command
def segmentation(run: Run) -> DataFrame:
    """Write the customer segment reports and publish the profile view."""
    return reporting.run_segmentation(run.bank, run.warehouse)


@command
def business_reports(run: Run) -> DataFrame:
    """Write the loan, credit and cash flow reports, and publish their views."""
    return reporting.run_business_reports(run.bank, run.warehouse)


@command
def publish_views(run: Run) -> DataFrame:
    """Create or replace the five views."""
    return reporting.publish_report_views(run.bank, run.warehouse)


@command
def plan(run: Run) -> DataFrame:
    """Store the result of the plan given by --name, such as risk.high_risk_spells."""
    module_name, _, plan_name = run.required("name").rpartition(".")
    plan_fn = getattr(
        importlib.import_module(f"tallyhouse.plans.{module_name}"), plan_name
    )
    return run.warehouse.write(plan_name, plan_fn(run.spark, run.folder.path))


@command
def book_loans(run: Run) -> DataFrame:
    """Insert new loans into the loan book table."""
    return upkeep.insert_new_loans(
        run.table("loan_book"), run.folder.loans, run.folder.new_loans
    )


@command
def merge_corrections(run: Run) -> DataFrame:
    """Merge corrections into the ledger table."""
    return upkeep.merge_ledger_corrections(
        run.table("ledger"), run.folder.transactions, run.folder.corrections
    )


@command
def upsert_customers(run: Run) -> DataFrame:
    """Upsert customer updates into the current customers table."""
    return upkeep.upsert_customers(
        run.table("current_customers"),
        run.folder.customers,
        run.folder.customer_updates,
    )


@command
def refresh_cash_flow(run: Run) -> DataFrame:
    """Refresh the monthly cash flow table to reflect corrections."""
    report_table = run.table("corrected_cash_flow")
    return upkeep.refresh_monthly_cash_flow(
        report_table, run.folder.transactions, run.folder.corrections
    )


@command
def refresh_flags(run: Run) -> DataFrame:
    """Refresh the fraud dashboard table with new transactions and log the changed flags."""
    return upkeep.refresh_fraud_flags(
        run.table("current_flags"), run.folder.transactions, run.folder.feed
    )


@command
def train_fraud_model(run: Run) -> DataFrame:
    """Train, evaluate and save the fraud scoring model."""
    return fraud_score.train_and_score(
        run.folder.transactions, run.folder.fraud_reviews, run.model_folder
    )


@command
def train_loan_model(run: Run) -> DataFrame:
    """Train, evaluate and save the loan default model."""
    return loan_default.train_and_score(
        run.folder.loans, run.folder.customers, run.model_folder
    )


@command
def train_dormancy_model(run: Run) -> DataFrame:
    """Train, evaluate and save the dormancy model."""
    bank = run.folder
    return dormancy.train_and_score(
        bank.transactions, bank.accounts, bank.customers, run.model_folder
    )


@command
def train_income_model(run: Run) -> DataFrame:
    """Train, evaluate and save the income estimation model."""
    bank = run.folder
    return income.train_and_score(
        bank.customers, bank.accounts, bank.transactions, run.model_folder
    )


@command
def stream_csv(run: Run) -> StreamJob:
    """Ingest transaction files as they arrive in the landing folder."""
    return CsvIngest(run.spark, run.required("landing"), run.warehouse)


@command
def stream_ledger(run: Run) -> StreamJob:
    """Append the feed to the ledger exactly once."""
    return ledger.LedgerAppend(run.feed, run.warehouse, run.folder.transactions)


@command
def stream_credit(run: Run) -> StreamJob:
    """Incrementally update credit balances and risk tiers."""
    return ledger.CreditUtilization(
        run.feed, run.warehouse, run.folder.transactions, run.folder.accounts
    )


@command
def stream_cash_flow(run: Run) -> StreamJob:
    """Incrementally update daily regional cash flow."""
    return ledger.RegionalCashFlow(
        run.feed, run.warehouse, run.folder.accounts, run.folder.customers
    )


@command
def stream_recency(run: Run) -> StreamJob:
    """Incrementally update frequency and recency segments."""
    return ledger.FrequencyRecency(
        run.feed, run.warehouse, run.folder.transactions, run.folder.accounts
    )


@command
def stream_odd_hours(run: Run) -> StreamJob:
    """Alert on night-time purchases."""
    return alerts.OddHourAlerts(run.feed, run.warehouse, run.folder.accounts)


@command
def stream_outliers(run: Run) -> StreamJob:
    """Alert on debits with outlier amounts."""
    return alerts.AmountOutlierAlerts(run.feed, run.warehouse, run.folder.transactions)


@command
def stream_rapid_fire(run: Run) -> StreamJob:
    """Alert on rapid-fire debits."""
    return alerts.RapidFireAlerts(run.feed, run.warehouse)


@command
def stream_bursts(run: Run) -> StreamJob:
    """Group transaction bursts into fraud cases."""
    return cases.BurstEpisodes(run.feed, run.warehouse)


@command
def stream_confirmations(run: Run) -> StreamJob:
    """Report fraud that analysts confirm within a week."""
    return cases.ConfirmedFraud(run.feed, run.reviews, run.warehouse)


def build_parser() -> argparse.ArgumentParser:
    command_help = "\n".join(
        f"  {name:<22}{action.__doc__}" for name, action in COMMANDS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        epilog=f"commands:\n{command_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=COMMANDS, metavar="command")
    parser.add_argument(
        "--output",
        required=True,
        help="folder on shared storage for all that the job writes",
    )
    parser.add_argument("--input", help="folder of Parquet inputs")
    parser.add_argument(
        "--landing", help="folder of raw CSV files, as FOLDER/TABLE.csv"
    )
    parser.add_argument(
        "--feed-inbox", help="folder in which the feed's Parquet files arrive"
    )
    parser.add_argument(
        "--review-inbox", help="folder in which the verdicts' Parquet files arrive"
    )
    parser.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--namespace",
        default="bank",
        help="catalog namespace of the warehouse (default: bank)",
    )
    parser.add_argument(
        "--account", type=int, default=1, help="account of the statement (default: 1)"
    )
    parser.add_argument(
        "--name", help="the plan to run, as MODULE.FUNCTION within tallyhouse.plans"
    )
    parser.add_argument(
        "--sql",
        help="a query over the reopened warehouse, such as 'TABLE bank.vw_fraud_flags'",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = spark or get_spark_session(f"tallyhouse {options.command}")
    with releasing_scratch(spark):
        result = COMMANDS[options.command](Run(spark, options))
        if isinstance(result, StreamJob):
            if options.every:
                result.start(processingTime=options.every)
                spark.streams.awaitAnyTermination()
            else:
                result.catch_up()
            result = result.result()
        if result is not None:
            result.show(25, truncate=False)
