"""Reporting jobs and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import full_run, loading, reporting, views
from tallyhouse.schemas import BANK_TABLES
from tallyhouse.session import create_isolated_session
from tallyhouse.sources.bank import DataFolder, Warehouse
from tallyhouse.sources.stored import StoredTable


def ledger_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger job and return each report's control totals."""
    return reporting.run_ledger_reports(
        DataFolder(spark, data_dir), Warehouse.scratch(spark, "reports")
    )


def fraud_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fraud detection job and return each report's control totals."""
    return reporting.run_fraud_detection(
        DataFolder(spark, data_dir), Warehouse.scratch(spark, "reports")
    )


def segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return each report's control totals."""
    return reporting.run_segmentation(
        DataFolder(spark, data_dir), Warehouse.scratch(spark, "reports")
    )


def business_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the business reporting job and return each report's control totals."""
    return reporting.run_business_reports(
        DataFolder(spark, data_dir), Warehouse.scratch(spark, "reports")
    )


def files_to_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw files to views and return each output's row count."""
    lines_df = DataFolder(spark, data_dir).landing_lines
    return full_run.run_files_to_reports(lines_df, Warehouse.scratch(spark, "bank"))


def reopen_bank_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables, reports and views, reopen the warehouse by location and return each object's control totals.

    An isolated session with its own namespace simulates a later session that inherits no table or view names.
    """
    warehouse = Warehouse.scratch(spark, "bank")
    loading.create_tables(DataFolder(spark, data_dir), warehouse, by_account=True)
    reports = reporting.write_all_reports(warehouse)

    reopened = Warehouse(
        create_isolated_session(spark),
        warehouse.location,
        f"{warehouse.namespace}_reopened",
    ).attach()
    totals_df = reporting.compute_control_totals_by_kind(
        reopened, table=BANK_TABLES, report=reports, view=views.ALL_VIEWS
    )
    inventory_df = totals_df.toDF(
        "object_kind", "object_name", "row_count", "control_total"
    )
    return StoredTable.scratch(spark, "inventory").replace(inventory_df)


def register_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five views and return each view's control totals."""
    return reporting.publish_report_views(
        DataFolder(spark, data_dir), Warehouse.scratch(spark, "reports")
    )


def fraud_flags_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `vw_fraud_flags` and read it."""
    return _publish_and_read_view(spark, data_dir, views.FRAUD_FLAGS)


def customer_segments_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `vw_customer_segments` and read it."""
    return _publish_and_read_view(spark, data_dir, views.CUSTOMER_SEGMENTS)


def loan_default_rates_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `vw_loan_default_rates` and read it."""
    return _publish_and_read_view(spark, data_dir, views.LOAN_DEFAULT_RATES)


def credit_utilization_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `vw_credit_utilization` and read it."""
    return _publish_and_read_view(spark, data_dir, views.CREDIT_UTILIZATION)


def monthly_cash_flow_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `vw_monthly_cash_flow` and read it."""
    return _publish_and_read_view(spark, data_dir, views.MONTHLY_CASH_FLOW)


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, view: views.View
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, "reports")
    views.register_views(DataFolder(spark, data_dir), warehouse, [view])
    return warehouse.read(view.name)
