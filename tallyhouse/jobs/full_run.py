"""End-to-end pipeline from raw CSV lines to warehouse tables, reports and views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.jobs import reporting
from tallyhouse.jobs.loading import load_csv_files
from tallyhouse.operators.audit import count_table_rows
from tallyhouse.schemas import BANK_TABLES
from tallyhouse.sources.bank import Warehouse

SUMMARY_TABLE = "run_summary"


def run_files_to_reports(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the CSV lines, write the fifteen reports, publish the views, and return each output's row count.

    Writing the summary marks a run as complete. Restarting an incomplete run resumes it, keeping finished
    outputs and recomputing the rest. Once the summary is written, the next invocation starts a new run.
    """
    tag = f"run{warehouse.stored(SUMMARY_TABLE).next_number()}"
    load_csv_files(lines, warehouse, tag=tag)
    reports = reporting.write_all_reports(warehouse, account_id=None, tag=tag)

    load_counts, report_counts = (
        count_table_rows(
            {output.name: warehouse.read(output.name) for output in outputs}
        ).selectExpr(f"'{stage}' AS stage", "table_name AS output_name", "row_count")
        for stage, outputs in (("load", BANK_TABLES), ("report", reports))
    )
    return warehouse.write(SUMMARY_TABLE, load_counts.union(report_counts), tag)
