"""Load the warehouse from typed tables or raw CSV lines, and export it to CSV."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators.audit import profile_columns, control_total_aggregates
from tallyhouse.operators.changes import apply_defaults
from tallyhouse.operators.constraints import mark_duplicates, mark_orphans
from tallyhouse.operators.hot_keys import skew_join
from tallyhouse.schemas import BANK_TABLES, TEXT, TRANSACTIONS, TableSpec
from tallyhouse.sizing import repartitioned_join, repartition_by_range
from tallyhouse.sources import csv_export, csv_files
from tallyhouse.sources.bank import Bank, Warehouse
from tallyhouse.sources.csv_format import (
    filter_table_lines,
    parse_lines,
    rejected_lines,
    restore_raw_lines,
    compact_raw_lines,
)
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.stored import StoredTable


def create_tables(
    bank: Bank, warehouse: Warehouse, by_account: bool = False
) -> DataFrame:
    """Write the four core tables with their declared schemas and return a column profile of the written data.

    Use `by_account` for reporting workloads. It clusters transactions by account with one shuffle, so reports and
    views can pre-aggregate each account within its partition. Without it, corrections rewrite fewer files.
    """

    def write_table(table: TableSpec) -> tuple[str, DataFrame]:
        df = apply_defaults(bank.scan(table), table)
        if by_account and table is TRANSACTIONS:
            df = repartition_by_range(df, "account_id", table.key).sortWithinPartitions(
                "account_id", table.key
            )
        return table.name, warehouse.write(table.name, df)

    return profile_columns(
        dict(map_concurrently(warehouse.spark, BANK_TABLES, write_table))
    )


def load_csv_files(
    lines: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[TableSpec] = BANK_TABLES,
    tag: str = "",
) -> DataFrame:
    """Load CSV lines into `tables` and their ancestor tables, and return line counts by table and outcome.

    All folders are loaded together. Every data line is written to either its table or `TABLE_quarantine`. Valid
    lines are deduplicated by primary key, keeping the first by file name and line number.
    """
    required_tables = {ancestor for table in tables for ancestor in table.lineage}

    def load_children(parent: TableSpec | None) -> None:
        map_concurrently(
            warehouse.spark,
            [t for t in BANK_TABLES if t.parent is parent and t in required_tables],
            load_subtree,
        )

    def load_subtree(table: TableSpec) -> None:
        if not (
            warehouse.resume(table.name, tag)
            and warehouse.resume(quarantine_table_name(table), tag)
        ):
            _load_table(lines, table, warehouse, tag)
        load_children(table)

    def read_outcomes(table: TableSpec) -> DataFrame:
        loaded_df = warehouse.scan(table).selectExpr("'loaded' AS outcome")
        rejected_df = warehouse.read(quarantine_table_name(table)).select("outcome")
        return loaded_df.union(rejected_df).withColumn("table_name", F.lit(table.name))

    load_children(None)
    outcomes_df = functools.reduce(
        DataFrame.union,
        [read_outcomes(table) for table in BANK_TABLES if table in required_tables],
    )
    return outcomes_df.groupBy("table_name", "outcome").agg(
        F.expr("count(*) AS line_count")
    )


def quarantine_table_name(table: TableSpec) -> str:
    """Return the name of the table that holds a core table's rejected lines."""
    return f"{table.name}_quarantine"


def _load_table(
    lines: DataFrame, table: TableSpec, warehouse: Warehouse, tag: str
) -> None:
    with cached(compact_raw_lines(parse_lines(lines, table), table)) as parsed_df:
        fk_checked_df = (
            mark_orphans(parsed_df, table, warehouse.scan(table.parent))
            if table.parent
            else parsed_df
        )
        checked_df = mark_duplicates(fk_checked_df, table)
        outputs = {
            table.name: checked_df.filter("fault IS NULL").select(*table.columns),
            quarantine_table_name(table): rejected_lines(
                restore_raw_lines(checked_df, table)
            ),
        }
        output_counts = map_concurrently(
            warehouse.spark,
            outputs,
            lambda name: warehouse.write(name, outputs[name], tag).count(),
        )
        input_count = parsed_df.count()
    if sum(output_counts) != input_count:
        raise RuntimeError(
            f"Of {input_count} lines of {table.name}, {sum(output_counts)} were stored or quarantined"
        )


def load_folders_strict(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load each folder as a separate dataset, where an invalid line fails its file and skips the remaining files.

    Loaded rows are written to the `folder_TABLE` tables with a `folder` column. Returns the `folder_load_log`
    table, with each file's status and, for failed files, the first invalid line and its error. All folders are
    processed together, one table at a time.
    """
    logs = []
    for table in BANK_TABLES:
        logs.append(_load_table_strict(lines, table, warehouse, logs))
    return warehouse.write(
        "folder_load_log", functools.reduce(DataFrame.unionByName, logs)
    )


def _load_table_strict(
    lines: DataFrame,
    table: TableSpec,
    warehouse: Warehouse,
    previous_logs: list[DataFrame],
) -> DataFrame:
    files_df = filter_table_lines(lines, table).select("folder", "file_name").distinct()
    with cached(parse_lines(lines, table)) as parsed_df:
        if table.parent:
            parsed_df = mark_orphans(
                parsed_df,
                table,
                warehouse.read(f"folder_{table.parent.name}"),
                ["folder"],
            )
        log_df = _build_file_log(
            files_df, mark_duplicates(parsed_df, table, ["folder"]), previous_logs
        )
        log_df = warehouse.stored(f"folder_{table.name}_log").replace(log_df)
        loaded_folders = log_df.filter("status = 'loaded'").select("folder")
        valid_df = skew_join(
            parsed_df, loaded_folders, ["folder"], "line_no", "left_semi"
        )
        warehouse.write(
            f"folder_{table.name}", valid_df.select(*table.columns, "folder")
        )
    return log_df


def _build_file_log(
    files_df: DataFrame, checked_df: DataFrame, previous_logs: list[DataFrame]
) -> DataFrame:
    folder_stats = checked_df.groupBy("folder").agg(
        F.expr("count(*) AS data_lines"),
        F.expr(
            "min(struct(line_no, fault, raw_line)) FILTER (WHERE fault IS NOT NULL) AS bad"
        ),
    )
    log_df = files_df.join(folder_stats, "folder", "left")
    if previous_logs:
        failures_df = functools.reduce(DataFrame.unionByName, previous_logs).filter(
            "status = 'failed'"
        )
        log_df = log_df.join(
            failures_df.selectExpr("folder", "true AS is_stopped"), "folder", "left"
        )
    else:
        log_df = log_df.withColumn("is_stopped", F.lit(False))
    status_expr = "CASE WHEN is_stopped THEN 'skipped' WHEN bad IS NOT NULL THEN 'failed' ELSE 'loaded' END"
    return (
        log_df.withColumn("status", F.expr(status_expr))
        .withColumn("bad", F.expr("if(status = 'failed', bad, NULL)"))
        .selectExpr(
            "folder",
            "file_name",
            "status",
            "bad.line_no AS first_bad_line",
            "if(status = 'loaded', coalesce(data_lines, 0), 0) AS loaded_rows",
            "bad.fault.*",
            "bad.raw_line",
        )
    )


def export_tables(bank: Bank, export_path: str) -> dict[str, str]:
    """Export the four core tables in the loader's CSV format, overwriting any previous export.

    Returns each table's output path. The files cannot represent embedded line feeds, so text values containing
    them are preserved in `multiline_text_table`.
    """
    table_paths = {table.name: f"{export_path}/{table.name}" for table in BANK_TABLES}
    map_concurrently(
        bank.spark,
        BANK_TABLES,
        lambda table: csv_export.write_csv(bank.scan(table), table_paths[table.name]),
    )
    multiline_dfs = [
        bank.scan(table)
        .filter(F.col(column).contains("\n"))
        .select(F.lit(table.name), table.key, F.lit(column), column)
        .toDF("table_name", "record_id", "column_name", "text")
        for table in BANK_TABLES
        for column, data_type in table.columns.items()
        if data_type == TEXT
    ]
    multiline_text_table(bank.spark, export_path).replace(
        functools.reduce(DataFrame.union, multiline_dfs)
    )
    return table_paths


def multiline_text_table(spark: SparkSession, export_path: str) -> StoredTable:
    """Return the side table of original multiline `text` values, by `table_name`, `record_id` and `column_name`."""
    return StoredTable(spark, f"{export_path}/_texts_with_line_feeds")


def export_and_reload(bank: Bank, export_path: str, warehouse: Warehouse) -> DataFrame:
    """Validate an export round trip and return source row counts and control totals by table and outcome.

    A row's outcome is 'identical', 'changed', or the reason it was quarantined on reload.
    """
    source_dfs = {table: bank.scan(table) for table in BANK_TABLES}
    export_tables(bank, export_path)
    load_csv_files(csv_files.read_lines(bank.spark, export_path), warehouse)

    def reconcile_table(table: TableSpec) -> DataFrame:
        value_columns = [column for column in table.columns if column != table.key]
        aliased_columns = (f"{column} AS loaded_{column}" for column in value_columns)
        loaded_df = warehouse.scan(table).selectExpr(
            table.key, *aliased_columns, "true AS is_loaded"
        )
        key_expr = (
            f"try_cast(substring_index(raw_line, ',', 1) AS bigint) AS {table.key}"
        )
        rejected_df = warehouse.read(quarantine_table_name(table)).selectExpr(
            key_expr, "outcome"
        )
        values_match = " AND ".join(
            f"{column} <=> loaded_{column}" for column in value_columns
        )
        match_status = F.expr(
            f"if(is_loaded AND {values_match}, 'identical', 'changed')"
        )
        return (
            repartitioned_join(
                source_dfs[table],
                loaded_df.unionByName(rejected_df, allowMissingColumns=True),
                [table.key],
                "left",
            )
            .groupBy(
                F.lit(table.name).alias("table_name"),
                F.coalesce("outcome", match_status).alias("outcome"),
            )
            .agg(*control_total_aggregates(table.control_column))
        )

    return functools.reduce(DataFrame.union, map(reconcile_table, BANK_TABLES))
