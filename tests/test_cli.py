from __future__ import annotations

from unittest import mock

import pytest

from tallyhouse import cli
from tallyhouse.sources import csv_files
from tallyhouse.sources.bank import DataFolder, Warehouse
from tallyhouse.sources.stored import StoredTable
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import ledger, values


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, namespace: str, *options) -> None:
        cli.main(
            [
                command,
                "--output",
                str(tmp_path / "out"),
                "--namespace",
                namespace,
                *map(str, options),
            ],
            spark,
        )

    return run_command


def test_reports_read_tables_loaded_by_another_process(spark, run, tmp_path):
    # Synthetic files for a branch with a single customer.
    files = {
        "customers": "1,Ana,Hill,1,",
        "accounts": "1,1,credit,10,",
        "transactions": "1,1,2024-01-01 02:00:00,-8,,purchase",
    }
    (tmp_path / "landing" / "north").mkdir(parents=True)
    for name, line in files.items():
        (tmp_path / "landing" / "north" / f"{name}.csv").write_bytes(
            f"header\r\n{line}\r\n".encode()
        )
    run("load", "cli_loader", "--landing", tmp_path / "landing")
    run("fraud-detection", "cli_reporter")
    assert values(spark.table("cli_reporter.vw_fraud_flags"), "fraud_flag") == [
        "Odd hour"
    ]

    files_before = sorted((tmp_path / "out").rglob("*"))
    for _ in range(2):
        run("reopen", "cli_reader")
    assert sorted((tmp_path / "out").rglob("*")) == files_before
    for name in ("vw_fraud_flags", "fraud_flags"):
        assert values(spark.table(f"cli_reader.{name}"), "fraud_flag") == ["Odd hour"]
    Warehouse(spark, tmp_path / "out", "cli_reader").write(
        "transactions", ledger(spark)
    )
    assert spark.table("cli_reader.vw_fraud_flags").isEmpty()


def test_repeated_export_overwrites_previous_files_and_is_loadable(
    spark, run, small_dir, tmp_path
):
    for _ in range(2):
        run("export", "cli_export", "--input", small_dir)
    export_dir = tmp_path / "out" / "export"
    assert [path.name for path in (export_dir / "customers").glob("[!._]*")] == [
        "part-00000.csv"
    ]
    run("load", "cli_export", "--landing", export_dir)
    customers_df = DataFolder(spark, small_dir).customers.replace("", None)
    assert_same_rows(
        spark.table("cli_export.customers").collect(), customers_df.collect()
    )


def test_load_raises_when_landing_dir_has_no_table_files(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "notes.txt").write_text("nothing to load")
    with pytest.raises(FileNotFoundError, match="holds no"):
        run("load", "cli_nothing", "--landing", tmp_path / "landing")


def test_check_files_reads_landing_dir_once(run, tmp_path):
    (tmp_path / "landing" / "north").mkdir(parents=True)
    (tmp_path / "landing" / "north" / "loans.csv").write_text("header\n1,,,,,,\n")
    with mock.patch.object(
        csv_files, "read_lines", wraps=csv_files.read_lines
    ) as read_lines_spy:
        run("check-files", "cli_checks", "--landing", tmp_path / "landing")
    assert read_lines_spy.call_count == 1


def test_plan_command_saves_result_as_table(spark, run, small_dir):
    run("plan", "cli_plans", "--input", small_dir, "--name", "risk.high_risk_spells")
    assert_matches_sql(
        spark.table("cli_plans.high_risk_spells"), "high_risk_spells", small_dir
    )


def test_stream_processes_available_data_and_stops(spark, run, small_dir, tmp_path):
    DataFolder(spark, small_dir).feed.write.parquet(str(tmp_path / "inbox"))
    run(
        "stream-ledger",
        "cli_streams",
        "--input",
        small_dir,
        "--feed-inbox",
        tmp_path / "inbox",
    )
    assert_matches_sql(
        StoredTable(spark, str(tmp_path / "out" / "journal")).read(),
        "stream_ledger_append",
        small_dir,
    )


def test_error_message_names_missing_path_option(run):
    with pytest.raises(SystemExit, match="--landing"):
        run("load", "cli_missing")
