"""Tests for batch job outputs, including idempotency and recovery from interruption. The CSV lines are synthetic."""

from __future__ import annotations

import pytest

from tallyhouse.jobs import closing, loading, upkeep, views
from tallyhouse.operators import fraud
from tallyhouse.schemas import (
    ACCOUNTS,
    CORRECTIONS,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    TRANSACTIONS,
)
from tallyhouse.sources.bank import DataFolder, Warehouse
from tallyhouse.sources.keyed import KeyIndexedTable
from tallyhouse.sources.stored import StoredTable
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import make_landing_lines, ledger, table, values


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def bank(spark, small_dir):
    return DataFolder(spark, small_dir)


def stop(*_):
    raise InterruptedError


def test_rejected_lines_are_quarantined_with_reason(spark, warehouse):
    files = {
        "a/customers.csv": ["1,,,,", "2,,,bad,"],
        "a/accounts.csv": ["7,2,credit,,", "8,1,loan,,"],
        "b/accounts.csv": ["7,1,savings,,", "07,1,credit,,", "9,,credit,,"],
    }
    loading.load_csv_files(make_landing_lines(spark, files), warehouse, [ACCOUNTS])
    assert values(warehouse.accounts, "account_id", "account_type") == [
        (7, "savings"),
        (9, "credit"),
    ]
    assert values(
        warehouse.read("accounts_quarantine"),
        "file_name",
        "line_no",
        "outcome",
        "column_name",
    ) == [
        ("a/accounts.csv", 2, "orphan", "customer_id"),
        ("a/accounts.csv", 3, "bad_value", "account_type"),
        ("b/accounts.csv", 3, "duplicate_key", "account_id"),
    ]


def test_strict_load_excludes_rows_from_failed_and_skipped_files(spark, warehouse):
    files = {
        "a/customers.csv": ["1,,,,"],
        "a/loans.csv": ["5,1,,,,,"],
        "b/customers.csv": ["2,,,,"],
        "b/accounts.csv": ["7,2,credit,,", "8,1,credit,,"],
        "b/loans.csv": ["6,2,,,,,"],
    }
    load_log_df = loading.load_folders_strict(
        make_landing_lines(spark, files), warehouse
    )
    assert values(
        load_log_df.filter("status != 'loaded'"),
        "file_name",
        "status",
        "first_bad_line",
        "outcome",
    ) == [
        ("b/accounts.csv", "failed", 3, "orphan"),
        ("b/loans.csv", "skipped", None, None),
    ]
    assert values(warehouse.read("folder_customers"), "folder", "customer_id") == [
        ("a", 1),
        ("b", 2),
    ]
    assert values(warehouse.read("folder_loans"), "folder", "loan_id") == [("a", 5)]
    assert warehouse.read("folder_accounts").isEmpty()


def test_views_reflect_latest_table_contents(spark, warehouse):
    warehouse.write("transactions", ledger(spark, (1, "12:00", -5)))
    views.register_views(
        warehouse, warehouse, [views.MONTHLY_CASH_FLOW, views.FRAUD_FLAGS]
    )
    assert values(spark.sql("SELECT * FROM vw_monthly_cash_flow"), "net_cash_flow") == [
        "-5.00"
    ]
    warehouse.write("transactions", ledger(spark, (1, "12:00", -5), (1, "13:00", 12)))
    assert values(spark.sql("SELECT * FROM vw_monthly_cash_flow"), "net_cash_flow") == [
        "7.00"
    ]
    other_session = spark.newSession()
    Warehouse(other_session, warehouse.location, warehouse.namespace).use()
    assert values(other_session.table("vw_fraud_flags"), "transaction_id") == [2]


def test_insert_new_loans_is_idempotent(bank, stored):
    first_run_df = upkeep.insert_new_loans(stored, bank.loans, bank.new_loans)
    second_run_df = upkeep.insert_new_loans(stored, bank.loans, bank.new_loans)
    assert second_run_df.filter("is_new").isEmpty()
    assert_same_rows(stored.read().collect(), first_run_df.drop("is_new").collect())


def test_merge_ledger_corrections_is_idempotent(bank, stored):
    first_run_df, second_run_df = (
        upkeep.merge_ledger_corrections(stored, bank.transactions, bank.corrections)
        for _ in range(2)
    )
    assert_same_rows(
        second_run_df.select(*TRANSACTIONS.columns).collect(),
        first_run_df.select(*TRANSACTIONS.columns).collect(),
    )


def test_late_arriving_corrections_do_not_overwrite_newer_ones(bank, stored, tmp_path):
    is_newer = "corrected_at >= TIMESTAMP_NTZ '2026-02-01'"
    upkeep.merge_ledger_corrections(
        stored, bank.transactions, bank.corrections.filter(is_newer)
    )
    incremental_df = upkeep.merge_ledger_corrections(
        stored, bank.transactions, bank.corrections.filter(f"NOT {is_newer}")
    )
    single_batch_df = upkeep.merge_ledger_corrections(
        stored.companion("other"), bank.transactions, bank.corrections
    )
    assert_same_rows(
        incremental_df.drop("row_state").collect(),
        single_batch_df.drop("row_state").collect(),
    )


def test_upsert_customers_ignores_stale_updates(spark, stored):
    customers_df = table(spark, CUSTOMERS.schema, [(1, "First", "Hill")])
    newer_df = table(spark, CUSTOMER_UPDATES, [(5, "10:00", 1, "Newest", None)])
    older_df = table(
        spark,
        CUSTOMER_UPDATES,
        [(4, "10:00", 1, "Tied", "Lake"), (9, "09:00", 1, "Old", "Lake")],
    )
    for updates_df in (newer_df, older_df, newer_df):
        assert values(
            upkeep.upsert_customers(stored, customers_df, updates_df),
            "full_name",
            "region",
        ) == [("Newest", None)]


def test_incremental_flag_refresh_matches_full_rebuild(bank, stored):
    for batch_filter in (
        "transaction_id % 2 = 0",
        "transaction_id % 2 = 1",
        "transaction_id % 2 = 1",
    ):
        changes_df = upkeep.refresh_fraud_flags(
            stored, bank.transactions, bank.feed.filter(batch_filter)
        )
    assert changes_df.isEmpty()
    all_transactions_df = bank.transactions.union(
        bank.feed.drop("posted_at")
    ).distinct()
    assert_same_rows(
        stored.read().collect(), fraud.fraud_flags(all_transactions_df).collect()
    )


def test_refresh_interrupted_before_flag_update_preserves_changes(
    bank, stored, monkeypatch
):
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(KeyIndexedTable, "rewrite", stop)
        upkeep.refresh_fraud_flags(stored, bank.transactions, bank.feed)
    changes_df = upkeep.refresh_fraud_flags(stored, bank.transactions, bank.feed)
    assert_matches_sql(changes_df, "refresh_fraud_flags", bank.path)
    assert_matches_sql(
        stored.companion("changes").read().drop("new_row"),
        "refresh_fraud_flags",
        bank.path,
    )


def test_single_correction_rewrites_only_one_ledger_file(spark, bank, stored):
    stored.rows_per_file = 500
    before_df = upkeep.merge_ledger_corrections(
        stored, bank.transactions, bank.corrections.limit(0)
    )
    void_correction_df = table(
        spark,
        CORRECTIONS,
        [(1, "10:00", True, bank.transactions.first().transaction_id)],
    )
    after_df = upkeep.merge_ledger_corrections(
        stored, bank.transactions, void_correction_df
    )
    assert (
        len(before_df.inputFiles()) > 10
        and len(set(before_df.inputFiles()) ^ set(after_df.inputFiles())) == 2
    )
    assert after_df.count() == before_df.count() - 1
