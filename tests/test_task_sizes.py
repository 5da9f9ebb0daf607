"""Test that task count, rather than task size, grows with the ledger and that jobs avoid unnecessary shuffles."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas, sizing
from tallyhouse.jobs.loading import create_tables, load_csv_files
from tallyhouse.models.dormancy import build_customer_features
from tallyhouse.operators.activity import join_account_owners
from tallyhouse.operators.audit import ledger_convention_audit
from tallyhouse.operators.fraud import compute_account_baselines
from tallyhouse.plans import learning, loading, quality, reporting, upkeep
from tallyhouse.sources import scratch
from tallyhouse.sources.bank import DataFolder, Warehouse
from tests.comparison import query
from tests.metering import task_meter
from tests.rows import make_landing_lines, values

LEDGER_ROWS, ACCOUNTS = 80_000, 1_000


@pytest.fixture(scope="module")
def bank_dir(spark, tmp_path_factory):
    """Write a synthetic bank dataset, skewed so that account 1 has 10% of the transactions."""
    data_dir = tmp_path_factory.mktemp("growing_bank")
    timestamp_expr = "TIMESTAMP_NTZ '2025-05-01 00:00:00' + id * INTERVAL 3 MINUTES"
    txn_exprs = dict(
        account_id=f"if(id % 10 = 0, 1, pmod(hash(id), {ACCOUNTS}))",
        transaction_date=timestamp_expr,
        amount="-pmod(hash(id, 1), 9000) / 100",
        transaction_type="'transfer'",
    )
    review_exprs = dict(transaction_id="id * 50", is_fraud="id % 5 = 0")
    correction_exprs = dict(
        transaction_id="id * 400", corrected_at=timestamp_expr, is_void="true"
    )
    for name, schema, row_count, exprs in (
        ("bank_customers", schemas.CUSTOMERS.schema, ACCOUNTS // 2, {}),
        (
            "bank_accounts",
            schemas.ACCOUNTS.schema,
            ACCOUNTS,
            dict(customer_id="id div 2", account_type="'credit'"),
        ),
        ("bank_transactions", schemas.TRANSACTIONS.schema, LEDGER_ROWS, txn_exprs),
        ("bank_loans", schemas.LOANS.schema, 4, {}),
        ("fraud_reviews", schemas.FRAUD_REVIEWS, LEDGER_ROWS // 50, review_exprs),
        ("txn_corrections", schemas.CORRECTIONS, LEDGER_ROWS // 400, correction_exprs),
        ("txn_feed", schemas.FEED, 4, txn_exprs),
        (
            "customer_updates",
            schemas.CUSTOMER_UPDATES,
            4,
            dict(customer_id="id", updated_at=timestamp_expr),
        ),
        ("new_loans", schemas.NEW_LOANS, 8, {}),
    ):
        exprs = {schema.names[0]: "id", **exprs}
        columns = (
            f"cast({exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
        spark.range(row_count, numPartitions=4).selectExpr(*columns).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def bank(spark, bank_dir, monkeypatch):
    """Simulate a dataset that is too large for broadcast joins and for the session's two shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    bank = DataFolder(session, bank_dir)
    monkeypatch.setattr(
        sizing,
        "STORED_BYTES_PER_TASK",
        sizing.input_bytes(bank.transactions) // 16,
        raising=False,
    )
    return bank


def collect_task_metrics(plan, bank: DataFolder) -> Counter:
    with task_meter(bank.spark) as metrics:
        plan(bank.spark, bank.path).write.format("noop").mode("append").save()
    return metrics


def test_bank_update_run_bounds_rows_per_task(bank):
    assert (
        collect_task_metrics(upkeep.bank_update_run, bank)["largest_task"]
        < LEDGER_ROWS / 4
    )


def test_fraud_scoring_shuffles_ledger_once_for_labels_and_once_for_history(
    bank, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", LEDGER_ROWS // 100)
    metrics = collect_task_metrics(learning.fraud_model_scores, bank)
    assert metrics["shuffled"] < 2.3 * LEDGER_ROWS
    assert metrics["largest_task"] < LEDGER_ROWS / 4


def test_export_reload_run_bounds_rows_per_task(bank):
    assert (
        collect_task_metrics(loading.export_reload_run, bank)["largest_task"]
        < LEDGER_ROWS / 4
    )


def test_quarantine_preserves_raw_lines_of_orphans_and_duplicates(spark):
    # Synthetic invalid CSV lines.
    rejected = [
        "1,,credit,,",
        "1,,credit,,\r",
        "01,,CREDIT,5.0,\r",
        "2,9,credit,5.00,\r",
        '3,9,"credit",\\N,',
        ",,,,",
    ]
    warehouse = Warehouse.scratch(spark, "bank")
    load_csv_files(
        make_landing_lines(spark, {"a/accounts.csv": ["1,,credit,,", *rejected]}),
        warehouse,
        [schemas.ACCOUNTS],
    )
    assert values(warehouse.read("accounts_quarantine"), "line_no", "raw_line") == list(
        enumerate(rejected, 3)
    )


def test_reopen_bank_run_bounds_rows_per_task(bank):
    assert (
        collect_task_metrics(reporting.reopen_bank_run, bank)["largest_task"]
        < LEDGER_ROWS / 4
    )


def test_ledger_stored_by_account_aggregates_without_full_shuffle(bank):
    warehouse = Warehouse.scratch(bank.spark, "bank")
    create_tables(bank, warehouse, by_account=True)
    with task_meter(bank.spark) as metrics:
        compute_account_baselines(warehouse.transactions).collect()
    assert metrics["shuffled"] < 1.1 * ACCOUNTS
    assert sorted(warehouse.transactions.collect()) == sorted(
        bank.transactions.collect()
    )


def test_ledger_audit_bounds_rows_per_task(bank):
    assert (
        collect_task_metrics(quality.ledger_convention_audit, bank)["largest_task"]
        < LEDGER_ROWS / 4
    )


def test_ledger_audit_splits_skewed_duplicates_across_tasks(bank, monkeypatch):
    event_df = (
        bank.transactions.filter("transaction_id = 7")
        .drop("transaction_id")
        .hint("broadcast")
    )
    duplicates_df = scratch.materialize(
        bank.transactions.select("transaction_id").crossJoin(event_df), "copies"
    )
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", sizing.input_bytes(duplicates_df) // 16
    )
    with task_meter(bank.spark) as metrics:
        issues = (
            ledger_convention_audit(duplicates_df, bank.accounts)
            .select("transaction_id", "issue")
            .collect()
        )
    assert sorted(issues) == [
        (txn_id, "double_booking") for txn_id in range(1, LEDGER_ROWS)
    ]
    assert metrics["largest_task"] < LEDGER_ROWS / 4


@pytest.mark.parametrize("broadcast_limit", ["-1", "100k"])
def test_dormancy_bounds_customers_per_task(bank, broadcast_limit):
    bank.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    joined_df = join_account_owners(
        bank.transactions, bank.accounts, bank.customers, gathered=True
    )
    task_customers = (
        joined_df.selectExpr("spark_partition_id() AS task", "customer_id")
        .distinct()
        .collect()
    )
    assert max(Counter(row.task for row in task_customers).values()) < ACCOUNTS / 8


def test_dormancy_model_bounds_rows_per_task(bank):
    assert (
        collect_task_metrics(learning.dormancy_model, bank)["largest_task"]
        < LEDGER_ROWS / 4
    )


def test_dormancy_features_scale_task_count_with_customers(bank):
    transactions = bank.transactions.withColumn("account_id", F.col("transaction_id"))
    accounts = transactions.selectExpr("account_id", "account_id AS customer_id")
    with task_meter(bank.spark) as metrics:
        features = build_customer_features(
            transactions, accounts, accounts.select("customer_id"), (0,)
        ).collect()
    assert len(features) == LEDGER_ROWS
    assert metrics["largest_task"] < LEDGER_ROWS / 4


def test_dormancy_features_shuffle_ledger_once_without_sorting(bank):
    features_df = build_customer_features(
        bank.transactions, bank.accounts, bank.customers.hint("broadcast"), (91,)
    )
    with task_meter(bank.spark) as metrics:
        features_df.collect()
    assert metrics["shuffled"] < LEDGER_ROWS + 3.5 * ACCOUNTS
    assert "Sort" not in features_df._jdf.queryExecution().executedPlan().toString()


def test_dormancy_features_aggregate_across_accounts_and_skew_splits(bank):
    txn_filter = "account_id % 3 = 1 OR transaction_date < '2025-07-01'"
    features_df = build_customer_features(
        bank.transactions.filter(txn_filter), bank.accounts, bank.customers, (91, 165)
    )
    expected = query(
        bank.path,
        f"""
        WITH aged AS (
            SELECT *, (max(transaction_date) OVER ())::DATE - transaction_date::DATE - days_back AS age
            FROM bank_transactions, (VALUES (91), (165)) AS cutoffs(days_back) WHERE {txn_filter}
        )
        SELECT customer_id, days_back, count(*) FILTER (age >= 0), min(age) FILTER (age >= 0), max(age),
            count(*) FILTER (age BETWEEN 0 AND 29), count(*) FILTER (age BETWEEN 0 AND 90),
            count(*) FILTER (age BETWEEN 0 AND 364), count(*) FILTER (age BETWEEN -91 AND -1) = 0
        FROM aged JOIN bank_accounts USING (account_id) GROUP BY 1, 2 HAVING max(age) >= 0
        """,
    )
    assert {row[-1] for row in expected} == {False, True}
    assert sorted(map(tuple, features_df.collect())) == sorted(expected)
