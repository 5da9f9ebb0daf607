"""Incremental jobs that apply change batches to stored tables and reports. All of them are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.operators import changes
from tallyhouse.operators.cash_flow import (
    cash_flow_merge_aggregates,
    with_net_cash_flow,
)
from tallyhouse.operators.fraud import fraud_flags
from tallyhouse.schemas import CORRECTIONS, TRANSACTIONS
from tallyhouse.sources.keyed import KeyIndexedTable
from tallyhouse.sources.scratch import materialize_lookup, temporary
from tallyhouse.sources.stored import StoredTable


def insert_new_loans(
    table: StoredTable, loans: DataFrame, new_loans: DataFrame
) -> DataFrame:
    """Insert the loans that are not yet in the table, and return all loans with an `is_new` flag.

    The table is initialized from `loans`. After that, only new rows are written.
    """
    table.create_if_absent(lambda: loans)
    existing = table.read()
    inserted = table.append(changes.find_unbooked_loans(existing, new_loans))
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        inserted.withColumn("is_new", F.lit(True))
    )


def merge_ledger_corrections(
    ledger: StoredTable, transactions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Merge corrections into the stored ledger, initialized from `transactions`, and return the result.

    Once the ledger exists, only files that may contain a corrected id are read and rewritten. Corrections are
    tracked in a companion table, so a late-arriving older correction cannot overwrite a newer one.
    """
    ledger = KeyIndexedTable.over(ledger, TRANSACTIONS.key)
    latest_corrections = record_corrections(ledger, corrections)
    if ledger.exists():
        ledger.rewrite(
            latest_corrections.select(ledger.key),
            lambda df: changes.apply_corrections(df, latest_corrections),
        )
    else:
        ledger.replace(changes.apply_corrections(transactions, latest_corrections))
    return ledger.read()


def upsert_customers(
    table: StoredTable, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert `updates` into the customer table, initialized from `customers`, and return the result.

    Each row stores the timestamp and id of its update, so a late-arriving older update cannot overwrite it.
    """
    existing = table.read() if table.exists() else customers
    versions = existing.unionByName(updates, allowMissingColumns=True)
    return table.replace(
        changes.latest_per_key(versions, "customer_id", "updated_at", "update_id")
    )


def refresh_monthly_cash_flow(
    report: StoredTable, transactions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Incrementally update the stored monthly cash flow with a batch of corrections, and return it.

    Only the first call aggregates the uncorrected ledger, `transactions`. Those baseline totals and the accumulated
    corrections are stored in companion tables, so a refresh only adds the deltas: the corrected rows minus the rows
    they replace. `net_change` is the cumulative effect of all corrections on a month's net cash flow.
    """
    baseline_table = report.companion("uncorrected")
    baseline_table.create_if_absent(
        lambda: changes.aggregate_monthly_cash_flow(transactions)
    )
    record_corrections(report, corrections)
    deltas = changes.compute_monthly_cash_flow_deltas(
        transactions, get_corrections_table(report).read()
    )
    totals = (
        deltas.selectExpr("*", "total_inflow - total_outflow AS net_change")
        .unionByName(baseline_table.read(), allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *cash_flow_merge_aggregates(), money.total("net_change").alias("net_change")
        )
    )
    columns = (
        "month",
        "txn_count",
        "total_inflow",
        "total_outflow",
        "net_cash_flow",
        "net_change",
    )
    return report.replace(with_net_cash_flow(totals).select(*columns))


def refresh_fraud_flags(
    flags: StoredTable, transactions: DataFrame, new_transactions: DataFrame
) -> DataFrame:
    """Incrementally update the stored fraud flags with new transactions, and return every flag that changed.

    New debits shift their account's baseline, so the full history of each affected account is re-evaluated. Only
    the files of accounts whose flags changed are rewritten. New transactions are staged in a companion table and
    count as history in later refreshes until they appear in `transactions`.

    Changes are first appended to the write-ahead log `FLAGS_changes` and then applied to the flags. If a refresh is
    interrupted between the two steps, the next one replays the logged changes and includes them in its result.
    """
    flags, change_log = KeyIndexedTable.over(flags, "account_id"), flags.companion(
        "changes"
    )
    if not flags.exists():
        with temporary(fraud_flags(transactions), "first_flags") as initial_flags:
            flags.replace(flags.arranged(initial_flags))
    replayed_changes = (
        _apply_logged_changes(flags, change_log)
        if change_log.has(_next_refresh_tag(flags))
        else None
    )

    staging_table = flags.companion("arrivals", TRANSACTIONS.schema)
    pending = staging_table.read().unionByName(
        new_transactions.select(*TRANSACTIONS.columns)
    )
    pending = staging_table.replace(
        changes.unseen(pending, changes.filter_to_key_range(transactions, pending))
    )
    affected_accounts = materialize_lookup(
        new_transactions.select("account_id").distinct(), "touched_accounts"
    )
    histories = (
        transactions.unionByName(pending)
        .join(affected_accounts, "account_id", "left_semi")
        .drop("merchant_category")
    )
    with temporary(histories, "touched_histories") as histories:
        previous_flags = flags.read_around(affected_accounts).join(
            affected_accounts, "account_id", "left_semi"
        )
        change_log.append(
            changes.diff_fraud_flags(previous_flags, fraud_flags(histories)),
            _next_refresh_tag(flags),
        )
    new_changes = _apply_logged_changes(flags, change_log)
    return (
        new_changes
        if replayed_changes is None
        else replayed_changes.unionByName(new_changes)
    )


def get_corrections_table(table: StoredTable) -> KeyIndexedTable:
    """Return the companion table that stores the latest correction for each transaction."""
    return KeyIndexedTable.over(
        table.companion("corrections", CORRECTIONS), TRANSACTIONS.key
    )


def record_corrections(table: StoredTable, corrections: DataFrame) -> DataFrame:
    """Upsert a batch into the corrections table, and return the latest correction for each transaction in the batch."""
    target = get_corrections_table(table)
    ids = corrections.select(TRANSACTIONS.key)
    rewritten = target.rewrite(
        ids,
        lambda df: target.arranged(
            changes.get_latest_corrections(df.unionByName(corrections))
        ),
    )
    return rewritten.join(ids.distinct(), TRANSACTIONS.key, "left_semi")


def _next_refresh_tag(flags: StoredTable) -> str:
    return f"refresh{flags.next_number()}"


def _apply_logged_changes(flags: KeyIndexedTable, change_log: StoredTable) -> DataFrame:
    logged_changes = change_log.read_tagged(_next_refresh_tag(flags))
    new_rows = logged_changes.filter("new_row IS NOT NULL").select("new_row.*")
    flags.rewrite(
        logged_changes.select("account_id"),
        lambda df: flags.arranged(
            df.join(logged_changes, "transaction_id", "left_anti").unionByName(new_rows)
        ),
    )
    return logged_changes.drop("new_row")
