"""Apply batches of changes to tables. Changes may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clock
from tallyhouse.operators.cash_flow import cash_flow_aggregates
from tallyhouse.operators.loans import with_due_date
from tallyhouse.schemas import LOANS, TRANSACTIONS, TableSpec
from tallyhouse.sizing import repartition_by_range


def apply_defaults(df: DataFrame, table: TableSpec) -> DataFrame:
    """Conform `df` to the table schema. Omitted columns get their default or null; explicit nulls are preserved."""
    missing_required = [name for name in table.required if name not in df.columns]
    if missing_required:
        raise ValueError(
            f"Rows for {table.name} must have the columns {missing_required}"
        )
    default_cols = {
        name: F.lit(table.defaults.get(name))
        for name in table.columns
        if name not in df.columns
    }
    cast_exprs = [
        f"cast({name} AS {data_type.simpleString()}) AS {name}"
        for name, data_type in table.columns.items()
    ]
    return df.withColumns(default_cols).selectExpr(*cast_exprs)


def latest_per_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the last row per key, ordered by `order_cols`. Uses an aggregation, so it is robust to key skew."""
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*df.columns), F.struct(*order_cols)).alias("row"))
        .select("row.*")
    )


def unseen(
    incoming: DataFrame, existing: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Deduplicate `incoming` by key and return the rows whose key is not in `existing`.

    `existing` is first semi-joined to the incoming keys, so that the side Spark can broadcast is the small one.
    """
    matched_keys = existing.select(key).join(
        incoming.select(key).distinct(), key, "left_semi"
    )
    return incoming.dropDuplicates([key]).join(matched_keys, key, "left_anti")


def filter_to_key_range(
    existing: DataFrame, incoming: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Filter `existing` to the key range of `incoming`. Keys increase over time, so Parquet pushdown skips older data."""
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    return existing.filter(F.col(key).between(min_key, max_key))


def find_unbooked_loans(loan_book: DataFrame, new_loans: DataFrame) -> DataFrame:
    """Return the new loans not yet in `loan_book`, with the due date and the default value for status filled in."""
    unbooked = unseen(
        new_loans, filter_to_key_range(loan_book, new_loans, LOANS.key), LOANS.key
    )
    return apply_defaults(with_due_date(unbooked), LOANS)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each transaction."""
    return latest_per_key(
        corrections, "transaction_id", "corrected_at", "correction_id"
    )


def apply_corrections(
    transactions: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Merge the output of `get_latest_corrections` into the ledger: delete voids, upsert restatements, set `row_state`.

    A single range shuffle both co-locates each transaction with its correction and orders the result by id. Rows
    that have a `row_state` from an earlier merge keep it.
    """
    if "row_state" not in transactions.columns:
        transactions = transactions.withColumn("row_state", F.lit("kept"))
    versions = transactions.unionByName(
        latest_corrections.select("is_void", *TRANSACTIONS.columns),
        allowMissingColumns=True,
    )
    version_window = "OVER (PARTITION BY transaction_id ORDER BY is_void NULLS FIRST)"
    return (
        repartition_by_range(versions, "transaction_id")
        .selectExpr(
            "*",
            f"lag(row_state) {version_window} AS earlier_state",
            f"lead(true) {version_window} AS is_superseded",
        )
        .filter("is_superseded IS NULL AND is_void IS NOT TRUE")
        .selectExpr(
            *TRANSACTIONS.columns,
            "coalesce(row_state, if(earlier_state != 'inserted', 'replaced', 'inserted')) AS row_state",
        )
    )


def aggregate_monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count, inflow and outflow per month, with the month formatted as a label."""
    totals = transactions.groupBy(clock.month_of().alias("month")).agg(
        *cash_flow_aggregates()
    )
    return totals.withColumn("month", clock.month_label())


def compute_monthly_cash_flow_deltas(
    transactions: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Return signed deltas to `aggregate_monthly_cash_flow` that add the latest corrections and reverse replaced rows."""
    replaced = transactions.join(
        latest_corrections.select("transaction_id"), "transaction_id", "left_semi"
    )
    reversals = aggregate_monthly_cash_flow(replaced).selectExpr(
        "month",
        *(
            f"-{name} AS {name}"
            for name in ("txn_count", "total_inflow", "total_outflow")
        ),
    )
    return aggregate_monthly_cash_flow(
        latest_corrections.filter("NOT is_void")
    ).unionByName(reversals)


def diff_fraud_flags(old_flags: DataFrame, new_flags: DataFrame) -> DataFrame:
    """Return transactions whose dashboard fraud flag was raised, cleared or relabelled, with the `new_row` if any."""
    join_keys = ["transaction_id", "account_id"]
    change_kind = "CASE WHEN old_flag IS NULL THEN 'raised' WHEN new_flag IS NULL THEN 'cleared' ELSE 'relabelled' END"
    return (
        old_flags.selectExpr(*join_keys, "fraud_flag AS old_flag")
        .join(
            new_flags.selectExpr(
                *join_keys, "fraud_flag AS new_flag", "struct(*) AS new_row"
            ),
            join_keys,
            "full",
        )
        .filter("old_flag IS DISTINCT FROM new_flag")
        .withColumn("change_kind", F.expr(change_kind))
    )
