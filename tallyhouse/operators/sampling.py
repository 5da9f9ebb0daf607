"""Deterministic customer sampling, and synthetic anomaly injection for testing the fraud rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.draws import RandomDraws
from tallyhouse.functions.fraud_rules import MAX_GAP_MINUTES, ODD_HOURS
from tallyhouse.operators.activity import join_account_owners

# Parameters for each kind of injected anomaly. All ranges are inclusive.
ANOMALY_KINDS = ("large_amount", "odd_hour", "burst")
LARGE_AMOUNT_INCOME_SHARE_RANGE = ("0.08", "0.25")
ODD_HOUR_DOLLAR_RANGE = (200, 2000)
BURST_DOLLAR_RANGE = (100, 900)
BURST_SIZE_RANGE = (3, 5)


def sample_customers(
    customers: DataFrame, size: int = 350, seed: int = 42
) -> DataFrame:
    """Sample exactly `size` customers uniformly without replacement, independent of input order."""
    return customers.orderBy(
        F.expr(RandomDraws(seed, "customer_id").bits("sample")), "customer_id"
    ).limit(size)


def inject_anomalies(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    rate: float = 0.025,
    seed: int = 42,
) -> DataFrame:
    """Replace a random fraction of transactions with suspicious purchases, labelled by `anomaly_kind`.

    Only transactions with a date and an account owner whose income is at least 1 are eligible. A burst explodes one
    transaction into several rows, distinguished by `copy_no`.
    """
    txn_rng = RandomDraws(seed, "transaction_id")
    copy_rng = RandomDraws(seed, "transaction_id, copy_no")

    is_sampled = txn_rng.chance("chosen", rate)
    is_anomaly = f"{is_sampled} AND transaction_date IS NOT NULL AND income >= 1"
    kind_index = txn_rng.between("kind", 1, len(ANOMALY_KINDS))
    kind_expr = f"if({is_anomaly}, elt(int({kind_index}), {', '.join(map(repr, ANOMALY_KINDS))}), NULL)"
    num_copies = f"if(anomaly_kind = 'burst', int({txn_rng.between('copies', *BURST_SIZE_RANGE)}), 1)"

    min_cents, max_cents = (
        f"income * 100 * {share}" for share in LARGE_AMOUNT_INCOME_SHARE_RANGE
    )
    amount_cents = f"""CASE anomaly_kind
        WHEN 'large_amount' THEN {copy_rng.between("size", f"bigint(ceil({min_cents}))", f"bigint(floor({max_cents}))")}
        WHEN 'odd_hour' THEN {copy_rng.between("size", *(100 * limit for limit in ODD_HOUR_DOLLAR_RANGE))}
        WHEN 'burst' THEN {copy_rng.between("size", *(100 * limit for limit in BURST_DOLLAR_RANGE))}
    END"""
    offset_minutes = f"""CASE anomaly_kind
        WHEN 'odd_hour' THEN 60 * ({copy_rng.between("hour", *ODD_HOURS)} - hour(transaction_date))
        WHEN 'burst' THEN copy_no * {copy_rng.between("gap", 1, MAX_GAP_MINUTES)}
        ELSE 0
    END"""

    # Only the sampled transactions need the owner's income, so most of the ledger skips the join.
    sampled_df = join_account_owners(
        transactions.filter(is_sampled), accounts, customers, "income", how="left"
    )
    return (
        sampled_df.unionByName(
            transactions.filter(f"NOT {is_sampled}"), allowMissingColumns=True
        )
        .selectExpr("*", f"{kind_expr} AS anomaly_kind")
        .selectExpr("*", f"explode(sequence(0, {num_copies} - 1)) AS copy_no")
        .selectExpr(
            "transaction_id",
            "copy_no",
            "account_id",
            f"transaction_date + INTERVAL 1 MINUTE * {offset_minutes} AS transaction_date",
            f"coalesce(-{money.from_cents.sql(amount_cents)}, amount) AS amount",
            "merchant_category",
            "if(anomaly_kind IS NULL, transaction_type, 'purchase') AS transaction_type",
            "anomaly_kind",
        )
    )
