"""Detect bursts of debits on an account, as rolling counts per debit and as episodes for analyst review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clock, money
from tallyhouse.functions.fraud_rules import MAX_GAP_MINUTES
from tallyhouse.operators.fraud import FINDING_COLUMNS
from tallyhouse.operators.hot_keys import with_window_measures, so_far

MIN_BURST_DEBITS = 3


def filter_valid_debits(transactions: DataFrame) -> DataFrame:
    """Return debits with a non-null account and timestamp."""
    return transactions.filter(
        "amount < 0 AND account_id IS NOT NULL AND transaction_date IS NOT NULL"
    )


def burst_clusters(
    transactions: DataFrame,
    min_count: int = MIN_BURST_DEBITS,
    minutes: int = 15,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return debits whose account has at least `min_count` debits in the trailing `minutes`, both bounds inclusive.

    Spark recomputes a sliding window frame for every row, which is quadratic on a hot account. Instead, each debit
    adds 1 to a running sum at its timestamp and subtracts 1 just after the window ends. Columns listed in `carried`
    are passed through to the output.
    """
    deltas = filter_valid_debits(transactions).selectExpr(
        *FINDING_COLUMNS, *carried, "explode(array(1, -1)) AS change"
    )
    delta_time = (
        f"{clock.micros.sql()} + if(change = 1, 0, {minutes * clock.MINUTE + 1})"
    )
    return (
        with_window_measures(
            deltas,
            ["account_id"],
            delta_time,
            "transaction_id",
            txns_in_window=so_far("sum", "change"),
        )
        .filter(f"change = 1 AND txns_in_window >= {min_count}")
        .drop("change")
    )


def burst_episodes(
    transactions: DataFrame,
    min_count: int = MIN_BURST_DEBITS,
    max_gap_minutes: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Sessionize each account's debits and return one row per episode with at least `min_count` debits.

    Time is bucketed into slots just short enough that all debits in a slot belong to the same episode. Slots are
    pre-aggregated before the shuffle, so even a hot account has at most one row per slot to merge.
    """
    runs = merge_adjacent_runs(
        aggregate_runs_by_slot(transactions, max_gap_minutes), max_gap_minutes
    )
    return runs.filter(f"debit_count >= {min_count}")


def aggregate_runs_by_slot(
    transactions: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Aggregate debits into one run per account and time slot."""
    return (
        filter_valid_debits(transactions)
        .groupBy(
            "account_id",
            clock.slot_of((max_gap_minutes + 1) * clock.MINUTE).alias("slot"),
        )
        .agg(
            F.expr("min(transaction_date) AS started_at"),
            F.expr("max(transaction_date) AS ended_at"),
            F.expr("count(*) AS debit_count"),
            money.outflow().alias("total_spend"),
        )
        .drop("slot")
    )


def merge_adjacent_runs(
    runs: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES, **extra_aggregates: Column
) -> DataFrame:
    """Merge an account's runs that overlap or are at most `max_gap_minutes` whole minutes apart.

    The input runs must not share debits. Any `extra_aggregates` are computed for each merged run.
    """
    window_spec = "PARTITION BY account_id ORDER BY started_at"
    previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_episode = f"pause >= INTERVAL {max_gap_minutes + 1} MINUTES"
    return (
        runs.selectExpr("*", f"started_at - {previous_end} AS pause")
        .selectExpr(
            "*", f"count_if({is_new_episode}) OVER ({window_spec}) AS episode_no"
        )
        .groupBy("account_id", "episode_no")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(debit_count) AS debit_count"),
            money.total("total_spend").alias("total_spend"),
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
        .drop("episode_no")
    )
