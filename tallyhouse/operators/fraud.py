"""Rule-based fraud detection: amount outliers, odd-hour purchases and rapid-fire debits.

All account-level features that the rules need are added to the transactions in a single shuffle. The busiest
accounts are split into time slices to mitigate skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import bands, clock, fraud_rules, money, sigma
from tallyhouse.functions.fraud_rules import MAX_GAP_MINUTES, ODD_HOURS, OUTLIER_SIGMAS
from tallyhouse.operators.hot_keys import (
    WindowMeasure,
    earlier,
    with_window_measures,
    with_previous_position,
)
from tallyhouse.sizing import fits_broadcast
from tallyhouse.sources.scratch import materialize_lookup

FINDING_COLUMNS = ("transaction_id", "account_id", "transaction_date", "amount")
# With fewer debits than this, an account's baseline is too unreliable to score its next debit.
MIN_BASELINE_DEBITS = 10


def with_account_window_measures(
    transactions: DataFrame, source: DataFrame | None = None, **measures: WindowMeasure
) -> DataFrame:
    """Add window measures partitioned by account and ordered by time. See `SlicedGroups` for `source`."""
    return with_window_measures(
        transactions,
        ["account_id"],
        clock.micros.sql(),
        "transaction_id",
        source,
        **measures,
    )


def with_debit_gaps(transactions: DataFrame, **totals: str) -> DataFrame:
    """Add `minutes_since_last` to dated debits: whole minutes since the account's previous debit, ties broken by id."""
    debit_micros = f"if(amount < 0, {clock.micros.sql()}, NULL)"
    history = with_previous_position(
        transactions, "account_id", debit_micros, "transaction_id", **totals
    )
    gap_minutes = f"({debit_micros} - previous_position) div {clock.MINUTE}"
    return history.withColumn("minutes_since_last", F.expr(gap_minutes)).drop(
        "previous_position"
    )


def with_debit_history(transactions: DataFrame) -> DataFrame:
    """Apply `with_debit_gaps` and add the account's debit baseline statistics."""
    return with_debit_gaps(transactions, **sigma.MOMENTS)


def find_fraud_candidates(transactions: DataFrame) -> DataFrame:
    """Return the `with_debit_history` rows that any standard rule could flag, so all reports can share one pass."""
    return with_debit_history(transactions).filter(
        sigma.is_beyond(OUTLIER_SIGMAS)
        | fraud_rules.is_odd_hour()
        | fraud_rules.is_rapid_fire()
    )


def amount_outliers(
    transactions: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Return debits more than `sigmas` population standard deviations from their account's mean debit.

    A debit is included in its own baseline, so at three sigmas an account needs at least eleven debits to have an
    outlier. No sort is needed: baselines are joined back for accounts whose minimum or maximum debit is an outlier.
    """
    debits = transactions.filter("amount < 0 AND account_id IS NOT NULL")
    baselines = (
        debits.groupBy("account_id")
        .agg(
            *sigma.baseline_aggregates(),
            F.expr("min(amount) AS lowest"),
            F.expr("max(amount) AS highest"),
        )
        .filter(sigma.is_beyond(sigmas, "lowest") | sigma.is_beyond(sigmas, "highest"))
        .drop("lowest", "highest")
    )
    if not fits_broadcast(baselines):
        baselines = materialize_lookup(baselines, "outlying_accounts")
    return find_amount_outliers(debits.join(baselines, "account_id"), sigmas)


def find_amount_outliers(
    history: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Compute `amount_outliers` from rows that already have the debit history columns."""
    return history.filter(fraud_rules.is_outlying_debit(sigmas)).select(
        *FINDING_COLUMNS,
        money.rounded_ratio("debit_sum", "debit_count", 16, 6).alias("avg_amount"),
        sigma.deviation().alias("stddev_amount"),
        fraud_rules.finding(fraud_rules.OUTLIER).alias("fraud_flag"),
    )


def odd_hour_purchases(
    transactions: DataFrame, hours: tuple[int, int] = ODD_HOURS
) -> DataFrame:
    """Return purchases made within the inclusive range of nighttime `hours`. Also supports streaming DataFrames."""
    return transactions.filter(fraud_rules.is_odd_hour(hours)).select(
        "transaction_id",
        "account_id",
        "transaction_date",
        F.expr("hour(transaction_date) AS txn_hour"),
        "amount",
        "transaction_type",
        fraud_rules.finding(fraud_rules.ODD_HOUR).alias("fraud_flag"),
    )


def rapid_fire_debits(
    transactions: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Return debits made at most `max_gap_minutes` whole minutes after the account's previous debit."""
    debits = transactions.filter("amount < 0 AND transaction_date IS NOT NULL")
    return find_rapid_fire_debits(with_debit_gaps(debits), max_gap_minutes)


def find_rapid_fire_debits(
    history: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Compute `rapid_fire_debits` from rows that already have the debit history columns."""
    return history.filter(fraud_rules.is_rapid_fire(max_gap_minutes)).select(
        *FINDING_COLUMNS,
        "minutes_since_last",
        fraud_rules.finding(fraud_rules.RAPID_FIRE).alias("fraud_flag"),
    )


def label_transactions(transactions: DataFrame, **options) -> DataFrame:
    """Return transactions with a non-null `account_id`, with `fraud_flag` set to the dashboard label or null."""
    return with_fraud_flag(
        with_debit_history(transactions.filter("account_id IS NOT NULL")), **options
    )


def with_fraud_flag(history: DataFrame, **options) -> DataFrame:
    """Compute `label_transactions` from rows that already have the debit history columns."""
    label = fraud_rules.dashboard_label(**options).alias("fraud_flag")
    return history.select(*FINDING_COLUMNS, "transaction_type", label)


def fraud_flags(transactions: DataFrame, **options) -> DataFrame:
    """Build the fraud dashboard, with one label per suspicious transaction.

    Options are passed to `fraud_rules.dashboard_label`: `sigmas`, `hours`, `max_gap_minutes`, `debits_only`.
    """
    return label_transactions(transactions, **options).filter("fraud_flag IS NOT NULL")


def latest_fraud_flags(transactions: DataFrame, limit: int = 100) -> DataFrame:
    """Return the `limit` most recent dashboard rows, newest first."""
    return (
        fraud_flags(transactions)
        .orderBy(F.desc("transaction_date"), "transaction_id")
        .limit(limit)
    )


def fraud_rule_hits(transactions: DataFrame) -> DataFrame:
    """Report every rule that each suspicious transaction matches. Unlike on the dashboard, only debits can be outliers."""
    rules = {
        "is_outlier": fraud_rules.is_outlying_debit.sql(),
        "is_odd_hour": fraud_rules.is_odd_hour.sql(),
        "is_rapid_fire": fraud_rules.is_rapid_fire.sql(),
    }
    return (
        with_debit_history(transactions)
        .selectExpr(
            *FINDING_COLUMNS,
            *(f"{condition} IS TRUE AS {name}" for name, condition in rules.items()),
        )
        .withColumn("rule_count", F.expr(" + ".join(f"int({name})" for name in rules)))
        .filter("rule_count > 0")
    )


def point_in_time_outliers(
    transactions: DataFrame,
    sigmas: float = OUTLIER_SIGMAS,
    min_debits: int = MIN_BASELINE_DEBITS,
) -> DataFrame:
    """Return debits that are outliers relative to the account's strictly earlier debits, avoiding look-ahead bias."""
    debits = transactions.filter("amount < 0").dropna(
        subset=["account_id", "transaction_date"]
    )
    return (
        with_account_window_measures(
            debits,
            **{name: earlier("sum", value) for name, value in sigma.MOMENTS.items()},
        )
        .filter(f"debit_count >= {min_debits} AND {sigma.is_beyond.sql(sigmas)}")
        .select(
            *FINDING_COLUMNS,
            F.col("debit_count").alias("prior_count"),
            sigma.mean().alias("prior_avg"),
            sigma.deviation().alias("prior_stddev"),
        )
    )


def dormant_account_debits(
    transactions: DataFrame, idle_days: int = bands.COOLING_OFF_DAYS
) -> DataFrame:
    """Return debits that follow more than `idle_days` calendar days of inactivity and are the account's largest so far.

    This pattern suggests account takeover, and low-activity accounts rarely have the eleven debits the sigma rule needs.
    """
    history = with_account_window_measures(
        transactions.dropna(subset=["account_id", "transaction_date"]),
        last_used_at=earlier("max", "transaction_date"),
        largest_earlier_debit=earlier("max", "greatest(-amount, 0)"),
    )
    return history.selectExpr(
        *FINDING_COLUMNS,
        "datediff(transaction_date, last_used_at) AS idle_days",
        "largest_earlier_debit",
    ).filter(f"idle_days > {idle_days} AND -amount > largest_earlier_debit")


def compute_account_baselines(
    transactions: DataFrame, min_debits: int = MIN_BASELINE_DEBITS
) -> DataFrame:
    """Compute the baseline used to score new debits, for each account with at least `min_debits` debits."""
    return (
        transactions.filter("amount < 0 AND account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(*sigma.baseline_aggregates())
        .filter(f"debit_count >= {min_debits}")
    )
