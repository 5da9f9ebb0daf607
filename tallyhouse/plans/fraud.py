"""Fraud detection rules and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import bursts, fraud, fraud_insight, hidden_outliers, sampling
from tallyhouse.sources.bank import DataFolder
from tallyhouse.sources.scratch import materialize


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits more than three standard deviations from their account's mean debit, largest first."""
    return _sort_findings(
        fraud.amount_outliers(DataFolder(spark, data_dir).transactions), "amount"
    )


def odd_hour_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases made from 01:00 (inclusive) to 05:00 (exclusive), ordered by time."""
    return _sort_findings(
        fraud.odd_hour_purchases(DataFolder(spark, data_dir).transactions),
        "transaction_date",
    )


def rapid_fire_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits within 15 minutes of the account's previous debit, ordered by account and time."""
    debits_df = fraud.rapid_fire_debits(DataFolder(spark, data_dir).transactions)
    return _sort_findings(debits_df, "account_id", "transaction_date")


def fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud dashboard, with one label per suspicious transaction."""
    return fraud.fraud_flags(DataFolder(spark, data_dir).transactions)


def latest_fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent rows of the fraud dashboard."""
    return fraud.latest_fraud_flags(DataFolder(spark, data_dir).transactions)


def fraud_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule triggered by each suspicious transaction."""
    return fraud.fraud_rule_hits(DataFolder(spark, data_dir).transactions)


def point_in_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three-sigma rule using only prior transactions, avoiding look-ahead bias."""
    return fraud.point_in_time_outliers(DataFolder(spark, data_dir).transactions)


def iterated_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three-sigma rule iteratively until it converges."""
    return hidden_outliers.iterated_amount_outliers(
        DataFolder(spark, data_dir).transactions
    )


def burst_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits that complete a cluster of three or more within 15 minutes."""
    return bursts.burst_clusters(DataFolder(spark, data_dir).transactions)


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one case per sequence of three or more rapid-fire debits."""
    return bursts.burst_episodes(DataFolder(spark, data_dir).transactions)


def dormant_account_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits that reactivate a dormant account and exceed all of its previous debits."""
    return fraud.dormant_account_debits(DataFolder(spark, data_dir).transactions)


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against analyst labels at three thresholds."""
    bank = DataFolder(spark, data_dir)
    return fraud_insight.fraud_rule_backtest(bank.transactions, bank.fraud_reviews)


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud flags by region and income tier."""
    bank = DataFolder(spark, data_dir)
    return fraud_insight.fraud_rate_by_segment(
        bank.transactions, bank.accounts, bank.customers
    )


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with one in 40 transactions replaced by a labelled synthetic anomaly."""
    bank = DataFolder(spark, data_dir)
    return sampling.inject_anomalies(bank.transactions, bank.accounts, bank.customers)


def planted_anomaly_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's recall per injected anomaly type and its flag rate on unmodified transactions."""
    return fraud_insight.planted_anomaly_recall(
        materialize(inject_anomalies(spark, data_dir), "planted_ledger")
    )


def _sort_findings(findings_df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort by `sort_cols`, then by transaction ID.

    A global sort runs its upstream stage twice, first to sample range partition boundaries. Shuffling the small
    result set beforehand makes that stage trivial, so detection over the full ledger runs only once.
    """
    return findings_df.hint("rebalance", "transaction_id").orderBy(
        *sort_cols, "transaction_id"
    )
