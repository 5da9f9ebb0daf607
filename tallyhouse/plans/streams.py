"""Streaming jobs, run to completion by replaying the archived feed in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.bank import DataFolder
from tallyhouse.sources.csv_format import filter_table_lines
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.streaming import alerts, cases, ledger
from tallyhouse.streaming.csv_ingest import CsvIngest
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.replay import LandingReplay, TableReplay, replay


def stream_ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions appended to the ledger from the feed, each exactly once."""
    bank = DataFolder(spark, data_dir)
    return _run_feed_job(bank, ledger.LedgerAppend, ledger=bank.transactions)


def stream_credit_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit account's balance and risk tier after processing the feed."""
    bank = DataFolder(spark, data_dir)
    return _run_feed_job(
        bank, ledger.CreditUtilization, ledger=bank.transactions, accounts=bank.accounts
    )


def stream_regional_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into daily cash flow per region."""
    bank = DataFolder(spark, data_dir)
    return _run_feed_job(
        bank, ledger.RegionalCashFlow, accounts=bank.accounts, customers=bank.customers
    )


def stream_frequency_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's frequency and recency bands after processing the feed."""
    bank = DataFolder(spark, data_dir)
    return _run_feed_job(
        bank, ledger.FrequencyRecency, ledger=bank.transactions, accounts=bank.accounts
    )


def stream_odd_hour_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for night-time purchases in the feed."""
    bank = DataFolder(spark, data_dir)
    return _run_feed_job(bank, alerts.OddHourAlerts, accounts=bank.accounts)


def stream_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for debits in the feed that are outliers relative to the ledger's historical debits."""
    bank = DataFolder(spark, data_dir)
    return _run_feed_job(bank, alerts.AmountOutlierAlerts, ledger=bank.transactions)


def stream_rapid_fire_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for rapid-fire debits in the feed."""
    return _run_feed_job(DataFolder(spark, data_dir), alerts.RapidFireAlerts)


def stream_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return burst cases detected in the feed, including those still open."""
    return _run_feed_job(DataFolder(spark, data_dir), cases.BurstEpisodes)


def stream_confirmed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed transactions that an analyst confirmed as fraud within a week."""
    bank = DataFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    feed_replay = TableReplay(bank.feed, "posted_at", f"{work_dir}/feed_inbox")
    review_replay = TableReplay(
        bank.fraud_reviews, "reviewed_at", f"{work_dir}/review_inbox"
    )
    return replay(
        cases.ConfirmedFraud(feed_replay.stream, review_replay.stream, work_dir),
        feed_replay,
        review_replay,
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction CSV files as they arrive and summarize accepted and rejected rows per file."""
    work_dir = new_scratch_path(spark, "stream")
    file_replay = LandingReplay(
        filter_table_lines(DataFolder(spark, data_dir).landing_lines, TRANSACTIONS),
        f"{work_dir}/landing",
    )
    return replay(CsvIngest(spark, f"{work_dir}/landing", work_dir), file_replay)


def _run_feed_job(
    bank: DataFolder, job_class: type[StreamJob], **static_dfs: DataFrame
) -> DataFrame:
    work_dir = new_scratch_path(bank.spark, "stream")
    feed_replay = TableReplay(bank.feed, "posted_at", f"{work_dir}/feed_inbox")
    return replay(job_class(feed_replay.stream, work_dir, **static_dfs), feed_replay)
