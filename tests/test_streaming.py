"""Tests for duplicates, late data and failures across micro-batches. Jobs are restarted for each input batch."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.operators.changes import unseen
from tallyhouse.sources.bank import DataFolder, Warehouse
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming import alerts, cases
from tallyhouse.streaming import job as feed_job
from tallyhouse.streaming import ledger as live
from tallyhouse.streaming.csv_ingest import CsvIngest
from tallyhouse.streaming.job import read_parquet_stream
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import parse_timestamp, ledger, table, values


class Inbox:
    def __init__(self, spark, path, schema=schemas.FEED):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.stream = read_parquet_stream(spark, self.path, schema)

    def deliver(self, *rows: tuple) -> None:
        table(self.spark, self.schema, list(rows)).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)


def debit(transaction_id: int, event_time: str, posted: str | None = None) -> tuple:
    return transaction_id, 1, event_time, -10, None, "purchase", posted or event_time


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "home")


def test_ledger_append_drops_duplicates_and_keeps_late_rows(spark, inbox, home):
    history = ledger(spark, (1, "09:00", -10))
    batches = [
        [
            debit(1, "09:00"),
            debit(5, "10:00"),
            debit(5, "10:00"),
            debit(9, "2031-01-01"),
        ],
        [debit(5, "10:00"), debit(3, "2001-01-01")],
    ]
    for rows in batches:
        inbox.deliver(*rows)
        job = live.LedgerAppend(inbox.stream, home, history)
        job.catch_up()
    assert values(job.result(), "transaction_id") == [3, 5, 9]
    assert values(job.whole_ledger(), "transaction_id") == [1, 3, 5, 9]


@pytest.mark.parametrize("totals_were_written", [False, True])
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, inbox, home, totals_were_written
):
    class FailingJob(live.CreditUtilization):
        def apply(self, new_rows, tag):
            if totals_were_written:
                super().apply(new_rows, tag)
            raise InterruptedError

    tables = ledger(spark, (1, "09:00", -50)), table(
        spark, schemas.ACCOUNTS.schema, [(1, 1, "credit", 100)]
    )
    inbox.deliver(debit(2, "10:00"), debit(3, "11:00"))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        FailingJob(inbox.stream, home, *tables).catch_up()
    inbox.deliver(debit(3, "11:00"), debit(4, "12:00"))
    job = live.CreditUtilization(inbox.stream, home, *tables)
    job.catch_up()
    assert values(job.result(), "new_txn_count", "balance", "risk_tier") == [
        (3, "-80.00", "High Risk")
    ]


@pytest.mark.parametrize(
    "job_class, tables, relation",
    [
        (live.CreditUtilization, ("transactions", "accounts"), "account_balances"),
        (live.RegionalCashFlow, ("accounts", "customers"), "daily_cash_flow"),
        (live.FrequencyRecency, ("transactions", "accounts"), "customer_activity"),
        (alerts.RapidFireAlerts, (), "alerts"),
    ],
)
def test_output_is_readable_by_name_from_new_session_after_each_batch(
    spark, inbox, home, job_class, tables, relation
):
    static_tables = {
        "transactions": ledger(spark, (1, "09:00", -50)),
        "accounts": table(spark, schemas.ACCOUNTS.schema, [(1, 1, "credit", 100)]),
        "customers": table(spark, schemas.CUSTOMERS.schema, [(1, "Ana", "Hill")]),
    }
    job = job_class(inbox.stream, home, *(static_tables[name] for name in tables))
    for batch_no, rows in enumerate(
        [[debit(2, "10:00"), debit(3, "10:14")], [debit(4, "10:10")]], start=1
    ):
        inbox.deliver(*rows)
        job.catch_up()
        actual = (
            Warehouse(spark.newSession(), home, f"{relation}_reader_{batch_no}")
            .attach()
            .read(relation)
            .collect()
        )
        assert_same_rows(actual, job.result().collect())
        assert len(actual) == (batch_no if relation == "alerts" else 1)


def test_deduplication_reads_only_files_overlapping_batch_ids(
    spark, inbox, home, monkeypatch
):
    monkeypatch.setattr(StoredTable, "rows_per_file", 10)
    job = live.LedgerAppend(
        inbox.stream, home, ledger(spark, *[(1, "09:00", -10)] * 200)
    )
    scanned_counts = []
    monkeypatch.setattr(
        feed_job,
        "unseen",
        lambda df, existing: scanned_counts.append(existing.count())
        or unseen(df, existing),
    )
    inbox.deliver(debit(3, "09:00"), debit(500, "10:00"))
    job.catch_up()
    assert (values(job.result(), "transaction_id"), scanned_counts) == ([500], [10])


def test_outlier_alerts_use_only_historical_ledger_as_baseline(spark, inbox, home):
    """Account 1's ten historical debits have mean -10 and stddev 1. Account 2 has too few for a baseline."""
    history = ledger(
        spark, *[(1, "09:00", -9), (1, "09:00", -11)] * 5, *[(2, "09:00", -10)] * 9
    )
    job = alerts.AmountOutlierAlerts(inbox.stream, home, history)
    for rows in (
        [(1, 1, -900), (30, 1, -900), (31, 1, -13)],
        [(32, 1, "-13.01"), (33, 2, -900), (34, 1, 900)],
    ):
        inbox.deliver(
            *(
                (txn_id, account, "10:00", amount, None, None, "10:00")
                for txn_id, account, amount in rows
            )
        )
        job.catch_up()
    assert values(job.result(), "transaction_id", "avg_amount", "stddev_amount") == [
        (30, -10, 1),
        (32, -10, 1),
    ]


def test_late_debit_updates_existing_alert(inbox, home):
    job = alerts.RapidFireAlerts(inbox.stream, home)
    assert job.result().isEmpty()
    too_late_debit = debit(8, "10:12", posted="2024-05-02 10:12:01")
    inbox.deliver(debit(1, "10:00"), debit(2, "10:14"), too_late_debit)
    job.catch_up()
    assert values(job.result(), "transaction_id", "minutes_since_last") == [(2, 14)]
    inbox.deliver(debit(3, "10:10", posted="2024-05-02 10:10"), too_late_debit)
    job.catch_up()
    assert values(job.result(), "transaction_id", "minutes_since_last") == [
        (2, 4),
        (3, 10),
    ]
    assert values(job.untimely.read(), "transaction_id") == [8]


def test_late_debit_merges_two_episodes(inbox, home):
    def run_batch(*rows):
        inbox.deliver(*rows)
        job = cases.BurstEpisodes(inbox.stream, home)
        job.catch_up()
        return values(job.result(), "started_at", "ended_at", "debit_count")

    assert (
        run_batch(
            debit(1, "10:00"), debit(2, "10:30"), debit(8, "10:20", posted="2024-05-03")
        )
        == []
    )
    merged = [(parse_timestamp("10:00"), parse_timestamp("10:30"), 3)]
    assert (
        run_batch(debit(3, "10:15", posted="2024-05-02 10:00"), debit(2, "10:30"))
        == merged
    )
    assert run_batch(debit(4, "2024-07-01")) == merged
    warehouse = Warehouse(inbox.spark, home, "episode_reader").attach()
    assert values(warehouse.read("episodes"), "debit_count") == [3]
    assert values(warehouse.read("untimely"), "transaction_id") == [8]


def test_far_future_event_time_does_not_drop_episodes(inbox, home):
    job = cases.BurstEpisodes(inbox.stream, home)
    for rows in (
        [debit(9, "2031-01-01")],
        [debit(8, "2031-01-02")],
        [debit(n, f"10:0{n}") for n in range(3)],
    ):
        inbox.deliver(*rows)
        job.catch_up()
    assert values(job.result(), "debit_count", "total_spend") == [(3, "30.00")]


def test_review_arriving_before_its_transaction_is_joined(spark, inbox, home, tmp_path):
    reviews = Inbox(spark, tmp_path / "reviews", schemas.FRAUD_REVIEWS)
    reviews.deliver(
        (1, 7, "2024-05-08 10:00", True),
        (2, 7, "2024-05-08 10:00:01", True),
        (3, 9, "2025-01-01", True),
    )
    cases.ConfirmedFraud(inbox.stream, reviews.stream, home).catch_up()
    inbox.deliver(debit(7, "10:00"), debit(7, "10:00"))
    job = cases.ConfirmedFraud(inbox.stream, reviews.stream, home)
    job.catch_up()
    assert values(job.result(), "review_id", "hours_to_confirm") == [(1, 168)]


def test_confirmations_are_joined_exactly_once_with_out_of_order_streams(
    spark, medium_dir, home, tmp_path
):
    bank, streams = DataFolder(spark, medium_dir), []
    for name, df in {"feed": bank.feed, "reviews": bank.fraud_reviews}.items():
        df.repartition(3).write.parquet(str(tmp_path / name))
        streams.append(
            read_parquet_stream(spark, str(tmp_path / name), df.schema, max_files=1)
        )
    job = cases.ConfirmedFraud(*streams, home)
    job.catch_up()
    assert assert_matches_sql(job.result(), "stream_confirmed_fraud", medium_dir) > 0


def test_csv_files_are_ingested_incrementally_exactly_once(spark, home, tmp_path):
    # Synthetic CSV data with one deliberately malformed line.
    files = {
        "north/transactions.csv": "header\r\n1,1,,-2.5,,\r\n\r\n2,1,,oops,,\r\n",
        "north/loans.csv": "header\n1,,,,,,\n",
        "south/transactions.csv": "header\n1,1,,4,,",
    }
    for name, text in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(text.encode())
        job = CsvIngest(spark, str(tmp_path / "landing"), home)
        job.catch_up()
    assert values(job.staging.read(), "amount") == ["-2.50", "4.00"]
    quarantined = values(job.quarantine.read(), "file_name", "line_no", "column_name")
    assert quarantined == [("north/transactions.csv", 4, "amount")]
    assert values(job.result(), "file_name", "accepted_lines", "rejected_lines") == [
        ("north/transactions.csv", 1, 1),
        ("south/transactions.csv", 1, 0),
    ]
