"""Streaming jobs that build fraud cases from journals, so late or out-of-order rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions import clock
from tallyhouse.operators.bursts import (
    MIN_BURST_DEBITS,
    merge_adjacent_runs,
    aggregate_runs_by_slot,
)
from tallyhouse.operators.changes import unseen
from tallyhouse.operators.hot_keys import skew_join
from tallyhouse.sources.stored import empty_dataframe
from tallyhouse.streaming.alerts import SLOT_DURATION, DebitVelocityJob
from tallyhouse.streaming.job import FeedJob, JobStorage

# Each time a run grows, a new version is appended. The versions are nested intervals, and the widest is current.
_IS_OUTDATED = """coalesce(started_at <= max(ended_at) OVER (
    PARTITION BY account_id ORDER BY started_at, debit_count DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), false)"""


class BurstEpisodes(DebitVelocityJob):
    """Maintains the `episodes` view: one case per run (session) of rapid-fire debits, including open runs.

    Every run is stored in `runs`, regardless of length. Each batch merges its debits with the same accounts' runs in
    that time range and appends the new or extended runs. A late-arriving debit can therefore merge two runs into one.
    """

    def prepare(self) -> None:
        super().prepare()
        self.runs = self.keyed_table("runs", clock.micros.sql("ended_at"))
        self.runs.create_if_absent(
            lambda: merge_adjacent_runs(
                aggregate_runs_by_slot(empty_dataframe(self.spark, self.feed.schema))
            )
        )
        self.warehouse.publish(self.runs)
        bursts_sql = f"SELECT *, {_IS_OUTDATED} AS is_outdated FROM {{runs}} WHERE debit_count >= {MIN_BURST_DEBITS}"
        current_bursts_sql = (
            f"SELECT * EXCEPT (is_outdated) FROM ({bursts_sql}) WHERE NOT is_outdated"
        )
        self.warehouse.define_view("episodes", current_bursts_sql)

    def apply_timely(self, debits: DataFrame, tag: str) -> None:
        min_micros, max_micros = debits.agg(
            F.min(clock.micros()), F.max(clock.micros())
        ).first()
        if min_micros is None:
            return
        overlaps_batch = (clock.micros("ended_at") >= min_micros - SLOT_DURATION) & (
            clock.micros("started_at") <= max_micros + SLOT_DURATION
        )
        current_runs = (
            self.runs.read_from(min_micros - SLOT_DURATION)
            .filter(overlaps_batch)
            .join(debits.select("account_id").distinct(), "account_id", "left_semi")
            .withColumn("is_outdated", F.expr(_IS_OUTDATED))
            .filter("NOT is_outdated")
            .drop("is_outdated")
        )
        partial_runs = (
            aggregate_runs_by_slot(debits)
            .withColumn("is_new", F.lit(True))
            .unionByName(current_runs, allowMissingColumns=True)
        )
        updated_runs = (
            merge_adjacent_runs(partial_runs, has_grown=F.bool_or("is_new"))
            .filter("has_grown")
            .drop("has_grown")
        )
        self.append(self.runs, updated_runs, tag)
        self.warehouse.publish(self.runs)

    def result(self) -> DataFrame:
        return self.warehouse.read("episodes")


class ConfirmedFraud(FeedJob):
    """Joins the transaction feed with the review stream to report fraud confirmed within `days` of posting.

    Both sides are journalled, and each batch is joined with the other side's journal. Either side can therefore arrive
    first, with any delay, and each match is appended to `matches` exactly once.
    """

    def __init__(
        self, feed: DataFrame, reviews: DataFrame, storage: JobStorage, days: int = 7
    ):
        super().__init__(feed, storage)
        self.days = days
        self.reviews = reviews.filter("is_fraud").select(
            "review_id", "transaction_id", "reviewed_at"
        )
        self.confirmations = self.keyed_table(
            "confirmations", "transaction_id", self.reviews.schema
        )
        empty_matches = self._matched(
            empty_dataframe(self.spark, self.reviews.schema),
            empty_dataframe(self.spark, feed.schema),
        )
        self.matches = self.table("matches", empty_matches.schema)

    def relevant(self, batch: DataFrame) -> DataFrame:
        return batch.select("transaction_id", "account_id", "amount", "posted_at")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        postings = self.journalled(batch.filter("review_id IS NULL"), tag)
        reviews = batch.filter("review_id IS NOT NULL").select(*self.reviews.columns)
        existing_reviews = self.confirmations.read_around(
            reviews.select("transaction_id")
        )
        reviews = self.append(
            self.confirmations, unseen(reviews, existing_reviews, "review_id"), tag
        )

        candidate_reviews = self.confirmations.read_around(
            postings.select("transaction_id")
        )
        candidate_postings = self.journal.read_around(reviews.select("transaction_id"))
        new_matches = self._matched(reviews, candidate_postings).unionByName(
            self._matched(candidate_reviews, postings)
        )
        self.append(self.matches, new_matches.distinct(), tag)

    def writers(self) -> dict[str, DataStreamWriter]:
        combined_stream = self.feed.unionByName(self.reviews, allowMissingColumns=True)
        return {
            "feed_and_reviews": combined_stream.writeStream.foreachBatch(
                self.process_batch
            )
        }

    def result(self) -> DataFrame:
        return self.matches.read()

    def _matched(self, reviews: DataFrame, postings: DataFrame) -> DataFrame:
        elapsed = "(reviewed_at - posted_at)"
        return (
            skew_join(reviews, postings, ["transaction_id"], "review_id")
            .filter(f"{elapsed} BETWEEN INTERVAL 0 DAYS AND INTERVAL {self.days} DAYS")
            .withColumn(
                "hours_to_confirm", F.expr(f"int({elapsed} div INTERVAL 1 HOUR)")
            )
            .select(
                "review_id",
                "transaction_id",
                "account_id",
                "amount",
                "hours_to_confirm",
            )
        )
