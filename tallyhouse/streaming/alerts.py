"""Streaming jobs for the three fraud rules. Each alerts in the micro-batch in which the transaction arrives."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame

from tallyhouse.functions import clock, fraud_rules, sigma
from tallyhouse.operators import fraud
from tallyhouse.operators.activity import join_account_lookup
from tallyhouse.operators.bursts import filter_valid_debits
from tallyhouse.operators.hot_keys import skew_join
from tallyhouse.sources.stored import empty_dataframe
from tallyhouse.streaming.job import FeedJob, JobStorage

# A debit posted further than this from its event time is too stale or unreliable for the velocity rules.
MAX_POSTING_HOURS = 24
IS_TIMELY = f"abs(posted_at - transaction_date) <= INTERVAL {MAX_POSTING_HOURS} HOURS"
# Debits within the session gap of each other fall in the same or adjacent time slots of this length.
SLOT_DURATION = fraud_rules.SESSION_GAP_MINUTES * clock.MINUTE


class OddHourAlerts(FeedJob):
    """Emits an alert for each night-time purchase, enriched with the account's owner if there is one."""

    def __init__(self, feed: DataFrame, storage: JobStorage, accounts: DataFrame):
        self.owners = accounts.select("account_id", "customer_id")
        super().__init__(feed, storage)

    def relevant(self, batch: DataFrame) -> DataFrame:
        purchases = fraud.odd_hour_purchases(batch).distinct()
        # Spark cannot broadcast an outer join's preserved side, so pre-filter to avoid shuffling all accounts per batch.
        batch_owners = self.owners.join(
            purchases.select("account_id").distinct(), "account_id", "left_semi"
        )
        return join_account_lookup(purchases, batch_owners, "left").select(
            *fraud.FINDING_COLUMNS, "customer_id", "txn_hour", "fraud_flag"
        )


class AmountOutlierAlerts(FeedJob):
    """Emits an alert for each debit that is an outlier relative to the account's debits in the ledger.

    The baselines are stored when the job first starts and are never updated from the feed.
    """

    def __init__(self, feed: DataFrame, storage: JobStorage, ledger: DataFrame):
        super().__init__(feed, storage, ledger)

    def prepare(self) -> None:
        baselines_table = self.table("baselines")
        baselines_table.create_if_absent(
            lambda: fraud.compute_account_baselines(self.ledger)
        )
        self.baselines = baselines_table.read()

    def relevant(self, batch: DataFrame) -> DataFrame:
        debits = batch.filter("amount < 0").select(*fraud.FINDING_COLUMNS).distinct()
        return (
            join_account_lookup(debits, self.baselines)
            .filter(fraud_rules.is_outlying_debit())
            .select(
                *fraud.FINDING_COLUMNS,
                sigma.mean().alias("avg_amount"),
                sigma.deviation().alias("stddev_amount"),
                fraud_rules.finding(fraud_rules.OUTLIER).alias("fraud_flag"),
            )
        )


class DebitVelocityJob(FeedJob):
    """Base class for per-account debit velocity checks. Debits that fail `IS_TIMELY` go to the `untimely` table."""

    journal_key = clock.slot_of.sql(SLOT_DURATION)

    @abstractmethod
    def apply_timely(self, debits: DataFrame, tag: str) -> None:
        """Like `apply`, but receives only the newly journalled debits that satisfy `IS_TIMELY`."""

    def prepare(self) -> None:
        self.untimely = self.table("untimely", self.feed.schema)

    def relevant(self, batch: DataFrame) -> DataFrame:
        return filter_valid_debits(batch)

    def apply(self, new_rows: DataFrame, tag: str) -> None:
        self.append(self.untimely, new_rows.filter(f"NOT ({IS_TIMELY})"), tag)
        self.apply_timely(new_rows.filter(IS_TIMELY), tag)


class RapidFireAlerts(DebitVelocityJob):
    """Maintains the `alerts` view: one row per debit that closely follows another, regardless of arrival order.

    A late-arriving debit can only shorten the gap to the next debit, so alerts are never retracted and need not wait
    for a watermark. Each batch evaluates its debits together with the journalled debits in the same and adjacent time
    slots, and appends new and shortened gaps to `alert_revisions`. The view returns the minimum gap for each debit.
    """

    def prepare(self) -> None:
        super().prepare()
        self.revisions = self.keyed_table("alert_revisions", self.journal_key)
        self.revisions.create_if_absent(
            lambda: fraud.rapid_fire_debits(
                empty_dataframe(self.spark, self.feed.schema)
            )
        )
        self.warehouse.publish(self.revisions)
        columns = f"{', '.join(fraud.FINDING_COLUMNS)}, min(minutes_since_last) AS minutes_since_last, fraud_flag"
        self.warehouse.define_view(
            "alerts", f"SELECT {columns} FROM {{alert_revisions}} GROUP BY ALL"
        )

    def apply_timely(self, debits: DataFrame, tag: str) -> None:
        slot = self.journal_key
        affected_slots = debits.selectExpr(
            "account_id",
            f"explode(array({slot} - {SLOT_DURATION}, {slot}, {slot} + {SLOT_DURATION})) AS slot",
        )
        journal_debits = (
            self.journal.read_around(affected_slots.select("slot"))
            .filter(IS_TIMELY)
            .selectExpr("*", f"{slot} AS slot")
        )
        candidate_debits = skew_join(
            journal_debits,
            affected_slots.distinct(),
            ["account_id", "slot"],
            "transaction_id",
            "left_semi",
        )
        alerts = fraud.rapid_fire_debits(candidate_debits)
        existing_revisions = self.revisions.read_around(affected_slots.select("slot"))
        new_revisions = alerts.join(
            existing_revisions, ["transaction_id", "minutes_since_last"], "left_anti"
        )
        self.append(self.revisions, new_revisions.select(*alerts.columns), tag)
        self.warehouse.publish(self.revisions)

    def result(self) -> DataFrame:
        return self.warehouse.read("alerts")
