"""Streaming jobs that maintain the ledger and the balances and aggregates derived from it."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import bands, clock, money
from tallyhouse.operators import cash_flow, credit
from tallyhouse.operators.activity import get_account_owners, join_account_lookup
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import empty_dataframe
from tallyhouse.streaming.job import FeedJob, JobStorage


class LedgerAppend(FeedJob):
    """Append each new feed transaction exactly once to a table that extends the initial ledger."""

    def __init__(self, feed: DataFrame, home: JobStorage, ledger: DataFrame):
        super().__init__(feed, home, ledger)

    def whole_ledger(self) -> DataFrame:
        """Return the union of the initial ledger and all transactions appended since."""
        return self.ledger.unionByName(self.result().select(*TRANSACTIONS.columns))


class IncrementalTotalsJob(FeedJob):
    """Incrementally maintain the warehouse view `name`, with one row per key, initialized from the ledger if given.

    Each batch only appends its partial aggregates to the table `NAME_parts`, so its cost does not depend on the
    total number of keys. The persistent view merges the partial aggregates on read, and they are compacted every
    `compact_every` batches. Any session can read the view through `Warehouse(spark, home).attach()`.
    """

    name: str
    keys: tuple[str, ...]
    # Maps each non-key column to the SQL expression that merges its partial aggregates.
    sums: dict[str, str]
    # The view definition, as a SQL query over the `totals` CTE.
    report: str

    @abstractmethod
    def summarise(self, transactions_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for the given transactions."""

    def opening_totals(self, ledger: DataFrame) -> DataFrame:
        return self.summarise(ledger)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key, keeping the same columns."""
        return partials_df.groupBy(*self.keys).agg(
            *(F.expr(agg_sql).alias(name) for name, agg_sql in self.sums.items())
        )

    def prepare(self) -> None:
        initial_df = (
            empty_dataframe(self.spark, self.feed.schema)
            if self.ledger is None
            else self.ledger
        )
        self.parts = self.table(f"{self.name}_parts")
        self.parts.create_if_absent(lambda: self.opening_totals(initial_df))
        self.warehouse.publish(self.parts)
        keys_sql = ", ".join(self.keys)
        aggs_sql = ", ".join(
            f"{agg_sql} AS {name}" for name, agg_sql in self.sums.items()
        )
        totals_sql = f"SELECT {keys_sql}, {aggs_sql} FROM {{{self.parts.name}}} GROUP BY {keys_sql}"
        self.warehouse.define_view(
            self.name, f"WITH totals AS ({totals_sql}) {self.report}"
        )

    def apply(self, new_df: DataFrame, tag: str) -> None:
        if len(self.parts.current_paths()) < self.compact_every:
            self.parts.append(self.summarise(new_df), tag)
        else:
            self.parts.replace(
                self.combine(self.parts.read().unionByName(self.summarise(new_df))), tag
            )
        self.warehouse.publish(self.parts)

    def result(self) -> DataFrame:
        return self.warehouse.read(self.name)


class CreditUtilization(IncrementalTotalsJob):
    """Maintain the balance, utilization and risk tier of each credit account."""

    name = "account_balances"
    keys = ("account_id",)
    sums = {
        "opening_balance": money.total.sql("opening_balance"),
        "new_txn_count": "sum(new_txn_count)",
        "balance": money.total.sql("balance"),
    }
    report = f"""
        SELECT account_id,
            {money.or_zero.sql("opening_balance")} AS opening_balance,
            coalesce(new_txn_count, 0) AS new_txn_count,
            {money.or_zero.sql("balance")} AS balance,
            {money.percentage.sql("greatest(-balance, 0)", "credit_limit", precision=26)} AS utilization_pct,
            {bands.risk_tier.sql("greatest(-balance, 0)")} AS risk_tier
        FROM {{credit_accounts}} LEFT JOIN totals USING (account_id)
    """

    def __init__(
        self, feed: DataFrame, home: JobStorage, ledger: DataFrame, accounts: DataFrame
    ):
        self.accounts = credit.credit_accounts(accounts)
        super().__init__(feed, home, ledger)

    def prepare(self) -> None:
        self.accounts = self.warehouse.write("credit_accounts", self.accounts)
        super().prepare()

    def opening_totals(self, ledger: DataFrame) -> DataFrame:
        return self.summarise(ledger).withColumns(
            {"opening_balance": F.col("balance"), "new_txn_count": F.expr("0L")}
        )

    def summarise(self, transactions_df: DataFrame) -> DataFrame:
        deltas_df = transactions_df.selectExpr(
            "account_id",
            "0 AS opening_balance",
            "1 AS new_txn_count",
            "amount AS balance",
        )
        return self.combine(deltas_df).join(
            self.accounts.select("account_id"), "account_id"
        )


class RegionalCashFlow(IncrementalTotalsJob):
    """Aggregate the feed's cash flow by account owner's region and day.

    A late-arriving transaction updates the totals for its transaction date. Accounts and customers are joined once
    at startup rather than in every batch.
    """

    name = "daily_cash_flow"
    keys = ("region", "flow_date")
    sums = {"txn_count": "sum(txn_count)"} | {
        column: money.total.sql(column) for column in ("total_inflow", "total_outflow")
    }
    report = f"SELECT *, {money.or_zero.sql('total_inflow - total_outflow')} AS net_cash_flow FROM totals"

    def __init__(
        self,
        feed: DataFrame,
        home: JobStorage,
        accounts: DataFrame,
        customers: DataFrame,
    ):
        self.regions = materialize(
            get_account_owners(accounts, customers, "region"), "account_regions"
        )
        super().__init__(feed, home)

    def relevant(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("transaction_date IS NOT NULL")

    def summarise(self, transactions_df: DataFrame) -> DataFrame:
        return (
            join_account_lookup(transactions_df, self.regions)
            .groupBy("region", clock.day_of().alias("flow_date"))
            .agg(*cash_flow.cash_flow_aggregates())
        )


class FrequencyRecency(IncrementalTotalsJob):
    """Maintain the frequency and recency segments of each customer.

    The partial aggregates store the last transaction timestamp and the view computes the days elapsed, so recency
    stays current without rewriting customer rows. They also store the overall latest timestamp, because
    transactions on unknown accounts advance the reference date too.
    """

    name = "customer_activity"
    keys = ("has_account", "customer_id")
    sums = {"txn_count": "sum(txn_count)", "last_txn_at": "max(last_txn_at)"}
    report = f"""
        SELECT *, {bands.frequency_segment.sql()} AS frequency_segment, {bands.recency_segment.sql()} AS recency_segment
        FROM (
            SELECT customer_id, txn_count,
                datediff((SELECT max(last_txn_at) FROM {{customer_activity_parts}}), last_txn_at) AS days_since_last_txn
            FROM totals
            WHERE has_account
        )
    """

    def __init__(
        self, feed: DataFrame, home: JobStorage, ledger: DataFrame, accounts: DataFrame
    ):
        self.accounts = accounts.selectExpr(
            "account_id", "customer_id", "true AS has_account"
        )
        super().__init__(feed, home, ledger)

    def summarise(self, transactions_df: DataFrame) -> DataFrame:
        per_account_df = transactions_df.groupBy("account_id").agg(
            F.expr("count(*) AS txn_count"),
            F.expr("max(transaction_date) AS last_txn_at"),
        )
        latest_df = transactions_df.selectExpr("max(transaction_date) AS last_txn_at")
        return self.combine(
            per_account_df.join(self.accounts, "account_id").unionByName(
                latest_df, allowMissingColumns=True
            )
        )
