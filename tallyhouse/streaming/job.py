"""Base classes for streaming jobs: query startup, checkpoint recovery and exactly-once transaction processing."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.changes import unseen
from tallyhouse.sources import filesystem
from tallyhouse.sources.bank import Warehouse
from tallyhouse.sources.keyed import KeyIndexedTable
from tallyhouse.sources.stored import StoredTable, empty_dataframe

JobStorage = str | Warehouse


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox`, reading at most `max_files` files per batch."""
    filesystem.make_folder(spark, inbox)
    options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return spark.readStream.schema(schema).options(**options).parquet(inbox)


class StreamJob(ABC):
    """A group of streaming queries whose checkpoints and tables are stored under `home`, on shared storage.

    `home` is either a warehouse or a directory, which is then given its own catalog namespace. A job recreated
    with the same `home` resumes where the previous run stopped.
    """

    # Compact a table once this many small per-batch appends have accumulated.
    compact_every = 50
    # A running job deletes its own superseded files after this many further writes to the same table.
    retained_writes = 500

    def __init__(self, spark: SparkSession, home: JobStorage):
        if not isinstance(home, Warehouse):
            home = Warehouse(
                spark, home, f"stream_{hashlib.sha256(home.encode()).hexdigest()[:12]}"
            )
        self.spark = spark
        self.warehouse = home
        self.home = home.location

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, ready to start, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all input processed so far."""

    def start(self, **trigger_options) -> list[StreamingQuery]:
        """Start all queries with the given `DataStreamWriter.trigger` options, such as `processingTime="1 minute"`."""
        return [
            writer.option("checkpointLocation", f"{self.home}/checkpoints/{name}")
            .trigger(**trigger_options)
            .start()
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def table(self, name: str, schema: StructType | None = None) -> StoredTable:
        table = StoredTable(self.spark, f"{self.home}/{name}", schema)
        table.retained_writes = self.retained_writes
        return table

    def keyed_table(
        self, name: str, key: str, schema: StructType | None = None
    ) -> KeyIndexedTable:
        return KeyIndexedTable.over(self.table(name, schema), key)

    def append(self, table: StoredTable, df: DataFrame, tag: str) -> DataFrame:
        """Idempotently append a batch to one of the job's tables and return the stored rows."""
        table.compact(self.compact_every)
        return table.append(df, tag)


class FeedJob(StreamJob):
    """Process each transaction of an at-least-once feed exactly once, however late it or its duplicates arrive.

    A watermark cannot guarantee this, and a state store would have to retain every ID indefinitely. Instead, the
    first occurrence of each transaction is written to a `journal` table, and each batch is deduplicated against
    only the journal files that could contain its rows. Every write is tagged with its batch ID, so a batch retried
    after a failure skips the writes it already completed.

    `ledger` is a snapshot of the ledger at the job's first start. Its IDs are persisted at that point and treated
    as already processed.
    """

    # Column used to prune journal files: any bigint column that is equal across duplicates of a transaction.
    journal_key = "transaction_id"

    def __init__(
        self, feed: DataFrame, home: JobStorage, ledger: DataFrame | None = None
    ):
        super().__init__(feed.sparkSession, home)
        self.feed = feed
        self.ledger = ledger
        self.booked = self.keyed_table(
            "ledger_ids", "transaction_id", feed.select("transaction_id").schema
        )
        if ledger is not None:
            self.booked.create_if_absent(
                lambda: self.booked.arranged(ledger.select("transaction_id"))
            )
        self.prepare()
        empty_journal_df = self.relevant(empty_dataframe(self.spark, feed.schema))
        self.journal = self.keyed_table(
            "journal", self.journal_key, empty_journal_df.schema
        )

    def prepare(self) -> None:
        """Open or create the job's other tables. Called on every startup."""

    def relevant(self, batch_df: DataFrame) -> DataFrame:
        """Select the rows and columns of a batch that the job needs in its journal."""
        return batch_df

    def apply(self, new_df: DataFrame, tag: str) -> None:
        """Update the job's other tables from the new journal rows, tagging each write with `tag`."""

    def journalled(self, batch_df: DataFrame, tag: str) -> DataFrame:
        """Deduplicate the batch, append its new transactions to the journal and return them."""
        journal_df, ledger_ids_df = (
            table.read_around(batch_df.selectExpr(table.key))
            for table in (self.journal, self.booked)
        )
        seen_ids_df = journal_df.select("transaction_id").union(ledger_ids_df)
        return self.append(
            self.journal, unseen(self.relevant(batch_df), seen_ids_df), tag
        )

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        self.apply(self.journalled(batch_df, tag), tag)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"feed": self.feed.writeStream.foreachBatch(self.process_batch)}

    def result(self) -> DataFrame:
        return self.journal.read()
