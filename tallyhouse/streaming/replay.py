"""Replay archived tables through the streaming jobs, for backfills or testing.

A job stops after each delivery and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import clock
from tallyhouse.sources import csv_files
from tallyhouse.streaming.job import StreamJob, read_parquet_stream

NUM_DELIVERIES = 3
_MIN_CHUNK_LINES = 5_000


class TableReplay:
    """Replay an archived table as `stream` by writing it to `inbox` in time-ordered batches of roughly equal size."""

    def __init__(
        self,
        df: DataFrame,
        time_column: str,
        inbox: str,
        num_deliveries: int = NUM_DELIVERIES,
    ):
        self.deliveries = num_deliveries
        self.stream = read_parquet_stream(df.sparkSession, inbox, df.schema)
        self._inbox = inbox
        self._rows = df
        self._delivery_no = _quantile_bucket_sql(
            df, clock.micros.sql(time_column), num_deliveries
        )

    def deliver(self, delivery_no: int) -> None:
        self._rows.filter(f"{self._delivery_no} = {delivery_no}").write.mode(
            "append"
        ).parquet(self._inbox)


class LandingReplay:
    """Replay archived CSV lines by writing them to a landing directory as text, a subset of the files per delivery."""

    def __init__(
        self, lines: DataFrame, landing: str, num_deliveries: int = NUM_DELIVERIES
    ):
        self.deliveries = num_deliveries
        self._landing = landing
        self._lines = lines
        self._delivery_no = _quantile_bucket_sql(
            lines.select("file_name").distinct(), "hash(file_name)", num_deliveries
        )
        # Keep chunks small enough that even a single file is processed in parallel on all cores.
        num_chunks = num_deliveries * lines.sparkSession.sparkContext.defaultParallelism
        self._piece_lines = min(
            csv_files.LINES_PER_FILE, max(_MIN_CHUNK_LINES, lines.count() // num_chunks)
        )

    def deliver(self, delivery_no: int) -> None:
        delivery_df = self._lines.filter(f"{self._delivery_no} = {delivery_no}")
        csv_files.write_file_chunks(delivery_df, self._landing, self._piece_lines)


def replay(job: StreamJob, *sources: TableReplay | LandingReplay) -> DataFrame:
    """Write each delivery in turn, running the job after each one, and return the job's result."""
    for delivery_no in range(max(source.deliveries for source in sources)):
        for source in sources:
            source.deliver(delivery_no)
        job.catch_up()
    return job.result()


def _quantile_bucket_sql(df: DataFrame, value_sql: str, num_buckets: int) -> str:
    """Return SQL for a row's zero-based bucket index, splitting `df` at approximate quantiles of `value_sql`."""
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    boundaries = df.selectExpr(f"{value_sql} AS number").approxQuantile(
        "number", probabilities, 0.01
    )
    return " + ".join(
        ["0", *(f"int({value_sql} > {int(boundary)})" for boundary in boundaries)]
    )
