"""Streaming ingestion of the transaction CSV files that branches upload to a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import schemas
from tallyhouse.functions import money
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources import csv_files, filesystem
from tallyhouse.sources.csv_format import parse_lines, rejected_lines
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.stored import empty_dataframe
from tallyhouse.streaming.job import JobStorage, StreamJob


class CsvIngest(StreamJob):
    """Append valid lines to `staging` as typed rows, invalid lines to `quarantine`, and per-file stats to `file_log`.

    Each line is validated independently. Duplicate keys and unknown accounts are detected later, by the load step.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        home: JobStorage,
        max_files: int | None = None,
    ):
        super().__init__(spark, home)
        filesystem.make_folder(spark, landing)
        reader = (
            spark.readStream
            if max_files is None
            else spark.readStream.option("maxFilesPerTrigger", max_files)
        )
        self._landing = landing
        self._located = csv_files.read_landing_lines(reader, landing)
        empty_df = parse_lines(
            empty_dataframe(spark, schemas.LANDING_LINES), TRANSACTIONS
        )
        self.staging = self.table("staging", _select_accepted_rows(empty_df).schema)
        self.quarantine = self.table("quarantine", rejected_lines(empty_df).schema)
        self.file_log = self.table("file_log", _build_file_log(empty_df).schema)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        ordered_df = csv_files.with_read_order(batch_df)
        lines_df = csv_files.assign_line_numbers(
            ordered_df, csv_files.compute_block_offsets(ordered_df, self._landing)
        )
        with cached(parse_lines(lines_df, TRANSACTIONS)) as parsed_df:
            self.append(self.staging, _select_accepted_rows(parsed_df), tag)
            self.append(self.quarantine, rejected_lines(parsed_df), tag)
            self.append(self.file_log, _build_file_log(parsed_df), tag)

    def writers(self) -> dict[str, DataStreamWriter]:
        # This pre-filter only avoids reading other tables' files; each batch still filters on exact file names.
        path = F.col("path")
        candidates_df = self._located.filter(
            path.contains(TRANSACTIONS.name)
            | path.contains(csv_files.CHUNK_FOLDER_PREFIX)
        )
        return {"files": candidates_df.writeStream.foreachBatch(self.process_batch)}

    def result(self) -> DataFrame:
        """Return one row per file, even if its chunks arrived in different batches."""
        return _aggregate_by_file(self.file_log.read())


def _select_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("fault IS NULL").select(
        *TRANSACTIONS.columns, "file_name", "line_no"
    )


def _build_file_log(parsed_df: DataFrame) -> DataFrame:
    return _aggregate_by_file(
        parsed_df.selectExpr(
            "file_name",
            "int(fault IS NULL) AS accepted_lines",
            "int(fault IS NOT NULL) AS rejected_lines",
            "if(fault IS NULL, amount, NULL) AS net_amount",
            "if(fault IS NULL, transaction_date, NULL) AS latest_date",
        )
    )


def _aggregate_by_file(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy("file_name").agg(
        F.expr("sum(accepted_lines) AS accepted_lines"),
        F.expr("sum(rejected_lines) AS rejected_lines"),
        money.total("net_amount").alias("net_amount"),
        F.expr("max(latest_date) AS latest_date"),
    )
