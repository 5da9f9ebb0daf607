"""Export a table as a folder of CSV files that the loader can ingest directly."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import csv_format, filesystem

LINES_PER_FILE = 5_000_000
PART_FILE_PATTERN = r"part-\d+\.csv"
_STATUS_FILE = "_STATUS"
_REPLACING = b"replacing\n"
_COMPLETE = b"complete\n"


def write_csv(df: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Export `rows` as `part-00000.csv` and so on: UTF-8, with a header and CRLF line endings. Nothing is shuffled.

    The files are written aside and only then take the place of an earlier export's, name for name. No file is ever
    deleted: if the earlier export had more, those are left with just their header. Other files are not touched.
    """
    spark = df.sparkSession
    header = ",".join(df.columns) + csv_format.LINE_END
    # The low 33 bits of the ID are the row index within the task, which starts a new file every `lines_per_file` rows.
    is_first_in_file = F.monotonically_increasing_id() % 2**33 % lines_per_file == 0
    lines = df.select(
        F.concat(
            F.when(is_first_in_file, header).otherwise(""), csv_format.record(df.schema)
        )
    )
    staging_path = f"{folder}/_staging-{uuid.uuid4().hex}"
    try:
        lines.write.options(
            lineSep=csv_format.LINE_END, maxRecordsPerFile=lines_per_file
        ).text(staging_path)
        staged_files = [
            name
            for name, size in filesystem.child_sizes(spark, staging_path).items()
            if size and name[0] == "p"
        ]
        existing_files = [
            name
            for name in filesystem.child_sizes(spark, folder)
            if re.fullmatch(PART_FILE_PATTERN, name)
        ]
        target_files = [
            f"part-{index:05d}.csv" for index in range(max(len(staged_files), 1))
        ]

        filesystem.write_bytes(spark, f"{folder}/{_STATUS_FILE}", _REPLACING)
        for staged_name, name in zip(staged_files, target_files):
            filesystem.put_in_place(
                spark, f"{staging_path}/{staged_name}", f"{folder}/{name}"
            )
        for name in {*existing_files, *target_files}.difference(
            target_files[: len(staged_files)]
        ):
            filesystem.write_bytes(spark, f"{folder}/{name}", header.encode())
        filesystem.write_bytes(spark, f"{folder}/{_STATUS_FILE}", _COMPLETE)
    finally:
        filesystem.remove_temp_folder(spark, staging_path)


def is_partially_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether an export was interrupted mid-commit, which may leave a mix of old and new files."""
    status_path = f"{folder}/{_STATUS_FILE}"
    return (
        filesystem.exists(spark, status_path)
        and filesystem.read_bytes(spark, status_path) == _REPLACING
    )


def read_records(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read a `write_csv` export into a single `record` column, skipping header lines that match `columns`."""
    lines = spark.read.text(
        folder, lineSep=csv_format.LINE_END, pathGlobFilter="part-*.csv"
    )
    return lines.filter(F.col("value") != ",".join(columns)).toDF("record")
