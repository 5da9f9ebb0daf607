"""Read a landing folder of CSV files as numbered lines, and restore archived lines to a landing folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.schemas import BANK_TABLES
from tallyhouse.sources import csv_export, filesystem
from tallyhouse.sources.scratch import materialize_lookup, materialize

LINES_PER_FILE = 250_000

_TABLE_NAME_PATTERN = "|".join(table.name for table in BANK_TABLES)
# A landing folder may contain whole files (`FOLDER/TABLE.csv`), exports (`TABLE/part-N.csv`, read as
# `part-N/TABLE.csv`) and files split into chunks that were written in parallel. A chunk's path contains a hash of the
# original file name and the chunk's starting line number. Its first line is a label: the hash and the URL-encoded name.
_EXPORT_PATH_PATTERN = rf"r'(^|/)({_TABLE_NAME_PATTERN})/(part-\d+)\.csv$'"
CHUNK_FOLDER_PREFIX = "/piece_of="
_CHUNK_START_PATTERN = rf"r'{CHUNK_FOLDER_PREFIX}\w+/line=(-?\d+)/[^/]+$'"
_IS_LABEL = f"contains(path, '{CHUNK_FOLDER_PREFIX}') AND contains(path, '{CHUNK_FOLDER_PREFIX}' || left(raw_line, 64) || '/')"
_SCHEME_AND_HOST_PATTERN = "^[^:]+:(//[^/]*)?"


def read_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Return `file_name`, `line_no` and `raw_line` for every file under a landing folder, which may be an export.

    The text is materialized once to a scratch table, so downstream validation and loads all see the same snapshot
    and can each skip other tables' files. Raises `FileNotFoundError` if no file belongs to a known table.
    """
    if any(
        csv_export.is_partially_committed(spark, f"{landing}/{table.name}")
        for table in BANK_TABLES
    ):
        raise RuntimeError(
            f"The export in {landing} was stopped midway. Run it again before loading it."
        )
    ordered_lines = materialize(
        with_read_order(read_landing_lines(spark.read, landing)),
        "landing",
        compression="zstd",
    )
    blocks = materialize_lookup(
        compute_block_offsets(ordered_lines, landing), "landing_blocks"
    )
    if blocks.filter(
        F.col("file_name").rlike(rf"/({_TABLE_NAME_PATTERN})\.csv\z")
    ).isEmpty():
        raise FileNotFoundError(
            f"{landing} holds no FOLDER/TABLE.csv and no TABLE/part-N.csv"
        )
    return assign_line_numbers(ordered_lines, blocks)


def read_landing_lines(
    reader: DataFrameReader | DataStreamReader, landing: str
) -> DataFrame:
    """Read the lines under a landing folder, as a batch or a stream, with each line's source `path` and `block`."""
    # Split on line feeds only, so that validation can still detect stray carriage returns.
    text_df = reader.options(lineSep="\n", recursiveFileLookup=True).text(landing)
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS raw_line",
    )


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add a `read_order` column, consecutive within each block, to the output of `read_landing_lines`."""
    return lines.withColumn("read_order", F.monotonically_increasing_id())


def compute_block_offsets(ordered_lines: DataFrame, landing: str) -> DataFrame:
    """Return each block's `file_name` and the offset that converts its read order to line numbers."""
    root = re.sub(
        _SCHEME_AND_HOST_PATTERN,
        "",
        filesystem.qualify_path(ordered_lines.sparkSession, landing),
    ).rstrip("/")
    relative_path = f"regexp_replace(path, '{_SCHEME_AND_HOST_PATTERN}(/[^/]+){{{root.count('/')}}}/', '')"
    first_line_no = (
        f"coalesce(bigint(nullif(regexp_extract(path, {_CHUNK_START_PATTERN}), '')), 1)"
    )
    preceding_line_count = "sum(lines) OVER (PARTITION BY path ORDER BY block) - lines"
    return (
        ordered_lines.groupBy("path", "block")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("min(read_order) AS first_read"),
            F.expr(
                f"get(collect_set(substr(raw_line, 65)) FILTER (WHERE {_IS_LABEL}), 0) AS label"
            ),
        )
        .selectExpr("*", f"url_decode(replace({relative_path}, '+', '%2B')) AS name")
        .selectExpr(
            "path",
            "block",
            f"coalesce(url_decode(label), regexp_replace(name, {_EXPORT_PATH_PATTERN}, '$1$3/$2.csv')) AS file_name",
            f"{first_line_no} + {preceding_line_count} - first_read AS line_offset",
        )
    )


def assign_line_numbers(ordered_lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Number lines from 1 within each file, even when a large file is read as many blocks in parallel."""
    lines_with_offsets = ordered_lines.filter(f"NOT ({_IS_LABEL})").join(
        blocks, ["path", "block"]
    )
    return lines_with_offsets.selectExpr(
        "file_name", "read_order + line_offset AS line_no", "raw_line"
    )


def write_file_chunks(
    lines: DataFrame, landing: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Restore archived lines to a landing folder as text, splitting each file into chunks of bounded size.

    Gaps in the line numbers are padded with empty lines. File names may have any length and any Unicode characters.
    """
    chunk_window = "OVER (PARTITION BY file_name, piece ORDER BY line_no)"
    label = r"sha2(file_name, 256) || url_encode(file_name) || '\n'"
    padding = rf"repeat('\n', int(line_no - lag(line_no) {chunk_window} - 1))"
    chunks = lines.selectExpr("*", f"line_no div {lines_per_file} AS piece").selectExpr(
        "sha2(file_name, 256) AS piece_of",
        f"first(line_no) {chunk_window} - 1 AS line",
        "line_no",
        f"concat(coalesce({padding}, {label}), raw_line) AS value",
    )
    sorted_chunks = chunks.sortWithinPartitions("piece_of", "line", "line_no").drop(
        "line_no"
    )
    sorted_chunks.write.mode("append").partitionBy("piece_of", "line").text(landing)
