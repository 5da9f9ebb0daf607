"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "count",
    "score",
    "copies",
    "spans",
    "hashes",
    "words",
    "col",
    "payload",
    "a.b",
)


def frame(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.create_map(F.lit("own"), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate `count` words: about a third are stop words and the rest are built from random syllables."""
    stop_words = ("the", "of", "and", "to", "in", "a")
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.choice((0, 1, 1))] = generate_words(
            rng, rng.choice((0, 1, 1))
        )
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    """Collect the rows into a dict keyed by `id_column`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
