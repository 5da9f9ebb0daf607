"""Helpers for processing Arrow batches of text in Python workers: memory limits and word tokenization."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 7 << 20
SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size in bytes, unless the session already sets it.

    By default a batch is 10,000 documents, which both the executor and its Python worker hold in memory.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `transform` with `mapInArrow`, after making this library available to the Python workers."""
    prepare_python_tasks(df.sparkSession)
    return df.mapInArrow(transform, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches on row boundaries into slices with at most `max_bytes` of `column`, not counting the first row."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
        for start, stop in pairwise([0, *split_points.tolist(), batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)
                pa.default_memory_pool().release_unused()
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. The allocators would otherwise retain it in workers reused across tasks."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts. Text `i` has the words `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize on ASCII whitespace. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        n_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            offsets - n_empty_before,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]
