"""Text column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace. A term is a run of Unicode letters, marks and digits.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def matches(text: Column, pattern: str | Column) -> Column:
    """Return all leftmost, non-overlapping matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: Column) -> Column:
    return matches(text, WORD_PATTERN)


def terms(text: Column) -> Column:
    return matches(text, f"{TERM_CHAR_PATTERN}+")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    The optimizer may otherwise inline a column's expression into a lambda that references it, where it would be
    re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def window_hashes(items: Column, width: int) -> Column:
    """Return a 64-bit hash for each sliding window of `width` items, in order."""

    def hash_windows(array: Column) -> Column:
        return F.transform(
            indices(F.size(array) - width + 1),
            lambda start: F.xxhash64(F.slice(array, start + 1, width)),
        )

    return bind_once(items, hash_windows)


def array_sum(numbers: Column, data_type: str = "long") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)
