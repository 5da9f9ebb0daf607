"""Patterns for personal identifiers, and the positions of their matches, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import array_sum, matches

# Possessive repeats and look-behinds change no match. They keep a very long run from overflowing the stack of
# Java's matcher, or from being tried again from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
# No text without one of these characters holds an identifier.
PREFILTER_PATTERN = "[0-9@]"


def is_valid(kind: Column, match: Column) -> Column:
    """Whether a match is more than a look-alike: an address's parts are bytes, and numbers have the right digits."""
    digits = _extract_digits(match)
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255),
        )
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def normalize_identifier(kind: Column, match: Column) -> Column:
    """One spelling for each identifier, whatever its case and separators."""
    return F.when(kind.isin("card", "phone"), _extract_digits(match)).otherwise(
        F.lower(match)
    )


def find_occurrences(rows: DataFrame, *kept: str) -> DataFrame:
    """One row per match of each row's `pattern` in its `text`, with the text `before` it.

    That reaches back to the previous match. `number` counts a row's matches, and `advance` is the number of
    code points from the end of the previous one to the end of this.
    """
    split = rows.select(
        *kept,
        matches(F.col("text"), F.col("pattern")).alias("match"),
        F.split("text", F.col("pattern")).alias("gaps"),
    )
    before = F.slice("gaps", 1, F.size("match"))
    pieces = F.posexplode(F.arrays_zip("match", before.alias("before")))
    found = split.select(*kept, pieces.alias("number", "piece")).select(
        *kept, "number", "piece.*"
    )
    return found.withColumns(
        {"length": F.length("match"), "advance": F.length("before") + F.length("match")}
    )


def with_positions(found: DataFrame, *row_key: str) -> DataFrame:
    """Add `start` and `end` in code points, the end exclusive, to all `occurrences` of each row."""
    so_far = (
        Window.partitionBy(*row_key)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return found.withColumn("end", F.sum("advance").over(so_far)).withColumn(
        "start", F.col("end") - F.col("length")
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, at: Column) -> Column:
        value = digit.cast("int") * (at % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return array_sum(F.transform(matches(F.reverse(digits), "[0-9]"), worth)) % 10 == 0
