"""Heuristic quality rules kept as a ledger of failure bits, with built-in functions only.

Texts are read once. The ledger holds each document's measurements and one bit per rule that it fails. A policy is a
mask over those bits, so trying another one, or asking what each rule costs, never touches the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    bind_once,
    text_or_empty,
    window_hashes,
    words,
)

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"


class Rule(NamedTuple):
    """A rule and the SQL condition on the measurements under which it fails. A bit is never given a new meaning."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 12 * n_words"),
    Rule(6, "few_letters", "100 * n_letters < 60 * word_chars"),
    Rule(7, "mostly_capitals", "100 * n_capitals > 50 * n_letters"),
    Rule(8, "bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
)
_RULE_BITMASKS = {rule.name: 1 << rule.bit for rule in RULES}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules. A document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules).difference(_RULE_BITMASKS):
            raise ValueError(f"Unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(_RULE_BITMASKS[name] for name in set(self.rules))

    def failures(self) -> Column:
        """The bits of a ledger row that count under this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_passages"))
PROSE_POLICY = Policy(
    "prose-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_letters",
        "mostly_capitals",
        "bullet_lines",
        "trailing_ellipses",
    ),
)


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """One row per row of `documents`: its `doc_id`, the measurements of its whole `text` and its `failure_bits`.

    Words are runs of anything but ASCII white space, and only lines with a word count. `n_dup_lines` are equal to an
    earlier line, and `n_repeat_words` lie in a window of eight words that occurs twice or more. A null text is an
    empty one: it measures 0 throughout and has too few words. Repeated rows and null ids are judged like any other,
    further columns are ignored, and an empty table gives an empty ledger.
    """
    text, lines = F.col("text"), F.col("lines")
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    split = texts.withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    word_chars = F.length(F.concat_ws("", "words"))
    measurements = {
        "n_words": F.size("words"),
        "word_chars": word_chars,
        "n_symbols": _count_characters(text, SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind_once(
            window_hashes(F.col("words"), REPEAT_WINDOW), _count_repeated_words
        ),
        "n_lines": F.size(lines),
        "n_letters": word_chars
        - _count_characters(text, r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.substring(F.ltrim(line), 1, 2).rlike("^[-*•‣◦] ")
            )
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    measured = split.select(
        "doc_id",
        *(value.cast("long").alias(name) for name, value in measurements.items()),
    )
    bits = sum(
        F.shiftleft(F.expr(rule.fails_when).cast("long"), rule.bit) for rule in RULES
    )
    return measured.withColumn("failure_bits", bits)


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """The ledger with the verdict `kept`, the names of the `failed_rules` that led to it, and the `policy` version."""
    names = (
        F.when(F.getbit(policy.failures(), F.lit(rule.bit)) == 1, rule.name)
        for rule in RULES
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "failed_rules": F.concat_ws(",", *names),
            "policy": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = PROSE_POLICY
) -> DataFrame:
    """What each rule does under a policy: one row per rule, or none for an empty ledger.

    `failing` documents fail the rule. For `decisive` ones, with `decisive_words`, it is the only reason: they would
    come back if the policy dropped the rule, or go if the policy took it up. `fails_with` has the bits of all rules
    that ever fail together with it, and `implies` those that always do.
    """
    patterns = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit"))
            for name, bit in _RULE_BITMASKS.items()
        )
    )
    bits = F.col("failure_bits")
    other_rules = F.bitwise_not("bit")
    fails = bits.bitwiseAND(F.col("bit")) != 0
    decides = fails & (policy.failures().bitwiseAND(other_rules) == 0)
    in_policy = (F.col("bit").bitwiseAND(policy.mask) != 0).alias("in_policy")
    return (
        patterns.select("*", F.inline(rules))
        .groupBy("rule", in_policy)
        .agg(
            F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("failing"),
            F.sum(F.when(decides, F.col("documents")).otherwise(0)).alias("decisive"),
            F.sum(F.when(decides, F.col("words")).otherwise(0)).alias("decisive_words"),
            F.bit_or(F.when(fails, bits.bitwiseAND(other_rules))).alias("fails_with"),
            F.bit_and(F.when(fails, bits.bitwiseAND(other_rules))).alias("implies"),
        )
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(
        F.concat_ws("", F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0))
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(windows: Column) -> Column:
    """How many words the repeated windows cover. Most texts have none, and are spared the sorting."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                F.get(ordered, at - 1)["hash"], F.get(ordered, at + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        to_next = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return array_sum(to_next)

    placed = F.transform(
        windows, lambda window, at: F.struct(window.alias("hash"), at.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        bind_once(bind_once(F.sort_array(placed), repeated_starts), covered),
    ).otherwise(0)
