"""Turning chat logs into training text, with built-in functions only.

A service that logs the whole history with every request stores each conversation many times, each copy a prefix of
the next. Those snapshots are collapsed first. Every turn gets a rolling hash of all turns up to it, and a
conversation is kept only if its last hash is not found within another. Only the kept ones are rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.frames import XOR, with_running_totals
from tallyhouse.sources.scratch import materialize_lookup, materialize

# The order in which roles speak when their turns bear the same number. Other roles come first.
ROLES = ("system", "user", "assistant", "tool")
UNKNOWN_ROLE = "unknown"
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `opening`, its role, `after_role`, its text and `closing`. Turns of `trained_roles` carry loss."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def head(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.opening), self._defused(role), F.lit(self.after_role)
        )

    def body(self, text: Column) -> Column:
        return F.concat(self._defused(text), F.lit(self.closing))

    def _defused(self, text: Column) -> Column:
        """Break up the template's own markers with a space, so that no text can pose as another turn."""
        for marker in filter(None, (self.opening.strip(), self.closing.strip())):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """`conv_id` of each conversation that no longer one begins with, and the number of its equal `copies`.

    `conversations` has one row per turn: `conv_id`, `turn`, `role`, `text`. Only the order of the turn numbers
    matters. Null numbers come last, and ties go by role and then by a hash of the content. Of equal conversations
    the smallest id stays. Repeated rows count once, a null text is empty, a null role is "unknown", rows without a
    conversation are left out, and other columns are ignored. An empty table gives no rows.
    """
    return _drop_prefix_conversations(_with_turn_positions(_clean_turns(conversations)))


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 2000,
) -> DataFrame:
    """Render the `maximal_conversations`: `conv_id`, `part`, `n_turns`, `text` and `trained_spans`.

    The spans are `start` and exclusive `end` in code points, and include the closing marker. A conversation of more
    than `turns_per_part` goes on in further rows, numbered by `part` from 0; no turn or text is ever cut.
    """
    turns = _clean_turns(conversations)
    numbered = _with_turn_positions(turns)
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    later_parts = numbered.select("conv_id", "place", part).filter(F.col("part") > 0)
    kept = turns.join(
        materialize_lookup(
            _drop_prefix_conversations(numbered).select("conv_id"),
            "maximal-conversations",
        ),
        "conv_id",
        "left_semi",
    )
    kept = kept.join(
        materialize_lookup(later_parts, "later-parts"), ["conv_id", "place"], "left"
    ).fillna({"part": 0})

    turn = F.struct(
        "place",
        template.head(F.col("role")).alias("head"),
        template.body(F.col("text")).alias("body"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
    )
    parts = kept.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(turn)).alias("turns")
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.concat_ws(
            "", F.transform("turns", lambda one: F.concat(one["head"], one["body"]))
        ).alias("text"),
        _trained_spans(F.col("turns")).alias("trained_spans"),
    )


def _clean_turns(conversations: DataFrame) -> DataFrame:
    """Clean turns with their `place`, which orders them and holds a 128-bit hash of role and text."""
    role = F.coalesce(F.lower(F.trim("role")), F.lit(UNKNOWN_ROLE))
    text = text_or_empty()
    place = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.array_position(F.lit(list(ROLES)), role).alias("speaker"),
        *(F.xxhash64(F.lit(lane), role, text).alias(lane) for lane in _HASH_HALVES),
    )
    known = conversations.filter(F.col("conv_id").isNotNull())
    return known.select(
        "conv_id", place.alias("place"), role.alias("role"), text.alias("text")
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    places = turns.select("conv_id", "place").distinct()
    return materialize(
        with_running_totals(
            places, {"position": F.lit(1)}, order=["place"], by=["conv_id"]
        ),
        "turn-positions",
    )


def _drop_prefix_conversations(numbered: DataFrame) -> DataFrame:
    """The hash of a prefix is the exclusive or of its turns' hashes, each of which takes in the turn's position."""
    steps = numbered.select(
        "conv_id",
        "position",
        *(
            F.xxhash64("position", F.col("place")[lane]).alias(f"{lane}_step")
            for lane in _HASH_HALVES
        ),
    )
    step = {lane: F.col(f"{lane}_step") for lane in _HASH_HALVES}
    rolled = with_running_totals(
        steps, step, order=["position"], by=["conv_id"], how=XOR
    )
    # Taking a turn out again leaves the hash of what came before it.
    continued = rolled.select(
        *(F.col(lane).bitwiseXOR(step[lane]).alias(lane) for lane in _HASH_HALVES)
    ).distinct()
    wholes = steps.groupBy("conv_id").agg(
        *(F.bit_xor(step[lane]).alias(lane) for lane in _HASH_HALVES)
    )
    distinct = wholes.groupBy(*_HASH_HALVES).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    return distinct.join(continued, list(_HASH_HALVES), "left_anti").select(
        "conv_id", "copies"
    )


def _trained_spans(turns: Column) -> Column:
    def add(done: Column, turn: Column) -> Column:
        start = done["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        more = F.array_append(
            done["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("length"),
            F.when(turn["trained"], more).otherwise(done["spans"]).alias("spans"),
        )

    none = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("length"), none.alias("spans")), add
    )["spans"]
