"""SimHash fingerprints of word windows and multi-index Hamming search, using only built-in Spark functions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
MAX_WINDOW = 63
# A codegen method that reads many more array elements than this takes the JVM seconds and hundreds of MB to compile.
VOTES_PER_METHOD = 7


def with_fingerprints(windows: DataFrame, max_width: int) -> DataFrame:
    """Add the SimHash `fingerprint` of the `width` word `hashes` at `start`. Widths must be odd and at most `max_width`.

    Each fingerprint bit is the majority vote of that bit across the hashes. A tree of full adders counts the votes
    for all 64 bits in parallel. There are 2^n - 1 votes, so the most significant digit of the count is the majority.
    Shorter windows are padded with pairs of opposite votes, which cancel out.
    """
    df = windows
    aliases = (f"_bits{i}" for i in count())
    addends_by_digit: dict[int, list[str]] = {0: []}
    for positions in batched(range(2 ** max_width.bit_length() - 1), VOTES_PER_METHOD):
        if positions[0] < max_width:
            df = _split_codegen_method(df)
        votes = {
            next(aliases): _vote_sql(position, max_width) for position in positions
        }
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in votes.items()))
        addends_by_digit[0] += votes
        while any(len(addends) > 2 for addends in addends_by_digit.values()):
            exprs_by_digit = _full_adder_layer(addends_by_digit, aliases)
            columns = (
                f"{sql} AS {name}"
                for exprs in exprs_by_digit.values()
                for name, sql in exprs.items()
            )
            df = df.selectExpr(*windows.columns, *columns)
            addends_by_digit = {
                digit: list(exprs) for digit, exprs in exprs_by_digit.items()
            }
    return df.select(
        *windows.columns,
        F.col(addends_by_digit[max(addends_by_digit)][0]).alias("fingerprint"),
    )


def _full_adder_layer(
    addends_by_digit: dict[int, list[str]], aliases: Iterator[str]
) -> dict[int, dict[str, str]]:
    """Build one layer of full adders, reducing every three columns of a digit to a sum and a carry to the next."""
    exprs_by_digit = defaultdict(dict)
    for digit, addends in addends_by_digit.items():
        for group in batched(addends, 3):
            if len(group) == 3:
                a, b, c = group
                exprs_by_digit[digit][next(aliases)] = f"{a} ^ {b} ^ {c}"
                exprs_by_digit[digit + 1][
                    next(aliases)
                ] = f"({a} & {b}) | ({c} & ({a} | {b}))"
            else:
                exprs_by_digit[digit].update((name, name) for name in group)
    return exprs_by_digit


def _vote_sql(position: int, max_width: int) -> str:
    padding = f"{-(position % 2)}L"
    if position >= max_width:
        return padding
    return f"coalesce(get(hashes, if(width > {position}, start + {position}, -1)), {padding})"


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Add a no-op explode, since Spark starts a new codegen method at every generator. The rows are unchanged."""
    return df.select("*", F.explode(F.array(F.lit(0))).alias("_once")).drop("_once")


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012), expressed as equi-join keys.

    A fingerprint is split into `blocks`, and `radius` + 1 is divided among them as per-block thresholds. By the
    pigeonhole principle, two fingerprints within the radius differ by less than the threshold in at least one block.
    One side of the join enumerates all such variants of each block, so at least one of the other side's block values
    is guaranteed to match.
    """

    radius: int = 9
    blocks: int = 4

    def __post_init__(self) -> None:
        if self.radius < 0 or not 2 <= self.blocks <= FINGERPRINT_BITS:
            raise ValueError(
                "A Hamming index needs a radius of at least 0 and 2 to 64 blocks"
            )

    def probe_keys(self, fingerprint: Column) -> Column:
        """Return an array with one join key per block, packing the block's index and its bits."""
        block_indices = range(min(self.blocks, self.radius + 1))
        shift = FINGERPRINT_BITS // self.blocks + 1
        return F.array(
            *(
                self._value(fingerprint, block).bitwiseOR(block << shift)
                for block in block_indices
            )
        )

    def listed(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per join `key` under which its `fingerprint` is indexed."""
        blocks, masks = zip(*self._variations())
        exploded = df.select(
            "*",
            F.inline(
                F.arrays_zip(
                    _long_array(blocks).alias("block"), _long_array(masks).alias("mask")
                )
            ),
        )
        base_key = F.get(
            self.probe_keys(F.col("fingerprint")), F.col("block").cast("int")
        )
        return exploded.withColumn("key", base_key.bitwiseXOR(F.col("mask"))).drop(
            "block", "mask"
        )

    def is_first_meeting(self, block: Column, xor_bits: Column) -> Column:
        """Check that two fingerprints, given their XOR, are within the radius and match in no earlier block."""
        is_first_match = F.bit_count(xor_bits) <= self.radius
        for prior_block in range(self.blocks - 1):
            is_first_match &= (block <= prior_block) | (
                F.bit_count(self._value(xor_bits, prior_block))
                >= self._share(prior_block)
            )
        return is_first_match

    @property
    def keys_per_fingerprint(self) -> int:
        return len(self._variations())

    def _bits(self, block: int) -> range:
        return range(
            block * FINGERPRINT_BITS // self.blocks,
            (block + 1) * FINGERPRINT_BITS // self.blocks,
        )

    def _value(self, fingerprint: Column, block: int) -> Column:
        bits = self._bits(block)
        return F.shiftrightunsigned(fingerprint, bits.start).bitwiseAND(
            (1 << len(bits)) - 1
        )

    def _share(self, block: int) -> int:
        return (self.radius + self.blocks - block) // self.blocks

    def _variations(self) -> list[tuple[int, int]]:
        """Return every (block, mask) pair whose mask flips fewer bits than the block's threshold."""
        return [
            (block, sum(1 << bit for bit in flipped_bits))
            for block in range(self.blocks)
            for n_flips in range(self._share(block))
            for flipped_bits in combinations(range(len(self._bits(block))), n_flips)
        ]


def _long_array(values: tuple[int, ...]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
