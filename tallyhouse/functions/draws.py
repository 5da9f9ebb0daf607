"""Deterministic random draws based on a hash of the row key, stable across retries and repartitioning."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RandomDraws:
    """Builds SQL expressions for per-row random values. `key` lists the columns that identify a row.

    Draws with different seeds or salts are independent.
    """

    seed: int
    key: str

    def bits(self, salt: str) -> str:
        """Return SQL for a uniformly distributed 64-bit integer."""
        return f"xxhash64({self.seed}L, '{salt}', {self.key})"

    def chance(self, salt: str, probability: float) -> str:
        """Return SQL for a boolean that is true with the given probability."""
        return f"(shiftrightunsigned({self.bits(salt)}, 11) < {round(probability * 2**53)})"

    def between(self, salt: str, low: int | str, high: int | str) -> str:
        """Return SQL for a uniformly distributed integer from `low` to `high`, inclusive."""
        return f"({low} + pmod({self.bits(salt)}, {high} - {low} + 1))"
