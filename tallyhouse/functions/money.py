"""Exact money arithmetic. Debits and credits are identified by the amount's sign, not the transaction type."""

from __future__ import annotations

from tallyhouse.functions.rule import SqlRule

TOTAL_TYPE = "decimal(22,2)"


@SqlRule
def total(amount: str) -> str:
    """Aggregate function: sum the amounts as `TOTAL_TYPE`, returning 0 if there are no non-null values."""
    return or_zero.sql(f"sum({amount})")


@SqlRule
def or_zero(amount: str) -> str:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return f"cast(coalesce({amount}, 0) AS {TOTAL_TYPE})"


@SqlRule
def inflow(amount: str = "amount") -> str:
    """Aggregate function: sum the credits."""
    return total.sql(f"greatest({amount}, 0)")


@SqlRule
def outflow(amount: str = "amount") -> str:
    """Aggregate function: sum the debits as a positive number."""
    return total.sql(f"greatest(-{amount}, 0)")


@SqlRule
def cents(amount: str) -> str:
    """Convert a decimal amount to integer cents."""
    return f"cast({amount} * 100 AS bigint)"


@SqlRule
def from_cents(whole_cents: str, precision: int = 12) -> str:
    """Convert integer cents to a decimal amount."""
    return f"cast(({whole_cents}) * 0.01 AS decimal({precision},2))"


@SqlRule
def rounded_ratio(dividend: str, divisor: str, precision: int, places: int) -> str:
    """Divide amounts or counts, rounding half away from zero. Return null if the divisor is 0.

    Decimal division also rounds, and double rounding can change the result. To avoid it, the remainder is first
    subtracted from the dividend so that the quotient is exact at `places` + 1 digits, all that rounding needs.
    """
    dividend = f"cast({dividend} AS decimal(26,2))"
    remainder = f"try_mod({dividend}, ({divisor}) * 1e-{places + 1}BD)"
    quotient = f"try_divide({dividend} - {remainder}, {divisor})"
    return f"cast(round({quotient}, {places}) AS decimal({precision},{places}))"


@SqlRule
def percentage(part: str, whole: str, precision: int = 5) -> str:
    """Return `part` as a percentage of `whole`, rounded to two decimal places."""
    return rounded_ratio.sql(f"100BD * ({part})", whole, precision, 2)
