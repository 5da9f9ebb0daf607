"""Z-score outlier detection for amounts against a baseline of debits.

A baseline is an exact count, sum and sum of squares, stored in the columns named by `MOMENTS`. Exact sums are
associative and commutative, so results never depend on row order or partitioning.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.rule import SqlRule

# Each transaction's contribution to the baseline columns.
MOMENTS = {
    "debit_count": "if(amount < 0, 1, 0)",
    "debit_sum": "if(amount < 0, amount, NULL)",
    "debit_squares": "if(amount < 0, cast(amount * amount AS decimal(28,4)), NULL)",
}


def baseline_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute a baseline for a group of transactions."""
    return [F.expr(f"sum({expr}) AS {name}") for name, expr in MOMENTS.items()]


@SqlRule
def mean() -> str:
    """Return the baseline's mean, which is negative."""
    return "try_divide(double(debit_sum), debit_count)"


@SqlRule
def deviation() -> str:
    """Return the baseline's population standard deviation."""
    variance = _with_centred_moments(
        "double(b.squares) / b.n - pow(double(b.rest) / b.n, 2)"
    )
    return f"if(debit_count > 0, sqrt({variance}) / 100, NULL)"


@SqlRule
def is_beyond(sigmas: float = 3, amount: str = "amount") -> str:
    """Check whether an amount is strictly more than `sigmas` standard deviations from the baseline's mean.

    Floating point is the fast path. The slower exact integer comparison runs only near the threshold, where
    rounding error could change the result. Returns null if the baseline or amount is missing.
    """
    threshold = sigmas**2
    tolerance = 1e-12 * (1 + sigmas) ** 2
    # (x - mean)^2 > threshold * variance, normalized by the mean square to avoid catastrophic cancellation.
    mean_square = "try_divide(double(debit_squares), debit_count)"
    score = f"(pow({amount} - {mean.sql()}, 2) + {threshold}D * pow({mean.sql()}, 2)) / {mean_square}"
    return f"""CASE
        WHEN {score} < {threshold - tolerance}D THEN false
        WHEN {score} > {threshold + tolerance}D THEN true
        WHEN debit_count > 0 THEN {_exceeds_sigmas_exact(sigmas, amount)}
    END"""


def _exceeds_sigmas_exact(sigmas: float, amount: str) -> str:
    """Build the outlier check in exact integer arithmetic.

    With d = amount - centre and sigmas^2 = p/q, it is q(nd - rest)^2 > p(n * squares - rest^2), divided by n.
    """
    p, q = (Fraction(str(sigmas)) ** 2).as_integer_ratio()
    distance = f"(cast({amount} * 100 AS decimal(38,0)) - b.centre)"
    integer_term = (
        f"{q} * {distance} * (b.n * {distance} - 2 * b.rest) - {p} * b.squares"
    )
    ceil_term = f"({p + q} * b.rest * b.rest + b.n - 1) div b.n"
    return _with_centred_moments(f"{integer_term} + ({ceil_term}) > 0")


def _with_centred_moments(expr: str) -> str:
    """Wrap `expr` so that `b` is bound to the baseline's centred moments, in integer cents.

    Here sum = n * centre + rest, and `squares` is the sum of squared deviations from the centre. Centring keeps
    every product within 38 digits for up to 10^13 debits of any size. The lambda keeps this high-precision
    arithmetic out of codegen, where the generated code would otherwise be too large for the JVM to compile.
    """
    sum_cents = "cast(debit_sum * 100 AS decimal(38,0))"
    sum_squares = "cast(floor(debit_squares) AS decimal(38,0)) * 10000 + int(debit_squares % 1 * 10000)"
    centre = f"({sum_cents} div debit_count)"
    remainder = f"({sum_cents} % debit_count)"
    centred_moments = (
        f"struct(debit_count AS n, {centre} AS centre, {remainder} AS rest,"
        f" {sum_squares} - {centre} * ({sum_cents} + {remainder}) AS squares)"
    )
    return f"transform(array({centred_moments}), b -> {expr})[0]"
