"""SQL expressions for binary search over sorted boundaries."""

from __future__ import annotations

from collections.abc import Iterable

from tallyhouse.functions.rule import SqlRule


@SqlRule
def count_while(condition: str, max_length: int) -> str:
    """Count the leading zero-based array indexes `{i}` that satisfy `condition`, using binary search.

    Once the condition fails, it must fail for all later indexes. The loop is deliberately a single expression: if
    unrolled into projections, Spark's optimizer inlines each step into the next, which takes exponential time.
    """
    strides = ", ".join(str(2**bit) for bit in reversed(range(max_length.bit_length())))
    predicate = condition.format(i="passed + stride - 1")
    return f"aggregate(array({strides}), 0, (passed, stride) -> if({predicate}, passed + stride, passed))"


def constant_array(values: Iterable, element_type: str = "bigint") -> str:
    """Build SQL for an array of numbers or nulls. One string literal keeps the plan small until constant folding."""
    return (
        f"try_cast(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"
    )
