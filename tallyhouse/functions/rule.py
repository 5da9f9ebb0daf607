"""Helpers for defining business rules once, as Spark SQL shared by DataFrame code and catalog views."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


class SqlRule:
    """Decorator for functions that build a SQL expression from column names or other SQL expressions.

    Calling the rule returns a `Column`; `rule.sql(...)` returns the SQL string for a view or a larger expression.
    """

    def __init__(self, template: Callable[..., str]):
        self._template = template
        functools.update_wrapper(self, template)

    def sql(self, *args, **kwargs) -> str:
        return f"({self._template(*args, **kwargs)})"

    def __call__(self, *args, **kwargs) -> Column:
        return F.expr(self.sql(*args, **kwargs))


def first_match(conditions: dict[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} END"
        if otherwise is None
        else f"CASE {branches} ELSE '{otherwise}' END"
    )
