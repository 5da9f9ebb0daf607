"""Reference DuckDB SQL queries that define each plan's expected output.

The queries in `sql/` are written for clarity and omit the partitioning and staging needed at scale. The tests
compare each plan's output against them. The queries refer to input tables by their file names.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str, package: str = __package__) -> str:
    """Load `sql/NAME.sql` from a package, recursively expanding each `${other}` to that file's SQL in parentheses."""
    template = (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1], package)})", template
    )
