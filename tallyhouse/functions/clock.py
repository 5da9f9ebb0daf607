"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Spark's `timestampdiff` and `date_format` convert TIMESTAMP_NTZ values through the session time zone, which
shifts times that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from tallyhouse.functions.rule import SqlRule

# Durations in microseconds, the unit of `micros`.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@SqlRule
def micros(time: str = "transaction_date") -> str:
    """Convert a timestamp to wall-clock microseconds since the Unix epoch."""
    return f"({time} - {_EPOCH}) div INTERVAL 1 MICROSECOND"


@SqlRule
def day_of(time: str = "transaction_date") -> str:
    """Return the calendar date of a timestamp."""
    return f"cast({time} AS date)"


@SqlRule
def month_of(time: str = "transaction_date") -> str:
    """Truncate to the first day of the month, a cheap grouping key that can be formatted after aggregation."""
    return f"trunc({day_of.sql(time)}, 'month')"


@SqlRule
def month_label(day: str = "month") -> str:
    """Format a date as yyyy-MM for reports."""
    return f"date_format({day}, 'yyyy-MM')"


@SqlRule
def slot_of(length: int, time: str = "transaction_date") -> str:
    """Return the start, in epoch microseconds, of the tumbling window of size `length` that contains `time`."""
    return f"{micros.sql(time)} - pmod({micros.sql(time)}, {length})"
