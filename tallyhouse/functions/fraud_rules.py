"""The three fraud rules, as predicates on transactions enriched with their account's debit history."""

from __future__ import annotations

from tallyhouse.functions import sigma
from tallyhouse.functions.rule import SqlRule, first_match

# Default rule thresholds and labels, in priority order.
OUTLIER_SIGMAS = 3
ODD_HOURS = (1, 4)
MAX_GAP_MINUTES = 15
OUTLIER = "Outlier amount"
ODD_HOUR = "Odd hour"
RAPID_FIRE = "Rapid-fire burst"

# Gaps are truncated to whole minutes, so this is the smallest gap that is not rapid-fire.
SESSION_GAP_MINUTES = MAX_GAP_MINUTES + 1


@SqlRule
def finding(label: str) -> str:
    """Format a label for the single-rule reports."""
    return f"'FLAGGED: {label}'"


@SqlRule
def is_outlying_debit(sigmas: float = OUTLIER_SIGMAS) -> str:
    """Match debits that are unusually large or small for their account."""
    return f"account_id IS NOT NULL AND amount < 0 AND {sigma.is_beyond.sql(sigmas)}"


@SqlRule
def is_odd_hour(hours: tuple[int, int] = ODD_HOURS) -> str:
    """Match purchases of either sign whose hour of day is in the inclusive range `hours`."""
    start_hour, end_hour = hours
    return f"transaction_type = 'purchase' AND hour(transaction_date) BETWEEN {start_hour} AND {end_hour}"


@SqlRule
def is_rapid_fire(max_gap_minutes: int = MAX_GAP_MINUTES) -> str:
    """Match debits within `max_gap_minutes` of the previous one. Gaps are truncated, so 15 means under 16 minutes."""
    return f"minutes_since_last <= {max_gap_minutes}"


@SqlRule
def dashboard_label(
    sigmas: float = OUTLIER_SIGMAS,
    hours: tuple[int, int] = ODD_HOURS,
    max_gap_minutes: int = MAX_GAP_MINUTES,
    debits_only: bool = False,
) -> str:
    """Return the label of the first rule that a transaction matches, or null.

    The dashboard covers accounts with at least one debit. Credits are also compared with the debit baseline,
    so ordinary deposits are often flagged as outliers; `debits_only` disables that.
    """
    label = first_match(
        {
            OUTLIER: (
                is_outlying_debit.sql(sigmas)
                if debits_only
                else sigma.is_beyond.sql(sigmas)
            ),
            ODD_HOUR: is_odd_hour.sql(hours),
            RAPID_FIRE: is_rapid_fire.sql(max_gap_minutes),
        }
    )
    return f"if(account_id IS NOT NULL AND debit_count > 0, {label}, NULL)"
