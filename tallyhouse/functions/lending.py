"""Business rules for loans."""

from __future__ import annotations

from tallyhouse.functions.rule import SqlRule

# Loans use 30-day months and have a maximum term of 50 years.
DAYS_PER_PERIOD = 30
MAX_PERIODS = 600


@SqlRule
def due_date(issue_date: str = "issue_date", term_months: str = "term_months") -> str:
    """Return the loan's maturity date, or null if the term is out of range."""
    maturity_date = f"date_add({issue_date}, {DAYS_PER_PERIOD} * int({term_months}))"
    return f"if({term_months} BETWEEN 1 AND {MAX_PERIODS}, {maturity_date}, NULL)"


@SqlRule
def default_probability(income: str = "income", rate: str = "interest_rate") -> str:
    """Return a heuristic default probability, higher for low incomes and high rates. Null if either input is null."""
    estimate = f"0.05D * greatest(0.5D, 1.5D - {income} / 80000D) + 0.4D * {rate} / 100"
    return f"if({income} IS NULL OR {rate} IS NULL, NULL, least(0.35D, {estimate}))"
