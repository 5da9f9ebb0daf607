"""Labels and thresholds for the bank's fixed tiers and segments."""

from __future__ import annotations

from tallyhouse.functions.rule import SqlRule, first_match

# Credit utilization thresholds, as fractions of the limit, and the risk tiers from lowest to highest.
MEDIUM_RISK_THRESHOLD = "0.3"
HIGH_RISK_THRESHOLD = "0.7"
RISK_TIERS = ("Low Risk", "Medium Risk", "High Risk")
# Maximum days since the last transaction for the Active and Cooling Off segments.
ACTIVE_DAYS = 30
COOLING_OFF_DAYS = 90


@SqlRule
def income_tier(income: str = "income", contiguous: bool = False) -> str:
    """Return the tier for an annual income.

    The published tiers use whole-dollar bounds with the top tier as the fallback, so null incomes and those from
    80000.01 to 80000.99 map to 'High Income'. `contiguous` closes that gap and preserves nulls.
    """
    upper_middle_floor = f"{income} > 80000" if contiguous else f"{income} >= 80001"
    return first_match(
        {
            "Low Income": f"{income} < 40000",
            "Middle Income": f"{income} <= 80000",
            "Upper-Middle Income": f"{upper_middle_floor} AND {income} <= 120000",
            "High Income": f"{income} IS NOT NULL" if contiguous else "true",
        }
    )


@SqlRule
def frequency_segment(txn_count: str = "txn_count") -> str:
    """Return the frequency segment for a lifetime transaction count."""
    return first_match(
        {
            "High Frequency": f"{txn_count} >= 40",
            "Medium Frequency": f"{txn_count} >= 15",
        },
        "Low Frequency",
    )


@SqlRule
def recency_segment(days: str = "days_since_last_txn") -> str:
    """Return the recency segment for the days since the last transaction. Null maps to 'Dormant'."""
    return first_match(
        {
            "Active": f"{days} <= {ACTIVE_DAYS}",
            "Cooling Off": f"{days} <= {COOLING_OFF_DAYS}",
        },
        "Dormant",
    )


@SqlRule
def is_high_risk(debt: str, limit: str = "credit_limit") -> str:
    """Check whether credit utilization exceeds the high-risk threshold."""
    return f"{limit} > 0 AND {debt} > {HIGH_RISK_THRESHOLD} * {limit}"


@SqlRule
def risk_tier(debt: str, limit: str = "credit_limit") -> str:
    """Return the risk tier for a debt, avoiding division. A null or non-positive limit maps to 'Low Risk'."""
    low, medium, high = RISK_TIERS
    is_medium_risk = f"{limit} > 0 AND {debt} >= {MEDIUM_RISK_THRESHOLD} * {limit}"
    return first_match(
        {high: is_high_risk.sql(debt, limit), medium: is_medium_risk}, low
    )
