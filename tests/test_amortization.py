from __future__ import annotations

import math
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyhouse.operators.amortization import loan_amortization
from tallyhouse.schemas import LOANS
from tallyhouse.sources.bank import DataFolder
from tests.comparison import assert_same_rows
from tests.rows import table, values


def round_half_up(cents: Fraction) -> int:
    return math.floor(cents + Fraction(1, 2))


def compute_reference_schedule(loan) -> list[tuple]:
    if None in (loan.loan_amount, loan.interest_rate, loan.issue_date, loan.due_date):
        return []
    periods = (loan.due_date - loan.issue_date).days // 30
    rate = Fraction(loan.interest_rate) / 1200
    balance = int(loan.loan_amount * 100)
    if not (1 <= periods <= 600 and balance > 0 and rate >= 0):
        return []
    instalment = round_half_up(
        balance * rate / (1 - (1 + rate) ** -periods)
        if rate
        else Fraction(balance, periods)
    )
    rows = []
    for period in range(1, periods + 1):
        interest = round_half_up(balance * rate)
        payment = (
            balance + interest
            if period == periods
            else min(balance + interest, instalment)
        )
        balance += interest - payment
        amounts = (Decimal(cents) / 100 for cents in (interest, payment, balance))
        rows.append(
            (loan.loan_id, period, loan.issue_date + timedelta(30 * period), *amounts)
        )
    return rows


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_schedules_match_exact_arithmetic_reference(request, spark, folder):
    loans_df = DataFolder(spark, request.getfixturevalue(folder)).loans
    expected = [
        row for loan in loans_df.collect() for row in compute_reference_schedule(loan)
    ]
    assert expected
    assert_same_rows(loan_amortization(loans_df).collect(), expected)


def test_instalment_rounds_half_cent_up(spark):
    loan_df = table(
        spark, LOANS.schema, [(1, 1, "100.50", 12, "2024-01-01", "2024-03-01")]
    )
    assert values(
        loan_amortization(loan_df), "period_no", "interest", "payment", "balance"
    ) == [
        (1, "1.01", "51.01", "50.50"),
        (2, "0.51", "51.01", "0.00"),
    ]
