from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.types import DecimalType

from tallyhouse.functions import bands, clock, lending, money, sigma
from tallyhouse.schemas import ID, MONEY, RATE, TIME, build_schema
from tests.rows import table

TOTAL_TYPE = DecimalType(22, 2)


def evaluate(spark, expr, inputs: list, **column_types) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        row[0]
        for row in table(spark, build_schema(**column_types), rows)
        .select(expr)
        .collect()
    ]


def test_income_tiers_have_gap_unless_contiguous(spark):
    incomes = [
        "39999.99",
        "40000",
        "80000",
        "80000.50",
        "80001",
        "120000",
        "120000.01",
        None,
    ]
    low = "Low Income"
    middle = "Middle Income"
    upper = "Upper-Middle Income"
    high = "High Income"
    default_tiers = evaluate(spark, bands.income_tier(), incomes, income=MONEY)
    contiguous_tiers = evaluate(
        spark, bands.income_tier(contiguous=True), incomes, income=MONEY
    )
    assert default_tiers == [low, middle, middle, high, upper, upper, high, high]
    assert contiguous_tiers == [low, middle, middle, upper, upper, upper, high, None]


def test_frequency_and_recency_segment_boundaries(spark):
    frequency = evaluate(spark, bands.frequency_segment("n"), [14, 15, 39, 40], n=ID)
    assert frequency == [
        "Low Frequency",
        "Medium Frequency",
        "Medium Frequency",
        "High Frequency",
    ]
    recency = evaluate(spark, bands.recency_segment("n"), [30, 31, 90, 91, None], n=ID)
    assert recency == ["Active", "Cooling Off", "Cooling Off", "Dormant", "Dormant"]


def test_default_probability_is_capped_and_propagates_nulls(spark):
    loans = [
        ("40000", "10"),
        ("200000", "0"),
        ("0", "99"),
        (None, "10"),
        ("40000", None),
    ]
    probabilities = evaluate(
        spark, lending.default_probability(), loans, income=MONEY, interest_rate=RATE
    )
    assert probabilities == [
        pytest.approx(0.09),
        pytest.approx(0.025),
        0.35,
        None,
        None,
    ]


def test_micros_ignores_daylight_saving_time(spark):
    timestamps = ["2024-03-10 01:30", "2024-03-10 02:30", "2024-03-10 03:30:00.000001"]
    before_gap, in_gap, after_gap = evaluate(
        spark, clock.micros("t"), timestamps, t=TIME
    )
    assert (in_gap - before_gap, after_gap - in_gap) == (clock.HOUR, clock.HOUR + 1)


@pytest.mark.parametrize("places", [1, 2, 6])
def test_ratios_round_half_away_from_zero_exactly(spark, places):
    rng = random.Random(places)
    pairs = []
    for _ in range(300):
        divisor = 2 * 10**places * rng.randint(1, 10 ** rng.randint(0, 12))
        midpoint_dividend = divisor * (2 * rng.randint(0, 99) + 1) // (2 * 10**places)
        pairs.append(
            (
                (midpoint_dividend + rng.choice([-1, 0, 1])) * rng.choice([-1, 1]),
                divisor * rng.choice([-1, 1]),
            )
        )

    def compute_expected(dividend, divisor):
        exact = Fraction(dividend * 10**places, divisor)
        return Fraction(
            math.floor(abs(exact) + Fraction(1, 2)) * (-1 if exact < 0 else 1),
            10**places,
        )

    inputs = [(f"{dividend}e-2", f"{divisor}e-2") for dividend, divisor in pairs] + [
        (1, 0),
        (1, None),
    ]
    ratios = evaluate(
        spark,
        money.rounded_ratio("a", "b", 26, places),
        inputs,
        a=TOTAL_TYPE,
        b=TOTAL_TYPE,
    )
    assert ratios == [compute_expected(*pair) for pair in pairs] + [None, None]


@pytest.mark.parametrize("sigmas", [2, 2.5, 3])
def test_sigma_outlier_check_is_exact_for_very_large_accounts(spark, sigmas):
    """When two amounts occur with frequency ratio sigmas^2 : 1, the rarer one lies exactly on the outlier threshold."""
    rng = random.Random(3)
    sigmas_squared = Fraction(str(sigmas)) ** 2
    rows = []
    expected_flags = []
    expected_stddevs = []
    for _ in range(400):
        scale = rng.randint(2, 3 * 10 ** rng.randint(0, 11))
        common_count = sigmas_squared.numerator * scale + rng.choice([-1, 0, 1])
        rare_count = sigmas_squared.denominator * scale
        common_cents = -rng.choice([10**12 - 1, rng.randint(2, 10**6)])
        rare_cents = rng.choice([common_cents + 1, -1, common_cents])
        count = common_count + rare_count
        total = common_count * common_cents + rare_count * rare_cents
        sum_squares = common_count * common_cents**2 + rare_count * rare_cents**2
        scaled_variance = count * sum_squares - total**2
        rows.append((f"{rare_cents}e-2", count, f"{total}e-2", f"{sum_squares}e-4"))
        expected_flags.append(
            (count * rare_cents - total) ** 2 > sigmas_squared * scaled_variance
        )
        expected_stddevs.append(math.sqrt(scaled_variance) / count / 100)
    column_types = dict(
        amount=MONEY,
        debit_count=ID,
        debit_sum=DecimalType(32, 2),
        debit_squares=DecimalType(38, 4),
    )
    assert (
        evaluate(spark, sigma.is_beyond(sigmas), rows, **column_types) == expected_flags
    )
    assert evaluate(spark, sigma.deviation(), rows, **column_types) == pytest.approx(
        expected_stddevs, rel=1e-12
    )
    assert 50 < sum(expected_flags) < 350
