"""Loan amortization schedules, exact to the cent."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tallyhouse.functions import clock, money
from tallyhouse.functions.lending import (
    DAYS_PER_PERIOD,
    MAX_PERIODS,
    default_probability,
)
from tallyhouse.operators.activity import join_customers
from tallyhouse.sizing import fits_broadcast

# Divisor that converts an annual rate in basis points to a per-period rate.
_RATE_SCALE = 12 * 100 * 100


def loan_amortization(loans: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per loan and 30-day period, with the interest, payment and remaining balance.

    Payments are a level annuity rounded half up to cents, and the final payment absorbs the rounding difference.
    Loans are skipped unless they have a positive amount, a non-negative rate and a valid term. Loan columns listed
    in `passthrough_cols` are included in the output.
    """
    loan_terms = loans.selectExpr(
        "loan_id",
        "issue_date",
        *passthrough_cols,
        f"{money.cents.sql('loan_amount')} AS principal",
        f"{money.cents.sql('interest_rate')} AS rate",
        f"datediff(due_date, issue_date) div {DAYS_PER_PERIOD} AS periods",
    ).filter(f"principal > 0 AND rate >= 0 AND periods BETWEEN 1 AND {MAX_PERIODS}")
    if fits_broadcast(loan_terms):
        # Each loan explodes into dozens of rows, so repartition a small input (one or two tasks) across all cores.
        loan_terms = loan_terms.repartition(
            loans.sparkSession.sparkContext.defaultParallelism, "loan_id"
        )
    schedule = (
        loan_terms.withColumn(
            "openings", _compute_opening_balances("principal", "rate", "periods")
        )
        # The arrays are never empty, but a non-outer explode would make Spark evaluate the UDF again to check.
        .selectExpr("*", "posexplode_outer(openings) AS (elapsed, opening)").selectExpr(
            "*",
            f"(2 * opening * rate + {_RATE_SCALE}) div {2 * _RATE_SCALE} AS charged",
            "coalesce(get(openings, elapsed + 1), 0) AS closing",
        )
    )
    return schedule.select(
        "loan_id",
        F.expr("elapsed + 1 AS period_no"),
        F.expr(f"date_add(issue_date, {DAYS_PER_PERIOD} * (elapsed + 1)) AS pay_date"),
        money.from_cents("charged", 14).alias("interest"),
        money.from_cents("opening + charged - closing", 14).alias("payment"),
        money.from_cents("closing", 14).alias("balance"),
        *passthrough_cols,
    )


def loan_book_runoff(loans: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Project monthly scheduled repayments and remaining principal for current loans after `as_of`.

    Expected loss is each payment times its loan's default probability, with no recovery or discounting.
    Payments on loans that cannot be scored are reported separately. The final window is unpartitioned, but its
    input has only one row per calendar month.
    """
    current_loans = join_customers(
        loans.filter("status = 'current'"), customers, "loan_id", "income", how="left"
    )
    schedule = loan_amortization(
        current_loans.withColumn("default_prob", default_probability()), "default_prob"
    )

    def sum_amount(amount_expr: str, alias: str, over_clause: str = "") -> Column:
        return F.expr(
            f"cast(coalesce(sum({amount_expr}) {over_clause}, 0) AS decimal(24,2)) AS {alias}"
        )

    monthly = (
        schedule.filter(F.col("pay_date") > as_of)
        .groupBy(clock.month_of("pay_date").alias("month"))
        .agg(
            # Count each loan once per month, on its first payment in that month.
            F.count_if(
                (F.col("period_no") == 1)
                | (F.date_sub("pay_date", DAYS_PER_PERIOD) <= as_of)
                | (F.dayofmonth("pay_date") <= DAYS_PER_PERIOD)
            ).alias("loan_count"),
            sum_amount("payment", "total_payment"),
            sum_amount("interest", "total_interest"),
            sum_amount("payment - interest", "total_principal"),
            F.expr("coalesce(sum(payment * default_prob), 0) AS expected_loss"),
            sum_amount("if(default_prob IS NULL, payment, NULL)", "unscored_payment"),
        )
    )
    later_months_window = (
        "OVER (ORDER BY month DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return monthly.select(
        clock.month_label().alias("month"),
        "loan_count",
        "total_payment",
        "total_interest",
        "total_principal",
        sum_amount("total_principal", "remaining_principal", later_months_window),
        "expected_loss",
        "unscored_payment",
    )


@F.arrow_udf(ArrayType(LongType()))
def _compute_opening_balances(
    principal: pa.Array, rate: pa.Array, periods: pa.Array
) -> pa.Array:
    """Compute each loan's opening balance in cents for every period, vectorized across the batch.

    This is a Python UDF because rounding the instalment exactly needs powers far beyond Spark's 38-digit precision.
    """
    balance = principal.to_numpy()
    rate = rate.to_numpy()
    periods = periods.to_numpy()

    # Compute the annuity factor as a ratio of arbitrary-precision integers, once per distinct rate and term.
    unique_terms, term_index = np.unique(
        np.column_stack([rate, periods]), axis=0, return_inverse=True
    )
    rates, period_counts = unique_terms.astype(object).T
    growth = (_RATE_SCALE + rates) ** period_counts
    numerator = np.where(rates > 0, rates * growth, 1)[term_index]
    denominator = np.where(
        rates > 0, _RATE_SCALE * (growth - _RATE_SCALE**period_counts), period_counts
    )[term_index]
    instalment = (
        (2 * balance.astype(object) * numerator + denominator) // (2 * denominator)
    ).astype(np.int64)

    offsets = np.concatenate([[0], np.cumsum(periods)])
    opening_balances = np.empty(offsets[-1], np.int64)
    for period_index in range(periods.max(initial=0)):
        in_term = periods > period_index
        opening_balances[offsets[:-1][in_term] + period_index] = balance[in_term]
        interest = (2 * balance * rate + _RATE_SCALE) // (2 * _RATE_SCALE)
        balance = np.maximum(balance + interest - instalment, 0)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(opening_balances)
    )
