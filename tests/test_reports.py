"""Report tests with hand-computed results, covering edge cases that a plausible implementation could get wrong."""

from __future__ import annotations

import pytest

from tallyhouse.operators import (
    bursts,
    cash_flow,
    credit,
    fraud,
    hidden_outliers,
    loans,
    segments,
)
from tallyhouse.operators import ledger as balances
from tallyhouse.operators.activity import customer_activity
from tallyhouse.operators.changes import apply_defaults
from tallyhouse.plans import customers as customer_plans
from tallyhouse.plans import fraud as fraud_plans
from tallyhouse.plans import ledger as ledger_plans
from tallyhouse.plans import risk as risk_plans
from tallyhouse.schemas import ACCOUNTS, CUSTOMERS, LOANS
from tallyhouse.sources.bank import DataFolder
from tests.comparison import assert_matches_sql
from tests.rows import parse_timestamp, ledger, table, values


@pytest.fixture(scope="module")
def customers(spark):
    return table(
        spark,
        CUSTOMERS.schema,
        [(customer_id, "Same Name", "Hill", 50_000) for customer_id in range(1, 6)],
    )


@pytest.fixture(scope="module")
def accounts(spark):
    return table(
        spark,
        ACCOUNTS.schema,
        [(account_id, account_id, "checking") for account_id in range(1, 6)],
    )


def make_debits(spark, *amounts):
    return ledger(
        spark,
        *(
            (1, f"2024-05-{day:02d} 12:00", amount)
            for day, amount in enumerate(amounts, 1)
        ),
    )


def test_transactions_with_same_timestamp_share_running_balance(spark):
    transactions = ledger(
        spark, (1, "09:00", 100), (1, "10:00", -30), (1, "10:00", -20), (1, None, None)
    )
    result = values(
        balances.running_balance(transactions), "transaction_id", "running_balance"
    )
    assert result == [(1, "100.00"), (2, "50.00"), (3, "50.00"), (4, None)]


def test_spend_is_compared_with_previous_active_month(spark, accounts):
    transactions = ledger(
        spark, (1, "2024-01-05", -100), (1, "2024-03-05", -40), (1, "2024-04-05", 500)
    )
    result = values(
        balances.monthly_spend_change(transactions, accounts),
        "month",
        "total_spend",
        "spend_change",
    )
    assert result == [
        ("2024-01", "100.00", None),
        ("2024-03", "40.00", "-60.00"),
        ("2024-04", "0.00", "-40.00"),
    ]


def test_spend_rank_keeps_ties_and_excludes_inactive_customers(
    spark, accounts, customers
):
    transactions = ledger(
        spark, (1, "09:00", -100), (2, "09:00", -100), (3, "09:00", -50)
    )
    ranks = balances.regional_spend_rank(transactions, accounts, customers)
    assert values(ranks, "customer_id", "region_rank") == [(1, 1), (2, 1), (3, 3)]


def test_balance_is_forward_filled_across_inactive_months(spark):
    transactions = ledger(
        spark, (1, "2024-04-16", 300), (1, "2024-06-30 23:59:59", -30)
    )
    result = values(
        balances.monthly_account_balances(transactions),
        "month",
        "opening_balance",
        "avg_daily_balance",
    )
    assert result == [
        ("2024-04", "0.00", "150.00"),
        ("2024-05", "300.00", "300.00"),
        ("2024-06", "300.00", "299.00"),
    ]


def test_outlier_detection_requires_eleven_debits(spark):
    (outlier,) = fraud.amount_outliers(make_debits(spark, *[-10] * 10, -1000)).collect()
    assert (outlier.amount, outlier.avg_amount, round(outlier.stddev_amount, 4)) == (
        -1000,
        -100,
        284.605,
    )
    assert fraud.amount_outliers(make_debits(spark, *[-10] * 9, -1000)).isEmpty()


def test_outlier_detection_uses_population_stddev(spark):
    assert values(
        fraud.amount_outliers(make_debits(spark, *[-10] * 9, -30, -150)), "amount"
    ) == ["-150.00"]


def test_iterated_outlier_detection_finds_masked_outlier(spark):
    outliers = hidden_outliers.iterated_amount_outliers(
        make_debits(spark, *[-10] * 10, -500, -90_000)
    )
    assert values(outliers, "removed_in_round", "amount") == [
        (1, "-90000.00"),
        (2, "-500.00"),
    ]


def test_accounts_exceeding_amounts_per_side_get_additional_passes(spark, small_dir):
    transactions = DataFolder(spark, small_dir).transactions
    outliers = hidden_outliers.iterated_amount_outliers(
        transactions, amounts_per_side=12
    )
    assert_matches_sql(outliers, "iterated_amount_outliers", small_dir)
    assert outliers.filter("account_id = 1").count() > 24


def test_odd_hour_window_includes_1am_and_excludes_5am(spark):
    times = ["00:59:59", "01:00:00", "04:59:59", "05:00:00"]
    transactions = ledger(
        spark,
        *((1, time, 5, "purchase") for time in times),
        (1, "02:00", -5, "withdrawal"),
    )
    assert values(fraud.odd_hour_purchases(transactions), "transaction_id") == [2, 3]


def test_rapid_fire_counts_whole_minutes_between_debits(spark):
    transactions = ledger(
        spark,
        *((1, time, -1) for time in ("10:00:30", "10:16:29", "10:32:29")),
        (1, "10:30:00", 1),
        *[(2, "12:00", -1)] * 2,
    )
    assert values(
        fraud.rapid_fire_debits(transactions), "transaction_id", "minutes_since_last"
    ) == [(2, 15), (6, 0)]


def test_fraud_flags_differ_from_union_of_individual_rules(spark):
    transactions = ledger(
        spark,
        (1, "2024-05-01 12:00", -10),
        (1, "2024-05-02 12:00", 500),
        (2, "02:00", 5, "purchase"),
        (3, "02:00", -10, "purchase"),
        (3, "02:05", -10, "purchase"),
    )
    flags = values(fraud.fraud_flags(transactions), "transaction_id", "fraud_flag")
    assert flags == [(2, "Outlier amount"), (4, "Odd hour"), (5, "Odd hour")]
    assert values(
        fraud.fraud_flags(transactions, debits_only=True), "transaction_id"
    ) == [4, 5]


def test_burst_clusters_use_15_minute_lookback_and_episodes_use_session_window(spark):
    transactions = ledger(
        spark,
        *(
            (1, time, -1)
            for time in ("10:00:00", "10:07:00", "10:15:00", "10:22:01", "10:38:01")
        ),
    )
    assert values(
        bursts.burst_clusters(transactions), "transaction_id", "txns_in_window"
    ) == [(3, 3)]
    assert values(bursts.burst_episodes(transactions), "ended_at", "debit_count") == [
        (parse_timestamp("10:22:01"), 4)
    ]


def test_segment_averages_exclude_inactive_customers(spark, accounts, customers):
    transactions = ledger(
        spark, *((account, "09:00", -1) for account in (1, 2, 3, 4, 4))
    )
    result = segments.segment_activity(
        customer_activity(transactions, accounts), customers
    )
    assert values(result, "num_customers", "avg_txn_count") == [(4, "1.3")]


def test_recency_counts_calendar_days_to_latest_ledger_date(spark, accounts):
    transactions = ledger(
        spark, (1, "2024-05-01 23:59:59", -1), (None, "2024-05-02 00:00:01", -1)
    )
    assert values(customer_activity(transactions, accounts), "days_since_last_txn") == [
        1
    ]


def test_loans_with_null_status_count_towards_total(spark, customers):
    loan_rows = [
        (loan_id, 1, None, None, None, None, status)
        for loan_id, status in enumerate(["defaulted", "paid", None])
    ]
    rates = loans.loan_default_rates(table(spark, LOANS.schema, loan_rows), customers)
    assert values(rates, "total_loans", "defaulted_loans", "default_rate_pct") == [
        (3, 1, "33.33")
    ]


def test_risk_tiers_use_unrounded_ratio(spark):
    cases = [
        (1000, "-299.99"),
        (1000, -300),
        (1000, -700),
        (1000, "-700.01"),
        (0, -50),
        (None, -50),
        (1000, 0),
    ]
    credit_accounts = table(
        spark,
        ACCOUNTS.schema,
        [(account_id, 1, "credit", case[0]) for account_id, case in enumerate(cases)],
    )
    transactions = ledger(
        spark,
        *((account_id, "09:00", case[1]) for account_id, case in enumerate(cases)),
    )
    assert values(
        credit.credit_utilization(transactions, credit_accounts),
        "account_id",
        "utilization_pct",
        "risk_tier",
    ) == [
        (0, "30.00", "Low Risk"),
        (1, "30.00", "Medium Risk"),
        (2, "70.00", "Medium Risk"),
        (3, "70.00", "High Risk"),
        (4, None, "Low Risk"),
        (5, None, "Low Risk"),
    ]


def test_high_risk_periods_net_transactions_with_same_timestamp(spark):
    credit_account = table(spark, ACCOUNTS.schema, [(1, 1, "credit", 100)])
    txns = [
        ("08:00", -500),
        ("08:00", 430),
        ("09:00", -31),
        ("10:00", 31),
        ("11:00", -1),
    ]
    periods = credit.high_risk_spells(
        ledger(spark, *((1, *txn) for txn in txns)), credit_account
    )
    assert values(periods, "started_at", "ended_at", "peak_owed", "over_limit") == [
        (parse_timestamp("09:00"), parse_timestamp("10:00"), "101.00", True),
        (parse_timestamp("11:00"), None, "71.00", False),
    ]


def test_net_cash_flow_is_null_for_month_with_only_null_amounts(spark):
    transactions = ledger(
        spark,
        *((1, "2024-01-05", amount) for amount in (100, -40, 0, None)),
        (1, "2024-02-05", None),
    )
    flows = cash_flow.monthly_cash_flow(transactions)
    assert values(flows, *flows.columns) == [
        ("2024-01", "100.00", "40.00", "60.00"),
        ("2024-02", "0.00", "0.00", None),
    ]


def test_defaults_apply_only_to_missing_columns(spark):
    input_df = table(spark, LOANS.schema, [(1,)])
    assert values(apply_defaults(input_df, LOANS), "status") == [None]
    assert values(apply_defaults(input_df.drop("status"), LOANS), "status") == [
        "current"
    ]
    with pytest.raises(ValueError, match="loan_id"):
        apply_defaults(input_df.drop("loan_id"), LOANS)


def rising(value):
    return value is not None, value


def falling(value):
    return value is None, value and -value


def newest_first(time):
    return time is None, time and parse_timestamp("00:00") - time


@pytest.mark.parametrize(
    "plan, order",
    [
        (ledger_plans.account_statement, {"transaction_date": rising}),
        (ledger_plans.monthly_spend_change, {"customer_id": rising, "month": rising}),
        (ledger_plans.regional_spend_rank, {"region": rising, "region_rank": rising}),
        (ledger_plans.monthly_cash_flow, {"month": rising}),
        (ledger_plans.regional_cash_flow, {"region": rising, "month": rising}),
        (fraud_plans.amount_outliers, {"amount": rising}),
        (fraud_plans.odd_hour_purchases, {"transaction_date": rising}),
        (
            fraud_plans.rapid_fire_debits,
            {"account_id": rising, "transaction_date": rising},
        ),
        (
            fraud_plans.latest_fraud_flags,
            {"transaction_date": newest_first, "transaction_id": rising},
        ),
        (customer_plans.segment_activity, {"region": rising, "income_tier": rising}),
        (customer_plans.frequency_recency, {"txn_count": falling}),
        (risk_plans.loan_default_rates, {"default_rate_pct": falling}),
        (risk_plans.credit_utilization, {"utilization_pct": falling}),
    ],
)
def test_reports_have_expected_sort_order(spark, awkward_dir, plan, order):
    keys = [
        [sort_key(row[column]) for column, sort_key in order.items()]
        for row in plan(spark, awkward_dir).collect()
    ]
    assert len(keys) > 1
    assert keys == sorted(keys)
