"""Test plans against hand-calculated results on synthetic data covering ties, nulls and boundary values."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.operators import audit, fraud_insight
from tallyhouse.operators import fraud as fraud_operators
from tallyhouse.plans import customers, fraud, loading, quality, risk, streams, upkeep
from tallyhouse.plans import ledger as ledger_plans
from tests.rows import assert_rows, make_landing_lines, ledger, table

CUSTOMERS = [
    (1, "Ana", "Hill", "40000", "2020-03-01"),
    (2, "Bo\nLee", " hill", "80000.50", "2020-07-01"),
    (3, "Cy", None, None, "2021-01-01"),
    (4, "D" * 101, "Hill", "39999.99", "2020-12-31"),
]
ACCOUNTS = [
    (10, 1, "credit", 100, "2024-01-10"),
    (11, 1, "checking"),
    (20, 2, "checking", None, "2024-02-01"),
    (30, 3, "credit", 0),
    (40, 9, "savings"),
    (50, None, "Savings"),
]
TRANSACTIONS = [
    (1, 10, "2024-01-09 12:00", -30, "food", "purchase"),
    (2, 10, "2024-01-31 23:59:59", -40, "food", "purchase"),
    (3, 10, "2024-03-01 00:00", "-0.01", None, "purchase"),
    (4, 11, "2024-01-15 09:00", 500, None, "deposit"),
    (5, 20, "2024-02-01 01:00", -10, "", "purchase"),
    (6, 20, "2024-02-01 01:00", -10, "", "purchase"),
    (7, 20, "2024-02-01 01:15:59", -10, "food", "withdrawal"),
    (8, 20, None, 5, None, "purchase"),
    (9, 30, "2024-01-01 05:00", -20, "fuel", "purchase"),
    (10, 99, "2024-04-30 12:00", -7, None, "transfer"),
    (11, None, "2024-02-10 12:00"),
]
LOANS = [
    (1, 1, 1000, 10, "2024-04-14", "2024-06-13", "defaulted"),
    (2, 1, 300, 0, "2024-04-15", "2024-07-14", "current"),
    (3, 3, None, 5, "2024-01-01"),
    (4, 9, 50, 12, "2024-04-01", "2024-05-31", "current"),
]
UPDATES = [
    (1, "2024-01-31 23:59:59", 1, "Ana", "Dale", 40000),
    *[(2, "2024-01-31 23:59:59", 1, "Ana", "Lake", 40000)] * 2,
    (3, "2024-02-15", 1, "Ann", "Lake", 50000),
    (4, "2024-03-01 00:00:01", 1, "Ann", None, 50000),
    (5, "2024-05-01", 7, "Eve", "Hill", 1),
]
CORRECTIONS = [
    (2, "2024-07-01", False, 4, 11, "2024-02-20", 450),
    (1, "2024-07-01", False, 4, 11, "2024-02-20", 400),
    (3, "2024-07-02", True, 3),
    (4, "2024-07-01", False, 3, 10, "2024-03-01", -99),
    (5, "2024-07-01", False, 12, 10, "2024-06-01", -1),
    (6, "2024-07-01", True, 22),
]
FEED = [
    (*TRANSACTIONS[8], "2024-05-01"),
    *[(20, 10, "2024-05-02 04:59:59", 3, None, "purchase", "2024-05-02 06:00")] * 2,
    (21, 99, "2024-06-01 01:00", -5, None, "purchase", "2024-06-01 01:00"),
    (22, 50, "2024-05-01 02:00", -1, None, "withdrawal", "2024-06-02"),
]
NEW_LOANS = [
    *[(7, 1, 100, 5, "2024-01-31", 1)] * 2,
    (8, 2, 200, 5, "2024-01-01", 12),
    (9, None, None, None, None, 12),
    (10, None, None, None, "2024-01-01", 0),
]
REVIEW_ROWS = [
    (1, 5, "2024-05-01", True),
    (2, 5, "2024-05-02", False),
    (3, 7, "2024-05-01", False),
    (4, 9, "2024-05-01", True),
    (5, 77, "2024-05-01", True),
]
CSV_LINES_BY_PATH = {
    "a/customers.csv": ["1,,,,", "2,,,bad,", ",,,,", "x,,,,", "x,,,,"],
    "b/customers.csv": ["01,,,,", "1,,,,", "2,too,few", "\\N,,,,"],
    "a/accounts.csv": ["7,2,CREDIT,,", "8,3,credit ,,", "9,x,,,"],
    "a/transactions.csv": ["1,8,,,,", "2,6,,,,refund", "2,6,,,,refund"],
    "b/loans.csv": ["1,,,,,,paid\r\r", "2,004,,,,,Paid\r"],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    inputs = {
        "bank_customers": table(spark, schemas.CUSTOMERS.schema, CUSTOMERS),
        "bank_accounts": table(spark, schemas.ACCOUNTS.schema, ACCOUNTS),
        "bank_transactions": table(spark, schemas.TRANSACTIONS.schema, TRANSACTIONS),
        "bank_loans": table(spark, schemas.LOANS.schema, LOANS),
        "customer_updates": table(spark, schemas.CUSTOMER_UPDATES, UPDATES),
        "txn_corrections": table(spark, schemas.CORRECTIONS, CORRECTIONS),
        "txn_feed": table(spark, schemas.FEED, FEED),
        "new_loans": table(spark, schemas.NEW_LOANS, NEW_LOANS),
        "fraud_reviews": table(spark, schemas.FRAUD_REVIEWS, REVIEW_ROWS),
        "landing_lines": make_landing_lines(spark, CSV_LINES_BY_PATH),
    }
    for name, df in inputs.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return lambda plan, *args: plan(spark, str(data_dir), *args)


def test_check_primary_keys(run):
    assert_rows(
        run(quality.check_primary_keys),
        """
        table_name   | rule          | key_value | line_count | file_count
        customers    | duplicate_key | 1         | 3          | 2
        customers    | null_key      | null      | 2          | 2
        transactions | duplicate_key | 2         | 2          | 1
        """,
    )


def test_check_foreign_keys(run):
    assert_rows(
        run(quality.check_foreign_keys),
        """
        file_name          | line_no | column_name | missing_key
        a/accounts.csv     | 3       | customer_id | 3
        a/transactions.csv | 3       | account_id  | 6
        a/transactions.csv | 4       | account_id  | 6
        b/loans.csv        | 3       | customer_id | 4
        """,
    )


def test_check_enums(run):
    assert_rows(
        run(quality.check_enums),
        r"""
        file_name          | line_no | column_name      | rule       | raw_value
        a/accounts.csv     | 3       | account_type     | not_listed | 'credit '
        a/accounts.csv     | 4       | account_type     | missing    | null
        a/transactions.csv | 3       | transaction_type | not_listed | refund
        a/transactions.csv | 4       | transaction_type | not_listed | refund
        b/loans.csv        | 2       | status           | not_listed | 'paid\r'
        """,
    )


def test_ledger_convention_audit(run):
    assert_rows(
        run(quality.ledger_convention_audit),
        """
        transaction_id | issue           | account_id
        1              | before_opening  | 10
        6              | double_booking  | 20
        8              | missing_value   | 20
        8              | sign_mismatch   | 20
        10             | unknown_account | 99
        11             | missing_value   | null
        """,
    )


def test_row_counts(run):
    assert dict(run(quality.row_counts).collect()) == {
        "customers": 4,
        "accounts": 6,
        "transactions": 11,
        "loans": 4,
    }


def test_bank_constraint_audit(spark, run):
    assert_rows(
        run(quality.bank_constraint_audit),
        f"""
        table_name   | record_id | column_name  | rule       | found_value
        customers    | 4         | full_name    | too_long   | {"D" * 101}
        accounts     | 40        | customer_id  | orphan     | 9
        accounts     | 50        | account_type | not_listed | Savings
        transactions | 10        | account_id   | orphan     | 99
        loans        | 4         | customer_id  | orphan     | 9
        """,
    )
    invalid_tables = {
        schemas.CUSTOMERS: [(1, "😀" * 100), (1,), (1,), (None,)],
        schemas.ACCOUNTS: [(5, 1, None), (6, 2, "")],
    }
    assert_rows(
        audit.constraint_audit(
            {
                spec: table(spark, spec.schema, rows)
                for spec, rows in invalid_tables.items()
            }
        ),
        """
        table_name | record_id | column_name  | rule          | found_value
        customers  | 1         | customer_id  | duplicate_key | 1
        customers  | null      | customer_id  | missing       | null
        accounts   | 5         | account_type | missing       | null
        accounts   | 6         | account_type | not_listed    | ''
        accounts   | 6         | customer_id  | orphan        | 2
        """,
    )


def test_export_reload_run(run):
    assert_rows(
        run(loading.export_reload_run),
        """
        table_name   | outcome   | row_count | control_total
        customers    | identical | 2         | 40000.00
        customers    | changed   | 1         | 80000.50
        customers    | bad_value | 1         | 39999.99
        accounts     | identical | 4         | 100.00
        accounts     | changed   | 1         | 0.00
        accounts     | orphan    | 1         | 0.00
        transactions | identical | 8         | 404.99
        transactions | changed   | 2         | -20.00
        transactions | orphan    | 1         | -7.00
        loans        | identical | 3         | 1300.00
        loans        | orphan    | 1         | 50.00
        """,
    )


def test_regional_cash_flow(run):
    assert_rows(
        run(ledger_plans.regional_cash_flow),
        """
        region  | month   | total_inflow | total_outflow
        null    | 2024-01 | 0.00         | 20.00
        ' hill' | null    | 5.00         | 0.00
        ' hill' | 2024-02 | 0.00         | 30.00
        Hill    | 2024-01 | 500.00       | 70.00
        Hill    | 2024-03 | 0.00         | 0.01
        """,
        in_order=True,
    )


def test_regional_cash_flow_as_of(run):
    assert_rows(
        run(ledger_plans.regional_cash_flow_as_of),
        """
        region  | month   | txn_count | total_inflow | total_outflow
        null    | 2024-01 | 1         | 0.00         | 20.00
        ' hill' | 2024-02 | 3         | 0.00         | 30.00
        Hill    | 2024-01 | 2         | 500.00       | 30.00
        Lake    | 2024-01 | 1         | 0.00         | 40.00
        Lake    | 2024-03 | 1         | 0.00         | 0.01
        """,
    )


def test_cash_flow_rollup(run):
    assert_rows(
        run(ledger_plans.cash_flow_rollup),
        """
        group_level  | region  | month   | txn_count | total_inflow | total_outflow | net_cash_flow
        region_month | null    | 2024-01 | 1         | 0.00         | 20.00         | -20.00
        region_month | null    | 2024-02 | 1         | 0.00         | 0.00          | 0.00
        region_month | null    | 2024-04 | 1         | 0.00         | 7.00          | -7.00
        region_month | ' hill' | null    | 1         | 5.00         | 0.00          | 5.00
        region_month | ' hill' | 2024-02 | 3         | 0.00         | 30.00         | -30.00
        region_month | Hill    | 2024-01 | 3         | 500.00       | 70.00         | 430.00
        region_month | Hill    | 2024-03 | 1         | 0.00         | 0.01          | -0.01
        region       | null    | null    | 3         | 0.00         | 27.00         | -27.00
        region       | ' hill' | null    | 4         | 5.00         | 30.00         | -25.00
        region       | Hill    | null    | 4         | 500.00       | 70.01         | 429.99
        month        | null    | null    | 1         | 5.00         | 0.00          | 5.00
        month        | null    | 2024-01 | 4         | 500.00       | 90.00         | 410.00
        month        | null    | 2024-02 | 4         | 0.00         | 30.00         | -30.00
        month        | null    | 2024-03 | 1         | 0.00         | 0.01          | -0.01
        month        | null    | 2024-04 | 1         | 0.00         | 7.00          | -7.00
        total        | null    | null    | 11        | 505.00       | 127.01        | 377.99
        """,
    )


def test_fraud_rule_hits(run):
    assert_rows(
        run(fraud.fraud_rule_hits),
        """
        transaction_id | is_outlier | is_odd_hour | is_rapid_fire | rule_count
        5              | False      | True        | False         | 1
        6              | False      | True        | True          | 2
        7              | False      | False       | True          | 1
        """,
    )


def test_fraud_rule_backtest(run):
    assert_rows(
        run(fraud.fraud_rule_backtest),
        """
        rule       | threshold | true_positives | false_positives | false_negatives | rule_precision | rule_recall
        outlier    | 2         | 0              | 0               | 2               | null           | 0.0
        outlier    | 3         | 0              | 0               | 2               | null           | 0.0
        outlier    | 4         | 0              | 0               | 2               | null           | 0.0
        odd_hour   | 3         | 1              | 0               | 1               | 1.0            | 0.5
        odd_hour   | 4         | 1              | 0               | 1               | 1.0            | 0.5
        odd_hour   | 5         | 2              | 0               | 0               | 1.0            | 1.0
        rapid_fire | 5         | 0              | 0               | 2               | null           | 0.0
        rapid_fire | 15        | 0              | 1               | 2               | 0.0            | 0.0
        rapid_fire | 30        | 0              | 1               | 2               | 0.0            | 0.0
        """,
    )


def test_fraud_rate_by_segment(run):
    assert_rows(
        run(fraud.fraud_rate_by_segment).withColumnRenamed(
            "flagged_customers", "owners"
        ),
        """
        region  | income_tier   | txn_count | outlier_count | odd_hour_count | rapid_fire_count | owners | flagged_pct
        null    | High Income   | 1         | 0             | 0              | 0                | 0      | 0.00
        ' hill' | High Income   | 4         | 1             | 2              | 1                | 1      | 100.00
        Hill    | Middle Income | 4         | 0             | 0              | 0                | 0      | 0.00
        """,
    )


def test_point_in_time_outliers(spark):
    """Use a baseline of ten debits (mean -10, stddev 1). Nine are too few, and same-timestamp rows are excluded."""
    baseline = [(1, f"2024-01-{day:02d}", -9 - 2 * (day % 2)) for day in range(1, 11)]
    short_baseline = [(2, timestamp, amount) for _, timestamp, amount in baseline[1:]]
    cases = [
        (1, "2024-02-01", -13),
        (1, "2024-02-01", "-13.01"),
        (1, "2024-02-01", "-6.99"),
        (2, "2024-02-01", -900),
    ]
    assert_rows(
        fraud_operators.point_in_time_outliers(
            ledger(spark, *cases, *baseline, *short_baseline)
        ),
        """
        transaction_id | prior_count | prior_avg | prior_stddev
        2              | 10          | -10.0     | 1.0
        3              | 10          | -10.0     | 1.0
        """,
    )


def test_dormant_account_debits(spark):
    """Flag a larger debit after 91 idle days, but not one after 90 days, of equal size or after a recent deposit."""
    cases = [
        (1, "2024-04-01", -6),
        (2, "2024-03-31", -6),
        (3, "2024-04-01", -5),
        (4, "2024-04-01", -6),
    ]
    history = [
        *((account_id, "2024-01-01 23:00", -5) for account_id in range(1, 5)),
        (4, "2024-03-01", 1),
    ]
    assert_rows(
        fraud_operators.dormant_account_debits(ledger(spark, *cases, *history)),
        """
        transaction_id | idle_days | largest_earlier_debit
        1              | 91        | 5.00
        """,
    )


def test_planted_anomaly_recall(spark):
    schema = schemas.build_schema(
        copy_no=schemas.ID, anomaly_kind=schemas.TEXT, **schemas.TRANSACTIONS.columns
    )
    rows = [
        *(
            (0, None, day, 1, f"2024-01-{day:02d} 12:00", -10, None, "purchase")
            for day in range(1, 12)
        ),
        (0, "large_amount", 20, 1, "2024-02-01 12:00", -5000, None, "purchase"),
        (0, "large_amount", 21, 2, "2024-02-01 12:00", -5000, None, "purchase"),
        *(
            (
                copy_no,
                "burst",
                22,
                3,
                f"2024-02-01 12:0{copy_no}",
                -100,
                None,
                "purchase",
            )
            for copy_no in range(4)
        ),
        (0, None, 23, 3, "2024-02-01 12:18:59", -100, None, "purchase"),
    ]
    recall_df = fraud_insight.planted_anomaly_recall(table(spark, schema, rows))
    assert recall_df.count() == 20
    assert_rows(
        recall_df.filter("caught_count > 0 OR rule = 'odd_hour_purchases'"),
        """
        anomaly_kind | rule               | case_count | caught_count | caught_share
        large_amount | amount_outliers    | 2          | 1            | 0.5
        large_amount | fraud_flags        | 2          | 1            | 0.5
        large_amount | odd_hour_purchases | 2          | 0            | 0.0
        odd_hour     | odd_hour_purchases | 0          | 0            | null
        burst        | rapid_fire_debits  | 1          | 1            | 1.0
        burst        | burst_clusters     | 1          | 1            | 1.0
        burst        | fraud_flags        | 1          | 1            | 1.0
        burst        | odd_hour_purchases | 1          | 0            | 0.0
        none         | rapid_fire_debits  | 12         | 1            | 0.083333
        none         | fraud_flags        | 12         | 1            | 0.083333
        none         | odd_hour_purchases | 12         | 0            | 0.0
        """,
    )


def test_tidy_customer_tiers(run):
    assert_rows(
        run(customers.tidy_customer_tiers),
        """
        customer_id | region  | tidy_region | income_tier
        1           | Hill    | Hill        | Middle Income
        2           | ' hill' | Hill        | Upper-Middle Income
        3           | null    | null        | null
        4           | Hill    | Hill        | Low Income
        """,
    )


def test_rfm_scores(run):
    assert_rows(
        run(customers.rfm_scores),
        """
        customer_id | days_since_last_txn | txn_count | total_spend | r_score | f_score | m_score
        1           | 60                  | 4         | 70.01       | 4       | 2       | 4
        2           | 89                  | 4         | 30.00       | 2       | 2       | 2
        3           | 120                 | 1         | 20.00       | 1       | 1       | 1
        """,
    )


def test_recency_migration(run):
    assert_rows(
        run(customers.recency_migration),
        """
        month   | from_segment | to_segment  | customer_count
        2024-01 | New          | Active      | 2
        2024-02 | New          | Active      | 1
        2024-02 | Active       | Active      | 1
        2024-02 | Active       | Cooling Off | 1
        2024-03 | Active       | Active      | 1
        2024-03 | Active       | Cooling Off | 1
        2024-03 | Cooling Off  | Cooling Off | 1
        2024-04 | Active       | Cooling Off | 1
        2024-04 | Cooling Off  | Cooling Off | 1
        2024-04 | Cooling Off  | Dormant     | 1
        """,
    )


def test_signup_cohort_activity(run):
    assert_rows(
        run(customers.signup_cohort_activity),
        """
        signup_year | month   | cohort_size | active_customers | active_pct | total_spend
        2020        | 2024-01 | 3           | 1                | 33.33      | 70.00
        2020        | 2024-02 | 3           | 1                | 33.33      | 30.00
        2020        | 2024-03 | 3           | 1                | 33.33      | 0.01
        2021        | 2024-01 | 1           | 1                | 100.00     | 20.00
        """,
    )


def test_category_spend_mix(run):
    assert_rows(
        run(customers.category_spend_mix),
        """
        income_tier   | merchant_category | debit_count | customer_count | total_spend | share_pct
        Middle Income | food              | 2           | 1              | 70.00       | 99.99
        Middle Income | null              | 1           | 1              | 0.01        | 0.01
        High Income   | ''                | 2           | 1              | 20.00       | 40.00
        High Income   | food              | 1           | 1              | 10.00       | 20.00
        High Income   | fuel              | 1           | 1              | 20.00       | 40.00
        """,
    )


def test_customer_risk_overview(run):
    overview_df = run(customers.customer_risk_overview)
    assert_rows(
        overview_df,
        """
        customer_id | account_count | txn_count | total_spend | flagged_count | card_debt | worst_risk_tier
        1           | 2             | 4         | 70.01       | 0             | 70.01     | High Risk
        2           | 1             | 4         | 30.00       | 4             | 0.00      | null
        3           | 1             | 1         | 20.00       | 0             | 20.00     | Low Risk
        4           | 0             | 0         | 0.00        | 0             | 0.00      | null
        """,
    )
    assert_rows(
        overview_df,
        """
        customer_id | loan_count | defaulted_loans | current_loan_amount
        1           | 2          | 1               | 300.00
        2           | 0          | 0               | 0.00
        3           | 1          | 0               | 0.00
        4           | 0          | 0               | 0.00
        """,
    )


def test_account_profiles(run):
    assert_rows(
        run(customers.account_profiles),
        """
        account_id | customer_id | account_type | credit_limit | income
        10         | 1           | credit       | 100.00       | 40000.00
        11         | 1           | checking     | null         | 40000.00
        20         | 2           | checking     | null         | 80000.50
        30         | 3           | credit       | 0.00         | null
        """,
    )


def test_credit_tier_history(run):
    assert_rows(
        run(risk.credit_tier_history),
        """
        month   | from_tier   | to_tier     | account_count | amount_owed
        2024-01 | New         | Medium Risk | 1             | 70.00
        2024-02 | Medium Risk | Medium Risk | 1             | 70.00
        2024-03 | Medium Risk | High Risk   | 1             | 70.01
        2024-04 | High Risk   | High Risk   | 1             | 70.01
        2024-01 | New         | Low Risk    | 1             | 20.00
        2024-02 | Low Risk    | Low Risk    | 1             | 20.00
        2024-03 | Low Risk    | Low Risk    | 1             | 20.00
        2024-04 | Low Risk    | Low Risk    | 1             | 20.00
        """,
    )


def test_loan_vintage_defaults(run):
    assert_rows(
        run(risk.loan_vintage_defaults).withColumnsRenamed(
            {"observed_rate": "observed", "expected_rate": "expected"}
        ),
        """
        vintage | income_tier   | total_loans | defaulted_loans | total_amount | defaulted_amount | observed | expected
        2024-Q1 | High Income   | 1           | 0               | 0.00         | 0.00             | 0.0      | null
        2024-Q2 | Middle Income | 2           | 1               | 1300.00      | 1000.00          | 0.5      | 0.07
        """,
    )


def test_loan_due_dates(run):
    assert_rows(
        run(risk.loan_due_dates),
        """
        loan_id | issue_date | due_date
        7       | 2024-01-31 | 2024-03-01
        8       | 2024-01-01 | 2024-12-26
        9       | null       | null
        10      | 2024-01-01 | null
        """,
    )


def test_pre_loan_cash_flow(run):
    assert_rows(
        run(risk.pre_loan_cash_flow),
        """
        loan_id | status    | txn_count | inflow | outflow | balance_at_issue
        1       | defaulted | 3         | 500.00 | 40.01   | 429.99
        2       | current   | 2         | 0.00   | 40.01   | 429.99
        3       | null      | 0         | 0.00   | 0.00    | 0.00
        4       | current   | 0         | 0.00   | 0.00    | 0.00
        """,
    )


def test_loan_book_runoff(run):
    """The unscored loan has payments of 25.38 on 1 May and 25.37 on 31 May."""
    short_names = [
        "month",
        "loans",
        "payment",
        "interest",
        "principal",
        "remaining",
        "loss",
        "unscored",
    ]
    assert_rows(
        run(risk.loan_book_runoff, date(2024, 4, 30)).toDF(*short_names),
        """
        month   | loans | payment | interest | principal | remaining | loss | unscored
        2024-05 | 2     | 150.75  | 0.75     | 150.00    | 200.00    | 5.0  | 50.75
        2024-06 | 1     | 100.00  | 0.00     | 100.00    | 100.00    | 5.0  | 0.00
        2024-07 | 1     | 100.00  | 0.00     | 100.00    | 0.00      | 5.0  | 0.00
        """,
        in_order=True,
    )
    may_row = run(risk.loan_book_runoff, date(2024, 5, 1)).first()
    assert (may_row.loan_count, str(may_row.total_payment)) == (2, "125.37")


def test_customer_tier_history(run):
    assert_rows(
        run(upkeep.customer_tier_history),
        """
        customer_id | version_no | region  | income_tier   | valid_from          | valid_to
        1           | 1          | Hill    | Middle Income | null                | 2024-01-31 23:59:59
        1           | 2          | Lake    | Middle Income | 2024-01-31 23:59:59 | 2024-03-01 00:00:01
        1           | 3          | null    | Middle Income | 2024-03-01 00:00:01 | null
        2           | 1          | ' hill' | High Income   | null                | null
        3           | 1          | null    | High Income   | null                | null
        4           | 1          | Hill    | Low Income    | null                | null
        7           | 1          | Hill    | Low Income    | 2024-05-01 00:00:00 | null
        """,
    )


def test_refresh_monthly_cash_flow(run):
    assert_rows(
        run(upkeep.refresh_monthly_cash_flow),
        """
        month   | txn_count | total_inflow | total_outflow | net_cash_flow | net_change
        null    | 1         | 5.00         | 0.00          | 5.00          | 0.00
        2024-01 | 3         | 0.00         | 90.00         | -90.00        | -500.00
        2024-02 | 5         | 450.00       | 30.00         | 420.00        | 450.00
        2024-03 | 0         | 0.00         | 0.00          | 0.00          | 0.01
        2024-04 | 1         | 0.00         | 7.00          | -7.00         | 0.00
        2024-06 | 1         | 0.00         | 1.00          | -1.00         | -1.00
        """,
    )


def test_bank_update_run(run):
    """The feed inserts transactions 20 and 21, but not the voided 22. Corrections update 4, void 3 and insert 12."""
    assert_rows(
        run(upkeep.bank_update_run),
        """
        stage  | output_name        | row_count | control_total
        table  | customers          | 5         | 170001.49
        table  | accounts           | 6         | 100.00
        table  | transactions       | 13        | 325.00
        table  | loans              | 8         | 1650.00
        report | fraud_flags        | 6         | -27.00
        report | customer_segments  | 3         | 121.00
        report | loan_default_rates | 3         | 5.00
        report | credit_utilization | 2         | 88.00
        report | monthly_cash_flow  | 6         | 325.00
        """,
    )


def test_stream_odd_hour_alerts(run):
    assert_rows(
        run(streams.stream_odd_hour_alerts),
        """
        transaction_id | amount | customer_id | txn_hour | fraud_flag
        20             | 3.00   | 1           | 4        | FLAGGED: Odd hour
        21             | -5.00  | null        | 1        | FLAGGED: Odd hour
        """,
    )


def test_stream_regional_cash_flow(run):
    assert_rows(
        run(streams.stream_regional_cash_flow),
        """
        region | flow_date  | txn_count | total_inflow | total_outflow | net_cash_flow
        null   | 2024-01-01 | 1         | 0.00         | 20.00         | -20.00
        Hill   | 2024-05-02 | 1         | 3.00         | 0.00          | 3.00
        """,
    )


def test_stream_frequency_recency(run):
    assert_rows(
        run(streams.stream_frequency_recency),
        """
        customer_id | txn_count | days_since_last_txn | frequency_segment | recency_segment
        null        | 1         | 31                  | Low Frequency     | Cooling Off
        1           | 5         | 30                  | Low Frequency     | Active
        2           | 4         | 121                 | Low Frequency     | Dormant
        3           | 1         | 152                 | Low Frequency     | Dormant
        """,
    )
