"""Fraud rule evaluation, and fraud flag summaries by account, customer and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import bands, fraud_rules, money
from tallyhouse.operators.bursts import burst_clusters
from tallyhouse.operators.fraud import label_transactions, with_debit_history
from tallyhouse.operators.sampling import ANOMALY_KINDS

_LABEL_COUNTS = {
    "outlier_count": fraud_rules.OUTLIER,
    "odd_hour_count": fraud_rules.ODD_HOUR,
    "rapid_fire_count": fraud_rules.RAPID_FIRE,
}


def aggregate_review_verdicts(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed transaction, with `is_fraud` true if any review marked it as fraud."""
    return reviews.groupBy("transaction_id").agg(
        F.expr("bool_or(is_fraud) AS is_fraud")
    )


def fraud_rule_backtest(
    transactions: DataFrame,
    reviews: DataFrame,
    sigmas: tuple[int, ...] = (2, 3, 4),
    end_hours: tuple[int, ...] = (3, 4, 5),
    gap_minutes: tuple[int, ...] = (5, 15, 30),
) -> DataFrame:
    """Compute precision and recall for each rule and threshold over the transactions that analysts reviewed.

    The rules use the full transaction history, and all thresholds are evaluated in a single pass.
    """
    start_hour = fraud_rules.ODD_HOURS[0]
    rule_variants = [
        *(
            ("outlier", threshold, fraud_rules.is_outlying_debit.sql(threshold))
            for threshold in sigmas
        ),
        *(
            (
                "odd_hour",
                threshold,
                fraud_rules.is_odd_hour.sql((start_hour, threshold)),
            )
            for threshold in end_hours
        ),
        *(
            ("rapid_fire", threshold, fraud_rules.is_rapid_fire.sql(threshold))
            for threshold in gap_minutes
        ),
    ]
    counts_sql = ", ".join(
        f"struct('{rule}' AS rule, {threshold} AS threshold, count_if({condition}) AS flagged,"
        f" count_if(is_fraud AND {condition}) AS caught, count_if(is_fraud) AS frauds)"
        for rule, threshold, condition in rule_variants
    )
    return (
        with_debit_history(transactions)
        .join(aggregate_review_verdicts(reviews), "transaction_id")
        .agg(F.expr(f"array({counts_sql}) AS trials"))
        .select(F.inline("trials"))
        .selectExpr(
            "rule",
            "threshold",
            "caught AS true_positives",
            "flagged - caught AS false_positives",
            "frauds - caught AS false_negatives",
            "try_divide(caught, flagged) AS rule_precision",
            "try_divide(caught, frauds) AS rule_recall",
        )
    )


def planted_anomaly_recall(transactions: DataFrame) -> DataFrame:
    """Compute each rule's recall per injected anomaly kind; for 'none', the share of unmodified transactions flagged.

    `transactions` is the output of `inject_anomalies`. The rules run on all rows and do not use `anomaly_kind`. The
    copies in a burst count as one case, which is detected if any of them is flagged.
    """
    labeled = transactions.fillna("none", "anomaly_kind")
    rules = {
        "amount_outliers": fraud_rules.is_outlying_debit.sql(),
        "odd_hour_purchases": fraud_rules.is_odd_hour.sql(),
        "rapid_fire_debits": fraud_rules.is_rapid_fire.sql(),
        "fraud_flags": f"{fraud_rules.dashboard_label.sql()} IS NOT NULL",
    }
    matches_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    flagged = with_debit_history(labeled).selectExpr(
        "transaction_id", "anomaly_kind", f"explode(array({matches_sql})) AS rule"
    )
    clustered = burst_clusters(labeled, carried=["anomaly_kind"]).withColumn(
        "rule", F.lit("burst_clusters")
    )
    detected = (
        flagged.dropna()
        .unionByName(clustered.select(*flagged.columns))
        .distinct()
        .withColumn("caught", F.lit(1))
    )

    all_kinds = transactions.sparkSession.range(1).select(
        F.explode(F.lit([*ANOMALY_KINDS, "none"])).alias("anomaly_kind")
    )
    case_counts = (
        labeled.groupBy("anomaly_kind")
        .agg(F.expr("count_if(copy_no = 0) AS cases"))
        .unionByName(all_kinds, allowMissingColumns=True)
        .withColumn("rule", F.explode(F.lit([*rules, "burst_clusters"])))
    )
    return (
        case_counts.unionByName(detected, allowMissingColumns=True)
        .groupBy("anomaly_kind", "rule")
        .agg(
            F.expr("coalesce(sum(cases), 0) AS case_count"),
            F.expr("count(caught) AS caught_count"),
        )
        .withColumn("caught_share", F.expr("try_divide(caught_count, case_count)"))
    )


def aggregate_account_flags(transactions: DataFrame) -> DataFrame:
    """Return each account's transaction count, spend, balance and count per dashboard label."""
    return (
        label_transactions(transactions)
        .groupBy("account_id")
        .agg(
            F.expr("count(*) AS txn_count"),
            money.outflow().alias("total_spend"),
            money.total("amount").alias("balance"),
            F.expr("count(fraud_flag) AS flagged_count"),
            *(
                F.expr(f"count_if(fraud_flag = '{label}') AS {name}")
                for name, label in _LABEL_COUNTS.items()
            ),
        )
    )


def fraud_rate_by_segment(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate the fraud dashboard by the account owner's region and income tier."""
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ("txn_count", *_LABEL_COUNTS)
    ]
    return (
        aggregate_account_flags(transactions)
        .join(accounts, "account_id")
        .groupBy("customer_id")
        .agg(*sum_exprs, F.expr("sum(flagged_count) AS flagged_count"))
        .join(customers, "customer_id")
        .groupBy("region", bands.income_tier().alias("income_tier"))
        .agg(
            *sum_exprs,
            F.expr("count_if(flagged_count > 0) AS flagged_customers"),
            money.percentage("sum(flagged_count)", "sum(txn_count)").alias(
                "flagged_pct"
            ),
        )
    )


def customer_risk_overview(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame, loans: DataFrame
) -> DataFrame:
    """Summarize spend, fraud flags, card debt and loans for every customer, including inactive ones.

    Accounts and loans are each aggregated per customer before the join to avoid double counting from fan-out.
    """
    owed_sql = "if(account_type = 'credit' AND balance < 0, -balance, NULL)"
    tiers_sql = ", ".join(map(repr, bands.RISK_TIERS))
    severity_sql = f"if(owed > 0, int(array_position(array({tiers_sql}), {bands.risk_tier.sql('owed')})), NULL)"
    account_summary = (
        accounts.join(aggregate_account_flags(transactions), "account_id", "left")
        .withColumn("owed", F.expr(owed_sql))
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS account_count"),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("txn_count", "total_spend", "flagged_count", "owed")
            ),
            F.expr(f"elt(max({severity_sql}), {tiers_sql}) AS worst_risk_tier"),
        )
    )
    loan_summary = loans.groupBy("customer_id").agg(
        F.expr("count(*) AS loan_count"),
        F.expr("count_if(status = 'defaulted') AS defaulted_loans"),
        F.expr(
            "sum(loan_amount) FILTER (WHERE status = 'current') AS current_loan_amount"
        ),
    )
    return (
        customers.join(account_summary, "customer_id", "left")
        .join(loan_summary, "customer_id", "left")
        .fillna(
            0,
            [
                "account_count",
                "txn_count",
                "flagged_count",
                "loan_count",
                "defaulted_loans",
            ],
        )
        .select(
            "customer_id",
            "region",
            "account_count",
            "txn_count",
            money.or_zero("total_spend").alias("total_spend"),
            "flagged_count",
            money.or_zero("owed").alias("card_debt"),
            "worst_risk_tier",
            "loan_count",
            "defaulted_loans",
            money.or_zero("current_loan_amount").alias("current_loan_amount"),
        )
    )
