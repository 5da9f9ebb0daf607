"""Predict which customers are about to become dormant, so that the bank can contact them in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clock
from tallyhouse.functions.bands import COOLING_OFF_DAYS
from tallyhouse.models.training import (
    FeatureSpec,
    FittedModel,
    ModelFolder,
    compute_classification_metrics,
)
from tallyhouse.operators.activity import latest_transaction_date, join_account_owners
from tallyhouse.sizing import repartition_by_hash
from tallyhouse.sources.scratch import cached

# A customer is Dormant after this many days without a transaction.
HORIZON_DAYS = COOLING_OFF_DAYS + 1
_RECENT_DAYS = (30, 91, 365)

_TXN_RATE = "(txn_count / (tenure_days - idle_days + 30))"

FEATURES = FeatureSpec(
    numeric={
        "idle": "log1p(idle_days)",
        "idle_days": f"least(idle_days, {2 * HORIZON_DAYS})",
        "tenure": "log1p(tenure_days)",
        "pace": f"ln({_TXN_RATE})",
        # Expected number of transactions during the idle period, given the customer's historical rate.
        "missed": f"log1p({_TXN_RATE} * idle_days)",
        "missed_count": f"least({_TXN_RATE} * idle_days, 12)",
        **{f"recent_{days}": f"log1p(recent_{days})" for days in _RECENT_DAYS},
    }
)


def build_customer_features(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    days_back: tuple[int, ...],
) -> DataFrame:
    """Build point-in-time customer features and the `went_dormant` label at each cutoff in `days_back`.

    Cutoffs are measured in days before the latest transaction date and are all computed in one pass. Rows are
    aggregated by account and then by customer, with a bounded amount of data per task in both stages. A single
    aggregation by customer would use the session's fixed shuffle partition count regardless of data volume.
    """
    dated_txns = transactions.filter("transaction_date IS NOT NULL")
    txn_days = dated_txns.select(
        "transaction_id", "account_id", clock.day_of().alias("day")
    )
    per_account = (
        join_account_owners(txn_days, accounts, customers, gathered=True)
        .withColumn(
            "from_end", F.datediff(latest_transaction_date(transactions), "day")
        )
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, days_back))})) AS days_back"
        )
        .selectExpr("*", "from_end - days_back AS age")
        .groupBy("account_id", "_salt", "customer_id", "days_back")
        .agg(
            F.expr("count_if(age >= 0) AS txn_count"),
            F.expr("min(if(age >= 0, age, NULL)) AS idle_days"),
            F.expr("max(age) AS tenure_days"),
            *(
                F.expr(f"count_if(age >= 0 AND age < {days}) AS recent_{days}")
                for days in _RECENT_DAYS
            ),
            F.expr(f"count_if(age BETWEEN -{HORIZON_DAYS} AND -1) = 0 AS went_dormant"),
        )
    )
    return (
        repartition_by_hash(per_account, "customer_id", "days_back")
        .groupBy("customer_id", "days_back")
        .agg(
            F.expr("sum(txn_count) AS txn_count"),
            F.expr("min(idle_days) AS idle_days"),
            F.expr("max(tenure_days) AS tenure_days"),
            *(F.expr(f"sum(recent_{days}) AS recent_{days}") for days in _RECENT_DAYS),
            F.expr("bool_and(went_dormant) AS went_dormant"),
        )
        .filter("txn_count > 0")
    )


def score(
    model: FittedModel,
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Use a saved model to predict each customer's probability of no activity in the 91 days after the data ends."""
    current_features = build_customer_features(
        transactions, accounts, customers, days_back=(0,)
    )
    return FEATURES.predict(model, current_features, "dormancy_prob").select(
        "customer_id", "dormancy_prob"
    )


def train_and_score(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    folder: ModelFolder,
) -> DataFrame:
    """Train on labels from the second-to-last 91-day period, then score and evaluate on the last 91 days as a holdout."""
    test_days_back = HORIZON_DAYS
    train_days_back = 2 * HORIZON_DAYS
    with cached(
        build_customer_features(
            transactions, accounts, customers, (test_days_back, train_days_back)
        )
    ) as snapshots:
        model = FEATURES.fit_probability(
            snapshots.filter(f"days_back = {train_days_back}"), "went_dormant"
        )
        scored = FEATURES.predict(
            model, snapshots.filter(f"days_back = {test_days_back}"), "dormancy_prob"
        )
        scores = folder.scores.replace(
            scored.select("customer_id", "went_dormant", "dormancy_prob")
        )
    folder.save(model)
    folder.report(
        compute_classification_metrics(scores, "went_dormant", "dormancy_prob")
    )
    return scores
