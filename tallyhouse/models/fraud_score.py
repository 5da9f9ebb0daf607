"""Supervised fraud scoring for transactions, trained on analyst verdicts and used to prioritize the review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.fraud_rules import SESSION_GAP_MINUTES, ODD_HOURS
from tallyhouse.models.training import (
    FeatureSpec,
    FittedModel,
    ModelFolder,
    compute_classification_metrics,
    split,
)
from tallyhouse.operators.fraud import with_account_window_measures
from tallyhouse.operators.fraud_insight import aggregate_review_verdicts
from tallyhouse.operators.hot_keys import earlier, later, overall, tied
from tallyhouse.sizing import repartitioned_join
from tallyhouse.sources.scratch import temporary

_AT_NIGHT = "int(txn_hour BETWEEN {} AND {})".format(*ODD_HOURS)
_IN_BURST = f"int(seconds_to_neighbour < {60 * SESSION_GAP_MINUTES})"

FEATURES = FeatureSpec(
    numeric={
        "is_debit": "log_size IS NOT NULL",
        "size": "log_size",
        "relative_size": "relative_size",
        **{
            f"relative_size_over_{knot}": f"greatest(relative_size - {knot}, 0)"
            for knot in (0, 1, 2)
        },
        "in_burst": _IN_BURST,
        "size_in_burst": f"{_IN_BURST} * log_size",
        "closeness": "greatest(ln(3600 / (60 + seconds_to_neighbour)), 0)",
        "at_night": _AT_NIGHT,
        "size_at_night": f"{_AT_NIGHT} * log_size",
        "around_night": "txn_hour IN ({} - 1, {} + 1)".format(*ODD_HOURS),
    },
    categorical=("merchant_category", "transaction_type"),
)


def build_transaction_features(
    transactions: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Build transaction features, including a debit's log amount relative to the account mean and time to the nearest debit.

    If `labels` is given, it must have at most one row per transaction, and the output includes its `label` column.
    """
    log_amount = "if(amount < 0, ln(1 - double(amount)), NULL)"
    debit_time = "if(amount < 0, transaction_date, NULL)"
    labelled = (
        transactions
        if labels is None
        else repartitioned_join(transactions, labels, ["transaction_id"], "left")
    )
    history = with_account_window_measures(
        labelled,
        source=transactions,
        size_total=overall("sum", log_amount),
        debit_count=overall("sum", "int(amount < 0)"),
        previous_at=earlier("max", debit_time),
        tied_debits=tied("sum", "int(amount < 0)"),
        next_at=later("min", debit_time),
    )
    nearest_debit_gap = "if(tied_debits > 1, 0, bigint(least(transaction_date - previous_at, next_at - transaction_date)))"
    return history.selectExpr(
        "transaction_id",
        "transaction_date",
        *([] if labels is None else ["label"]),
        *FEATURES.categorical,
        "hour(transaction_date) AS txn_hour",
        f"{log_amount} AS log_size",
        f"{log_amount} - try_divide(size_total, debit_count) AS relative_size",
        f"if(account_id IS NOT NULL AND {debit_time} IS NOT NULL, {nearest_debit_gap}, NULL) AS seconds_to_neighbour",
    )


def score(model: FittedModel, transactions: DataFrame) -> DataFrame:
    """Use a saved model to compute a `fraud_score` for each transaction."""
    scored = FEATURES.predict(
        model, build_transaction_features(transactions), "fraud_score"
    )
    return scored.select("transaction_id", "fraud_score")


def train_and_score(
    transactions: DataFrame,
    reviews: DataFrame,
    folder: ModelFolder,
    test_from: str = "2025-07-01",
) -> DataFrame:
    """Train on reviewed transactions dated before `test_from`, score all transactions, and evaluate on the other reviews.

    The labels grow with the transactions table, so they are joined before feature columns widen the rows. Account
    history features are then computed once and reused for both training and scoring.
    """
    labels = aggregate_review_verdicts(reviews).withColumnRenamed("is_fraud", "label")
    features = (
        build_transaction_features(transactions, labels)
        .selectExpr(
            "*",
            split("label", f"transaction_date < TIMESTAMP_NTZ '{test_from}'")
            + " AS split",
        )
        .drop("transaction_date")
    )
    with temporary(features, "described_transactions") as dataset:
        model = FEATURES.fit_probability(dataset.filter("split = 'train'"), "label")
        scored = FEATURES.predict(model, dataset, "fraud_score")
        scores = folder.scores.replace(
            scored.select("transaction_id", "split", "label", "fraud_score")
        )
    folder.save(model)
    folder.report(
        compute_classification_metrics(
            scores.filter("split = 'test'"), "label", "fraud_score"
        )
    )
    return scores
