"""Default probability model trained on observed loan outcomes, as an alternative to the fixed formula."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.models.training import (
    FeatureSpec,
    FittedModel,
    ModelFolder,
    compute_classification_metrics,
    split,
)
from tallyhouse.operators.activity import join_customers

# Each feature is centred on a typical value, so filling a null with 0 imputes that value.
FEATURES = FeatureSpec(
    numeric={
        "rate": "interest_rate - 10",
        "income": "ln(income / 60000D)",
        "burden": "ln(loan_amount / 12000D) - coalesce(ln(income / 60000D), 0)",
    }
)


def build_loan_features(loans: DataFrame, customers: DataFrame) -> DataFrame:
    return join_customers(loans, customers, "loan_id", "income", how="left")


def score(model: FittedModel, loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Predict `default_prob` for each loan using a saved model."""
    predictions = FEATURES.predict(
        model, build_loan_features(loans, customers), "default_prob"
    )
    return predictions.select("loan_id", "default_prob")


def train_and_score(
    loans: DataFrame,
    customers: DataFrame,
    folder: ModelFolder,
    test_from: str = "2025-01-01",
) -> DataFrame:
    """Train on loans issued before `test_from`, score all loans, and evaluate on the remaining loans with a status."""
    labelled = build_loan_features(loans, customers).selectExpr(
        "*",
        "status = 'defaulted' AS label",
        split("status", f"issue_date < DATE '{test_from}'") + " AS split",
    )
    model = FEATURES.fit_probability(labelled.filter("split = 'train'"), "label")
    predictions = FEATURES.predict(model, labelled, "default_prob")
    scores = folder.scores.replace(
        predictions.select("loan_id", "split", "label", "default_prob")
    )
    folder.save(model)
    folder.report(
        compute_classification_metrics(
            scores.filter("split = 'test'"), "label", "default_prob"
        )
    )
    return scores
