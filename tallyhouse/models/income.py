"""Estimate income from account activity, for customers who would fall into the top tier because it is missing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.training import FeatureSpec, FittedModel, ModelFolder, split
from tallyhouse.sources.scratch import cached

_TYPICAL_INCOME = 60_000
_MAX_INCOME = 1e10

# Transaction kinds whose typical amount is predictive of income.
_TXN_KIND_CONDITIONS = {
    "deposit": "amount > 0 AND transaction_type = 'deposit'",
    "payment": "amount > 0 AND transaction_type = 'payment'",
    "debit": "amount < 0",
}

# Each kind's mean log amount is smoothed, so it carries more weight as the transaction count grows.
FEATURES = FeatureSpec(
    numeric={
        "has_limit": "log_limit IS NOT NULL",
        "limit": "log_limit",
        **{
            f"{kind}_evidence": f"{kind}_count / ({kind}_count + 2)"
            for kind in _TXN_KIND_CONDITIONS
        },
        **{
            f"{kind}_size": f"{kind}_log_sum / ({kind}_count + 2)"
            for kind in _TXN_KIND_CONDITIONS
        },
    },
    categorical=("region",),
)


def build_customer_features(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return every customer with their log maximum credit limit and per-kind transaction counts and log-amount sums."""
    sum_exprs = {
        **{
            f"{kind}_count": f"int({condition})"
            for kind, condition in _TXN_KIND_CONDITIONS.items()
        },
        **{
            f"{kind}_log_sum": f"if({condition}, ln(abs(amount)), NULL)"
            for kind, condition in _TXN_KIND_CONDITIONS.items()
        },
    }
    per_account = transactions.groupBy("account_id").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    per_customer = (
        accounts.join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.expr(
                "ln(max(credit_limit) FILTER (WHERE account_type = 'credit')) AS log_limit"
            ),
            *(F.expr(f"sum({name}) AS {name}") for name in sum_exprs),
        )
    )
    return customers.select("customer_id", "region", "income").join(
        per_customer, "customer_id", "left"
    )


def score(
    model: FittedModel,
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Predict `estimated_income` for each customer using a saved model."""
    features = build_customer_features(customers, accounts, transactions)
    return _predict_income(model, features).select("customer_id", "estimated_income")


def train_and_score(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    folder: ModelFolder,
) -> DataFrame:
    """Train on 80% of the known incomes, score all customers, and evaluate on the held-out 20%."""
    labelled = build_customer_features(customers, accounts, transactions).selectExpr(
        "*", split("income", "customer_id % 5 != 0") + " AS split"
    )
    with cached(labelled):
        train_df = labelled.filter("split = 'train' AND income > 0")
        model = FEATURES.fit_value(
            train_df, "ln(income)", prior=math.log(_TYPICAL_INCOME)
        )
        predictions = _predict_income(model, labelled).select(
            "customer_id", "split", "income", "estimated_income"
        )
        scores = folder.scores.replace(predictions)
    folder.save(model)
    metric_exprs = (
        "count(*) AS customers",
        "avg(abs(income - estimated_income)) AS mean_absolute_error",
    )
    folder.report(scores.filter("split = 'test'").selectExpr(*metric_exprs))
    return scores


def _predict_income(model: FittedModel, features: DataFrame) -> DataFrame:
    clamped_income = f"greatest(1D, least(exp(log_income), {_MAX_INCOME}D))"
    return FEATURES.predict(model, features, "log_income").selectExpr(
        "*", f"{clamped_income} AS estimated_income"
    )
