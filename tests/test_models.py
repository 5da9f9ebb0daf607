"""Tests for model accuracy on holdout data and for leakage of holdout data into training."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import (
    anomalies,
    clusters,
    dormancy,
    fraud_score,
    income,
    loan_default,
)
from tallyhouse.models.outflow_forecast import regional_outflow_forecast
from tallyhouse.models.training import FeatureSpec, ModelFolder
from tallyhouse.operators.fraud_insight import aggregate_review_verdicts
from tallyhouse.plans.plain_sql import statement
from tallyhouse.sources.bank import DataFolder
from tallyhouse.sources.stored import StoredTable
from tests.comparison import query
from tests.rows import ledger

OWNED_TRANSACTIONS_SQL = f"({statement('owned_transactions')})"


@pytest.fixture(scope="module")
def bank(spark, medium_dir):
    return DataFolder(spark, medium_dir)


@pytest.fixture
def folders(spark, tmp_path):
    return ModelFolder(spark, tmp_path / "first"), ModelFolder(
        spark, tmp_path / "second"
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def collect_scores_by_key(scores) -> dict:
    return {row[0]: row[-1] for row in scores.collect()}


def test_fraud_score(bank, folders):
    scores = fraud_score.train_and_score(
        bank.transactions, bank.fraud_reviews, folders[0]
    )
    assert (
        scores.where("fraud_score BETWEEN 0 AND 1").count() == bank.transactions.count()
    )
    debit_sizes = bank.transactions.selectExpr(
        "transaction_id", "double(greatest(-amount, 0)) AS size"
    )
    test_pdf = (
        scores.where("split = 'test'").join(debit_sizes, "transaction_id").toPandas()
    )
    auc = area_under_roc(test_pdf.fraud_score, test_pdf.label)
    assert auc > max(0.88, area_under_roc(test_pdf["size"], test_pdf.label))
    assert folders[0].quality.read().first().area_under_roc == pytest.approx(auc)

    train_reviews = bank.fraud_reviews.join(
        scores.where("split = 'train'"), "transaction_id", "left_semi"
    )
    fraud_score.train_and_score(bank.transactions, train_reviews, folders[1])
    assert collect_scores_by_key(
        fraud_score.score(folders[1].load(), bank.transactions)
    ) == pytest.approx(collect_scores_by_key(scores), abs=1e-9)


def test_loan_default_model(bank, folders):
    scores = loan_default.train_and_score(bank.loans, bank.customers, folders[0])
    test_pdf, train_pdf = (
        scores.where(F.col("split") == split).toPandas() for split in ("test", "train")
    )
    assert area_under_roc(test_pdf.default_prob, test_pdf.label) > 0.72
    assert train_pdf.default_prob.mean() == pytest.approx(
        train_pdf.label.mean(), abs=0.01
    )

    masked_loans = bank.loans.withColumn(
        "status", F.expr("if(issue_date < '2025-01-01', status, 'defaulted')")
    )
    loan_default.train_and_score(masked_loans, bank.customers, folders[1])
    rescored = loan_default.score(folders[1].load(), bank.loans, bank.customers)
    assert collect_scores_by_key(rescored) == pytest.approx(
        collect_scores_by_key(scores), abs=1e-9
    )


@pytest.mark.parametrize(
    "status, expected", [("NULL", 0.5), ("'paid'", 0), ("'defaulted'", 1)]
)
def test_model_scores_with_single_class_or_null_labels(
    spark, awkward_dir, folders, status, expected
):
    edge_case_data = DataFolder(spark, awkward_dir)
    loans = edge_case_data.loans.withColumn("status", F.expr(f"string({status})"))
    probabilities = collect_scores_by_key(
        loan_default.train_and_score(loans, edge_case_data.customers, folders[0])
    )
    assert list(probabilities.values()) == pytest.approx(
        [expected] * loans.count(), abs=0.03
    )


def test_dormancy_model(bank, folders):
    dimensions = bank.accounts, bank.customers
    scores = dormancy.train_and_score(bank.transactions, *dimensions, folders[0])
    ((cutoff,),) = query(
        bank.path, "SELECT max(transaction_date)::DATE - 91 FROM bank_transactions"
    )
    expected_labels = query(
        bank.path,
        f"SELECT customer_id, max(transaction_date)::DATE <= '{cutoff}' FROM {OWNED_TRANSACTIONS_SQL}"
        f" GROUP BY 1 HAVING min(transaction_date)::DATE <= '{cutoff}'",
    )
    assert collect_scores_by_key(scores.drop("dormancy_prob")) == dict(expected_labels)
    scores_pdf = scores.toPandas()
    assert area_under_roc(scores_pdf.dormancy_prob, scores_pdf.went_dormant) > 0.85
    assert (
        (scores_pdf.dormancy_prob - scores_pdf.went_dormant) ** 2
    ).mean() < 0.7 * scores_pdf.went_dormant.var(ddof=0)

    as_of_cutoff = bank.transactions.where(f"date(transaction_date) <= '{cutoff}'")
    assert collect_scores_by_key(
        dormancy.score(folders[0].load(), as_of_cutoff, *dimensions)
    ) == pytest.approx(collect_scores_by_key(scores), abs=1e-9)


def test_income_estimates(bank, folders):
    activity_tables = bank.accounts, bank.transactions
    scores = income.train_and_score(bank.customers, *activity_tables, folders[0])
    assert scores.where("estimated_income > 0").count() == bank.customers.count()
    pdf = scores.withColumn("income", F.expr("double(income)")).toPandas()
    test_pdf = pdf[pdf.split == "test"]
    median = pdf[pdf.split == "train"].income.median()
    assert (test_pdf.income - test_pdf.estimated_income).abs().mean() < 0.8 * (
        test_pdf.income - median
    ).abs().mean()

    masked_customers = bank.customers.withColumn(
        "income", F.expr("if(customer_id % 5 = 0, NULL, income)")
    )
    income.train_and_score(masked_customers, *activity_tables, folders[1])
    assert collect_scores_by_key(
        income.score(folders[1].load(), masked_customers, *activity_tables)
    ) == pytest.approx(collect_scores_by_key(scores))


def test_customer_clusters(bank, tmp_path):
    centroid_table = StoredTable(bank.spark, str(tmp_path))
    profiles = clusters.purchase_profiles(
        bank.transactions, bank.accounts, bank.customers
    )
    assignments = (
        clusters.cluster_customers(profiles, centroid_table)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )

    purchases_sql = f"SELECT customer_id, merchant_category FROM {OWNED_TRANSACTIONS_SQL} WHERE transaction_type = 'purchase'"
    purchases = pd.DataFrame(query(bank.path, purchases_sql)).dropna()
    counts = pd.crosstab(purchases[0], purchases[1])
    shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = shares.groupby(assignments.cluster_no).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert assignments.purchase_count.to_dict() == counts.sum(axis=1).to_dict()
    assert list(assignments.cluster_no.value_counts().index) == [0, 1, 2, 3]
    assert assignments.sq_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(assignments)), assignments.cluster_no]
    )
    assert (distances.argmin(axis=1) == assignments.cluster_no).mean() > 0.98
    assert (
        assignments.sq_distance.sum()
        < 0.62 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    for row in centroid_table.read().collect():
        assert row.mean_share == pytest.approx(
            centroids.loc[row.cluster_no, row.merchant_category]
        )


@pytest.mark.parametrize("tastes", [1, 2, 4])
def test_each_distinct_profile_gets_own_cluster_up_to_k(spark, tmp_path, tastes):
    """The input is heavily skewed: nearly all customers purchase from the same category."""
    category_expr = f"string(if(id < {tastes}, id, 0)) AS merchant_category"
    profiles = spark.range(200).selectExpr(
        "id AS customer_id", "1L AS purchase_count", category_expr, "1D AS share"
    )
    assignments = clusters.cluster_customers(
        profiles, StoredTable(spark, str(tmp_path))
    ).collect()
    assert {(row.cluster_no, row.sq_distance) for row in assignments} == {
        (cluster_no, 0) for cluster_no in range(tastes)
    }


@pytest.mark.parametrize("tastes, common_categories", [(4, 1100), (1, 300)])
def test_clustering_distinguishes_profiles_by_rarest_category(
    spark, tmp_path, tastes, common_categories
):
    profiles = spark.range(40).selectExpr(
        "id AS customer_id",
        f"{common_categories + 1}L AS purchase_count",
        f"explode(cast(array_append(sequence(1, {common_categories}), -int(id % {tastes})) AS array<string>))"
        " AS merchant_category",
        f"1D / {common_categories + 1} AS share",
    )
    assignments = clusters.cluster_customers(
        profiles, StoredTable(spark, str(tmp_path))
    ).collect()
    assert sorted(row.cluster_no for row in assignments) == sorted(
        list(range(tastes)) * (40 // tastes)
    )
    assert max(row.sq_distance for row in assignments) < 1e-12


def test_exact_iterations_separate_profiles_with_hash_collisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(clusters, "HASHED_AXES", 1)
    category_expr = "string(id % 3) AS merchant_category"
    profiles = spark.range(30).selectExpr(
        "id AS customer_id", "1L AS purchase_count", category_expr, "1D AS share"
    )
    assignments = clusters.cluster_customers(
        profiles, StoredTable(spark, str(tmp_path))
    ).collect()
    assert {(row.cluster_no, row.sq_distance) for row in assignments} == {
        (0, 0),
        (1, 0),
        (2, 0),
    }


def test_rare_category_in_high_cardinality_feature_affects_score(spark, folders):
    common_df = spark.range(30_000).selectExpr(
        "id", "string(id % 1500) AS kind", "id % 10 = 0 AS outcome"
    )
    train_df = common_df.union(spark.range(-10, 0).selectExpr("id", "'rare'", "true"))
    features = FeatureSpec(numeric={}, categorical=("kind",))
    folders[0].save(features.fit_probability(train_df, "outcome"))
    probabilities = collect_scores_by_key(
        features.predict(
            folders[0].load(),
            spark.sql("VALUES 'rare', 'unseen', '1' t(kind)"),
            "chance",
        )
    )
    assert probabilities["rare"] - 0.02 > probabilities["unseen"] > probabilities["1"]


def test_outflow_forecast_beats_seasonal_naive_baseline(bank):
    dimensions = bank.accounts, bank.customers
    rows = regional_outflow_forecast(bank.transactions, *dimensions).collect()
    daily_sql = f"SELECT region, transaction_date::DATE, -sum(amount) FROM {OWNED_TRANSACTIONS_SQL} WHERE amount < 0 GROUP BY 1, 2"
    actual = defaultdict(
        int,
        {
            (region, day): outflow
            for region, day, outflow in query(bank.path, daily_sql)
            if day
        },
    )
    start = min(row.flow_date for row in rows)
    assert len(rows) == 28 * len({region for region, day in actual if day < start})

    model_error = naive_error = 0
    for region, day, outflow, forecast in rows:
        assert outflow == actual[region, day]
        model_error += abs(forecast - float(outflow))
        naive_error += abs(
            actual[region, start + timedelta((day - start).days % 7 - 7)] - outflow
        )
    assert model_error < naive_error

    masked_transactions = bank.transactions.withColumn(
        "amount", F.expr(f"if(date(transaction_date) >= '{start}', -7, amount)")
    )
    masked_forecast = regional_outflow_forecast(
        masked_transactions, *dimensions
    ).collect()
    assert {row[:2]: row[3] for row in masked_forecast} == pytest.approx(
        {row[:2]: row[3] for row in rows}
    )
    future_forecast = regional_outflow_forecast(
        bank.transactions, *dimensions, backtest=False
    )
    assert future_forecast.agg(
        F.min("flow_date"), F.count("actual_outflow")
    ).first() == (start + timedelta(28), 0)


def test_anomaly_scores_detect_fraud_without_labels(bank):
    scores = anomalies.unsupervised_anomaly_scores(
        bank.transactions, bank.accounts, bank.customers
    )
    pdf = scores.join(
        aggregate_review_verdicts(bank.fraud_reviews), "transaction_id", "left"
    ).toPandas()
    assert len(pdf) == bank.transactions.count()
    assert pdf.anomaly_score.between(0, 1000).all()
    reviewed = pdf.dropna(subset="is_fraud")
    assert area_under_roc(reviewed.anomaly_score, reviewed.is_fraud) > 0.8


def test_anomaly_scores_use_per_account_baseline(spark, bank):
    usual_hours = {1: "02:00", 2: "14:00"}
    history = [
        (account, f"2024-05-{day:02d} {usual_hours[account]}", -20)
        for account in (1, 2)
        for day in range(1, 30)
    ]
    latest = [
        (1, "2024-06-01 02:00", -20),
        (2, "2024-06-01 02:00", -20),
        (2, "2024-06-02 14:00", -9000),
    ]
    transactions = ledger(spark, *latest, *history)
    scores = anomalies.unsupervised_anomaly_scores(
        transactions, bank.accounts.limit(0), bank.customers
    )
    typical_txn, hour_anomaly, amount_anomaly = scores.orderBy("transaction_id").take(3)
    assert typical_txn.hour_surprise < 0.2 < 2 < hour_anomaly.hour_surprise
    assert (hour_anomaly.main_reason, amount_anomaly.main_reason) == ("hour", "amount")
