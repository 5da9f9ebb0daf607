"""Training, evaluation and scoring of machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    anomalies,
    clusters,
    dormancy,
    fraud_score,
    income,
    loan_default,
    outflow_forecast,
)
from tallyhouse.models.training import ModelFolder
from tallyhouse.sources.bank import DataFolder
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.stored import StoredTable


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on analyst labels and score every transaction."""
    bank = DataFolder(spark, data_dir)
    return fraud_score.train_and_score(
        bank.transactions,
        bank.fraud_reviews,
        _create_artifact_store(spark, "fraud_model"),
    )


def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on historical loan outcomes and predict each loan's default probability."""
    bank = DataFolder(spark, data_dir)
    return loan_default.train_and_score(
        bank.loans, bank.customers, _create_artifact_store(spark, "loan_model")
    )


def dormancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual dormancy over the ledger's last 91 days."""
    bank = DataFolder(spark, data_dir)
    artifact_store = _create_artifact_store(spark, "dormancy_model")
    return dormancy.train_and_score(
        bank.transactions, bank.accounts, bank.customers, artifact_store
    )


def income_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's income from their account data."""
    bank = DataFolder(spark, data_dir)
    return income.train_and_score(
        bank.customers,
        bank.accounts,
        bank.transactions,
        _create_artifact_store(spark, "income_model"),
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by purchase profile."""
    bank = DataFolder(spark, data_dir)
    profiles_df = clusters.purchase_profiles(
        bank.transactions, bank.accounts, bank.customers
    )
    return clusters.cluster_customers(
        profiles_df, StoredTable.scratch(spark, "cluster_profiles")
    )


def regional_outflow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily outflow per region over the ledger's last four weeks."""
    bank = DataFolder(spark, data_dir)
    return outflow_forecast.regional_outflow_forecast(
        bank.transactions, bank.accounts, bank.customers
    )


def unsupervised_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, hour, category and velocity are for its account."""
    bank = DataFolder(spark, data_dir)
    return anomalies.unsupervised_anomaly_scores(
        bank.transactions, bank.accounts, bank.customers
    )


def _create_artifact_store(spark: SparkSession, model_name: str) -> ModelFolder:
    return ModelFolder(spark, new_scratch_path(spark, model_name))
