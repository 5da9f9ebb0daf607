"""Customer segments and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import activity, fraud_insight, regions, sampling, segments
from tallyhouse.sources.bank import DataFolder


def income_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an income tier to each customer."""
    return segments.income_tiers(DataFolder(spark, data_dir).customers)


def tidy_customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's canonical region name and income tier, using contiguous tier ranges."""
    return regions.tidy_customer_tiers(DataFolder(spark, data_dir).customers)


def segment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers by region and income tier, with their average transaction count and spend."""
    tables = DataFolder(spark, data_dir)
    return segments.segment_activity(
        _load_customer_activity(tables), tables.customers
    ).orderBy("region", "income_tier")


def frequency_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's frequency and recency segments, sorted by descending transaction count."""
    segments_df = segments.frequency_recency(
        _load_customer_activity(DataFolder(spark, data_dir))
    )
    return segments_df.orderBy(F.desc("txn_count"), "customer_id")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one segment profile per active customer."""
    tables = DataFolder(spark, data_dir)
    return segments.customer_segments(_load_customer_activity(tables), tables.customers)


def customer_segments_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 segment profiles by customer id."""
    tables = DataFolder(spark, data_dir)
    return segments.customer_segments_preview(
        _load_customer_activity(tables), tables.customers
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary scores from 1 to 5."""
    tables = DataFolder(spark, data_dir)
    return segments.rfm_scores(_load_customer_activity(tables), tables.customers)


def recency_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly customer transitions between the Active, Cooling Off and Dormant segments."""
    tables = DataFolder(spark, data_dir)
    return segments.recency_migration(
        tables.transactions, tables.accounts, tables.customers
    )


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each signup-year cohort that is active in each month."""
    tables = DataFolder(spark, data_dir)
    return segments.signup_cohort_activity(
        tables.transactions, tables.accounts, tables.customers
    )


def category_spend_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each income tier's spend by merchant category."""
    tables = DataFolder(spark, data_dir)
    return segments.category_spend_mix(
        tables.transactions, tables.accounts, tables.customers
    )


def customer_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend, fraud flags, card debt and loans for each customer."""
    tables = DataFolder(spark, data_dir)
    return fraud_insight.customer_risk_overview(
        tables.transactions, tables.accounts, tables.customers, tables.loans
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each account with its owner's income."""
    tables = DataFolder(spark, data_dir)
    return activity.build_account_profiles(tables.accounts, tables.customers)


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 350 customers."""
    return sampling.sample_customers(DataFolder(spark, data_dir).customers)


def _load_customer_activity(tables: DataFolder) -> DataFrame:
    return activity.customer_activity(tables.transactions, tables.accounts)
