"""Customer segmentation by income, region, frequency, recency and spend.

`activity` arguments take the output of `activity.customer_activity`, so that several reports can share one
scan of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import bands, clock, money
from tallyhouse.operators.activity import (
    forward_fill_months,
    latest_transaction_date,
    join_account_owners,
)
from tallyhouse.operators.hot_keys import earlier, overall, with_window_measures
from tallyhouse.sources.scratch import materialize


def income_tiers(customers: DataFrame, contiguous: bool = False) -> DataFrame:
    """Assign an income tier to each customer. See `bands.income_tier` for `contiguous`."""
    tier_col = bands.income_tier(contiguous=contiguous).alias("income_tier")
    return customers.select("customer_id", "full_name", "region", "income", tier_col)


def segment_activity(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Count active customers by region and income tier, with their average transaction count and spend."""
    return (
        income_tiers(customers)
        .join(activity, "customer_id")
        .groupBy("region", "income_tier")
        .agg(
            F.expr("count(*) AS num_customers"),
            money.rounded_ratio("sum(txn_count)", "count(*)", 20, 1).alias(
                "avg_txn_count"
            ),
            money.rounded_ratio("sum(total_spend)", "count(*)", 22, 2).alias(
                "avg_total_spend"
            ),
        )
    )


def frequency_recency(activity: DataFrame) -> DataFrame:
    """Assign frequency and recency segments to each active customer."""
    return activity.select(
        "customer_id",
        "txn_count",
        "days_since_last_txn",
        bands.frequency_segment().alias("frequency_segment"),
        bands.recency_segment().alias("recency_segment"),
    )


def customer_segments(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one segment profile per active customer in `customers`."""
    return (
        income_tiers(customers)
        .join(
            activity.select(
                "customer_id", "txn_count", "total_spend", "days_since_last_txn"
            ),
            "customer_id",
        )
        .withColumn("frequency_segment", bands.frequency_segment())
    )


def customer_segments_preview(
    activity: DataFrame, customers: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the first `limit` segment profiles, ordered by customer id so that the preview is deterministic."""
    return customer_segments(activity, customers).orderBy("customer_id").limit(limit)


def rfm_scores(activity: DataFrame, customers: DataFrame, levels: int = 5) -> DataFrame:
    """Compute recency, frequency and monetary scores from 1 to `levels`, based on the share of customers ranked lower.

    Ties get the same score. The three rankings are exact and computed together, each sliced to avoid skew.
    """
    columns = ("customer_id", "days_since_last_txn", "txn_count", "total_spend")
    eligible_df = activity.filter("last_txn_at IS NOT NULL").join(
        customers, "customer_id", "left_semi"
    )
    metrics = {
        "r_score": "-days_since_last_txn",
        "f_score": "txn_count",
        "m_score": money.cents.sql("total_spend"),
    }
    unpivoted_df = materialize(
        eligible_df.select(*columns), "customer_activity"
    ).selectExpr(
        "*", f"posexplode(array({', '.join(metrics.values())})) AS (ranking, merit)"
    )
    ranked_df = with_window_measures(
        unpivoted_df,
        ["ranking"],
        "merit",
        "customer_id",
        worse=earlier("sum", "1"),
        everyone=overall("sum", "1"),
    )
    score_expr = f"int(1 + {levels} * coalesce(worse, 0) div everyone)"
    return ranked_df.groupBy(*columns).agg(
        *(
            F.expr(f"max(if(ranking = {index}, {score_expr}, NULL)) AS {name}")
            for index, name in enumerate(metrics)
        )
    )


def recency_migration(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count customer transitions between recency segments from one month end to the next."""
    active_months = (
        join_account_owners(
            transactions.filter("transaction_date IS NOT NULL"), accounts, customers
        )
        .groupBy("customer_id", clock.month_of().alias("month"))
        .agg(clock.day_of("max(transaction_date)").alias("last_active"))
    )
    return (
        forward_fill_months(
            active_months, "customer_id", latest_transaction_date(transactions)
        )
        .withColumn(
            "to_segment",
            bands.recency_segment("datediff(last_day(month), last_active)"),
        )
        .selectExpr(
            "*",
            "lag(to_segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY month) AS from_segment",
        )
        .groupBy("month", "from_segment", "to_segment")
        .agg(F.expr("count(*) AS customer_count"))
        .withColumn("month", clock.month_label())
    )


def signup_cohort_activity(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute monthly retention and spend for each signup-year cohort.

    Cohort size includes customers with no transactions, who do not appear in the activity segments.
    """
    cohorts_df = customers.filter("signup_date IS NOT NULL").withColumn(
        "signup_year", F.year("signup_date")
    )
    cohort_sizes = cohorts_df.groupBy("signup_year").agg(
        F.expr("count(*) AS cohort_size")
    )
    return (
        join_account_owners(
            transactions.filter("transaction_date IS NOT NULL"),
            accounts,
            cohorts_df,
            "signup_year",
        )
        .groupBy("signup_year", clock.month_of().alias("month"))
        .agg(
            F.expr("count(DISTINCT customer_id) AS active_customers"),
            money.outflow().alias("total_spend"),
        )
        .join(cohort_sizes, "signup_year")
        .withColumns(
            {
                "month": clock.month_label(),
                "active_pct": money.percentage("active_customers", "cohort_size"),
            }
        )
    )


def category_spend_mix(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Break down each income tier's spend by merchant category."""
    tier_col = bands.income_tier().alias("income_tier")
    spend_df = materialize(
        join_account_owners(
            transactions.filter("amount < 0"), accounts, customers, tier_col
        )
        .groupBy("income_tier", "merchant_category")
        .agg(
            F.expr("count(*) AS debit_count"),
            F.expr("count(DISTINCT customer_id) AS customer_count"),
            money.outflow().alias("total_spend"),
        ),
        "category_spend",
    )
    tier_totals = spend_df.groupBy("income_tier").agg(
        money.total("total_spend").alias("tier_spend")
    )
    joined_df = spend_df.join(F.broadcast(tier_totals), "income_tier")
    return joined_df.withColumn(
        "share_pct", money.percentage("total_spend", "tier_spend")
    ).drop("tier_spend")
