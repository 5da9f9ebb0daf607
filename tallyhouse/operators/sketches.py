"""Approximate aggregations using mergeable sketches, for queries whose exact result needs a full sort or shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clock, money
from tallyhouse.functions.search import count_while
from tallyhouse.operators.activity import join_account_owners
from tallyhouse.operators.hot_keys import skew_join
from tallyhouse.operators.ledger import customer_spend
from tallyhouse.sources.scratch import materialize

# 2^14 HyperLogLog buckets: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Number of intermediate tasks that merge per-partition sketches before the final merge.
_MERGE_TASKS = 256


def build_daily_customer_sketches(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of active customers for each region and day.

    Sketches merge with `hll_union_agg`, so the stored table can serve any date range without rescanning the ledger.
    """
    return (
        join_account_owners(
            transactions.filter("transaction_date IS NOT NULL"),
            accounts,
            customers,
            "region",
        )
        .groupBy("region", clock.day_of().alias("activity_date"))
        .agg(
            F.expr("count(*) AS txn_count"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def approx_active_customers(daily_sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate daily and trailing-`days` active customers for each row from `build_daily_customer_sketches`."""
    trailing_window = (
        f"OVER (PARTITION BY region ORDER BY activity_date RANGE {days - 1} PRECEDING)"
    )
    return daily_sketches.selectExpr(
        "region",
        "activity_date",
        "txn_count",
        "hll_sketch_estimate(customers) AS active_1d",
        f"hll_sketch_estimate(hll_union_agg(customers) {trailing_window}) AS active_{days}d",
    )


def approx_spend_quantiles(
    transactions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate debit amount percentiles per merchant category. Results are observed amounts, not interpolated."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_col = F.percentile_approx(
        money.cents("-amount"), fractions, _QUANTILE_ACCURACY
    )
    return (
        transactions.filter("amount < 0")
        .groupBy("merchant_category")
        .agg(F.expr("count(*) AS debit_count"), quantiles_col.alias("sizes"))
        .withColumns(
            {
                f"p{pct}": money.from_cents(f"sizes[{index}]")
                for index, pct in enumerate(percentiles)
            }
        )
        .drop("sizes")
    )


def approx_busiest_accounts(
    transactions: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: every account with at least `min_share` of transactions, and none with under half that.

    A frequent-items sketch tracking k items has an error of at most 3.5 / k of the row count, so k is chosen to keep
    the error under a quarter of `min_share`. Only sketches are shuffled, regardless of the number of accounts.
    """
    max_tracked = math.ceil(14 / min_share)
    return (
        transactions.filter("account_id IS NOT NULL")
        .selectExpr(
            "account_id", f"spark_partition_id() % {_MERGE_TASKS} AS merge_task"
        )
        .groupBy("merge_task")
        .agg(
            F.expr(f"approx_top_k_accumulate(account_id, {max_tracked}) AS sketch"),
            F.expr("count(*) AS seen"),
        )
        # Group by a constant because a global aggregate fails on empty input, when there are no sketches to merge.
        .groupBy(F.lit("ledger"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.expr("sum(seen) AS total_txn_count"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_tracked}))", "total_txn_count"
        )
        .filter(f"count >= {0.75 * min_share}D * total_txn_count")
        .selectExpr("item AS account_id", "count AS est_txn_count", "total_txn_count")
    )


def approx_regional_spend_percentile(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame, steps: int = 256
) -> DataFrame:
    """Estimate each active customer's regional spend percentile, from 0 to 1, to within about 1 / `steps`.

    To avoid a sort, each customer's spend is looked up in an array of `steps` approximate quantiles for their region.
    """
    spend_df = materialize(
        customer_spend(transactions, accounts, customers).drop("full_name"),
        "customer_spend",
    )
    # Wrap the region in a struct to make the join key null-safe.
    spend_df = spend_df.selectExpr(
        "*",
        "struct(region) AS region_key",
        f"{money.cents.sql('total_spend')} AS cents",
    )
    fractions = ", ".join(f"{step / steps}D" for step in range(1, steps + 1))
    quantiles_df = spend_df.groupBy("region_key").agg(
        F.expr(
            f"percentile_approx(cents, array({fractions}), {_QUANTILE_ACCURACY}) AS scale"
        )
    )
    return skew_join(
        spend_df,
        materialize(quantiles_df, "spend_scales"),
        ["region_key"],
        "customer_id",
    ).select(
        "customer_id",
        "region",
        "total_spend",
        (count_while("get(scale, {i}) <= cents", steps) / steps).alias(
            "spend_percentile"
        ),
    )
