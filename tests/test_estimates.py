"""Check that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tallyhouse.plans import estimates
from tallyhouse.plans.plain_sql import statement
from tests.comparison import query


@pytest.fixture(params=["ordinary", "awkward"])
def bank(request, spark, big_spark, medium_dir, awkward_dir):
    return (
        (spark, medium_dir) if request.param == "ordinary" else (big_spark, awkward_dir)
    )


def test_approx_active_customers_within_error_bound(bank):
    transactions_sql = (
        f"{statement('owned_transactions')} WHERE transaction_date IS NOT NULL"
    )
    customers_by_region_day = defaultdict(list)
    for region, day, customer_id in query(
        bank[1],
        f"SELECT region, transaction_date::DATE, customer_id FROM ({transactions_sql})",
    ):
        customers_by_region_day[region, day].append(customer_id)
    rows = estimates.approx_active_customers(*bank).collect()
    assert len(rows) == len(customers_by_region_day)
    for region, day, txn_count, active_1d, active_30d in rows:
        assert txn_count == len(customers_by_region_day[region, day])
        for estimate, window_days in ((active_1d, 1), (active_30d, 30)):
            exact = len(
                set().union(
                    *(
                        customers_by_region_day.get(
                            (region, day - timedelta(offset)), []
                        )
                        for offset in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_spend_quantiles_within_error_bound(bank):
    debits_sql = "SELECT merchant_category, list_sort(list(-amount)) FROM bank_transactions WHERE amount < 0 GROUP BY 1"
    amounts_by_category = dict(query(bank[1], debits_sql))
    rows = estimates.approx_spend_quantiles(*bank).collect()
    assert len(rows) == len(amounts_by_category)
    for category, count, *quantiles in rows:
        assert count == len(amounts_by_category[category])
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            assert amount in amounts_by_category[category]
            assert (
                bisect_left(amounts_by_category[category], amount)
                <= (probability + 0.001) * count + 1
            )
            assert (
                bisect_right(amounts_by_category[category], amount)
                >= (probability - 0.001) * count - 1
            )


def test_approx_busiest_accounts_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    """Each account n < 60 has 20 * n transactions, and another 364,600 accounts have one each."""
    heavy_hitters_df = spark.range(60).selectExpr(
        "explode(array_repeat(id, int(20 * id))) AS account_id"
    )
    heavy_hitters_df.union(spark.range(100, 364_700)).repartition(5).write.parquet(
        str(tmp_path / "bank_transactions.parquet")
    )
    rows = estimates.approx_busiest_accounts(spark, str(tmp_path)).collect()
    assert set(range(20, 60)) <= {row.account_id for row in rows} <= set(range(10, 60))
    assert all(abs(row.est_txn_count - 20 * row.account_id) <= 200 for row in rows)
    assert {row.total_txn_count for row in rows} == {400_000}


def test_approx_busiest_accounts_returns_no_rows_for_empty_input(spark, empty_dir):
    assert estimates.approx_busiest_accounts(spark, empty_dir).collect() == []
