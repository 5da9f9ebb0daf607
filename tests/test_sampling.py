from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse.operators import sampling
from tallyhouse.sources.bank import DataFolder
from tests.comparison import assert_same_rows, query


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark, medium_dir):
    customers = DataFolder(spark, medium_dir).customers
    population = sorted(customers.collect())
    sample = set(sampling.sample_customers(customers).collect())
    assert len(sample) == 350
    assert sample <= set(population)
    for quartile in range(4):
        quartile_rows = population[
            quartile * len(population) // 4 : (quartile + 1) * len(population) // 4
        ]
        assert abs(len(sample.intersection(quartile_rows)) - 87.5) < 30
    assert set(sampling.sample_customers(customers.repartition(7)).collect()) == sample
    overlap = len(
        sample.intersection(sampling.sample_customers(customers, seed=43).collect())
    )
    assert abs(overlap - 350 * 350 / len(population)) < 30


def test_sampling_small_table_returns_all_rows(spark, small_dir):
    customers = DataFolder(spark, small_dir).customers
    assert_same_rows(
        sampling.sample_customers(customers).collect(), customers.collect()
    )


@pytest.mark.parametrize("folder, rate", [("medium_dir", 0.025), ("awkward_dir", 0.6)])
def test_injected_anomalies_match_specification(request, big_spark, folder, rate):
    bank = DataFolder(big_spark, request.getfixturevalue(folder))
    income_sql = "SELECT account_id, income FROM bank_accounts JOIN bank_customers USING (customer_id)"
    income_by_account = dict(query(bank.path, income_sql))
    rows_by_txn_id = defaultdict(list)
    for row in sampling.inject_anomalies(
        bank.transactions, bank.accounts, bank.customers, rate
    ).collect():
        rows_by_txn_id[row.transaction_id].append(row)

    eligible_count, kind_counts = 0, Counter()
    for original in bank.transactions.collect():
        copies = sorted(
            rows_by_txn_id.pop(original.transaction_id), key=lambda row: row.copy_no
        )
        kind = copies[0].anomaly_kind
        income = income_by_account.get(original.account_id) or 0
        is_eligible = original.transaction_date is not None and income >= 1
        eligible_count += is_eligible
        kind_counts[kind] += 1
        if kind is None:
            assert copies == [(original[0], 0, *original[1:], None)]
            continue
        assert is_eligible
        assert len(copies) in ((3, 4, 5) if kind == "burst" else (1,))
        for copy_no, row in enumerate(copies):
            assert (row.copy_no, row.anomaly_kind, row.transaction_type) == (
                copy_no,
                kind,
                "purchase",
            )
            assert (row.account_id, row.merchant_category) == (
                original.account_id,
                original.merchant_category,
            )
            time_offset = row.transaction_date - original.transaction_date
            if kind == "large_amount":
                assert not time_offset
                assert (
                    Decimal("0.08") * income <= -row.amount <= Decimal("0.25") * income
                )
            elif kind == "odd_hour":
                assert row.transaction_date in [
                    original.transaction_date.replace(hour=hour)
                    for hour in (1, 2, 3, 4)
                ]
                assert 200 <= -row.amount <= 2000
            else:
                assert time_offset in [
                    timedelta(minutes=copy_no * gap) for gap in range(1, 16)
                ]
                assert 100 <= -row.amount <= 900
    assert not rows_by_txn_id
    for kind in sampling.ANOMALY_KINDS:
        assert abs(kind_counts[kind] - eligible_count * rate / 3) < 4 * math.sqrt(
            eligible_count * rate / 3
        )


def test_anomaly_injection_depends_on_seed_not_partitioning(spark, small_dir):
    bank = DataFolder(spark, small_dir)

    def inject_and_collect(transactions, seed):
        return set(
            sampling.inject_anomalies(
                transactions, bank.accounts, bank.customers, seed=seed
            ).collect()
        )

    baseline = inject_and_collect(bank.transactions, 42)
    assert inject_and_collect(bank.transactions.repartition(5), 42) == baseline
    assert inject_and_collect(bank.transactions, 7) != baseline
