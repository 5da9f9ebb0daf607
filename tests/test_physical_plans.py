"""Tests for the physical plan properties needed to scale, such as shuffle counts, join strategies and pushdown."""

from __future__ import annotations

import re

import pytest

from tallyhouse.operators import hot_keys
from tallyhouse.plans import (
    customers,
    fraud,
    learning,
    ledger,
    quality,
    reporting,
    risk,
)
from tallyhouse.sources.bank import DataFolder
from tests.metering import task_meter


@pytest.fixture
def explained(big_spark, small_dir, capsys):
    def explain(plan) -> str:
        plan(big_spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_column_shuffles(plan: str, column: str) -> int:
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#", plan))


@pytest.mark.parametrize(
    "plan",
    [
        fraud.fraud_flags,
        fraud.fraud_rule_hits,
        fraud.burst_clusters,
        ledger.running_balance,
    ],
)
def test_ledger_is_shuffled_once(explained, plan):
    assert count_column_shuffles(explained(plan), "transaction_id") == 1


@pytest.mark.parametrize(
    "plan", [customers.customer_segments, risk.credit_utilization, fraud.burst_episodes]
)
def test_ledger_is_aggregated_before_shuffle(explained, plan):
    assert count_column_shuffles(explained(plan), "amount") == 0


@pytest.mark.parametrize(
    "plan",
    [
        customers.frequency_recency,
        customers.rfm_scores,
        risk.pre_loan_cash_flow,
        ledger.regional_cash_flow_as_of,
    ],
)
def test_no_cartesian_product_nested_loop_join_or_python_udf(explained, plan):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", explained(plan))


def test_predicate_pushdown_and_column_pruning(explained):
    assert "EqualTo(account_id,1)" in explained(ledger.account_statement)
    assert "EqualTo(transaction_type,purchase)" in explained(fraud.odd_hour_purchases)
    assert "struct<transaction_date:timestamp_ntz,amount:decimal(12,2)>" in explained(
        ledger.monthly_cash_flow
    )


def test_loan_amortization_evaluates_python_udf_once(explained):
    assert explained(risk.loan_amortization).count(") ArrowEvalPython") == 1


@pytest.fixture
def passes(big_spark, medium_dir, monkeypatch):
    """Return a function that measures the rows a plan reads and shuffles, as multiples of the ledger's row count.

    Jobs triggered while the plan is being built are included.
    """
    monkeypatch.setattr(hot_keys._SliceBoundaries, "_remembered", {})
    row_count = DataFolder(big_spark, medium_dir).transactions.count()

    def measure(plan) -> tuple[float, float]:
        with task_meter(big_spark) as metrics:
            plan(big_spark, medium_dir).write.format("noop").mode("append").save()
        return metrics["read"] / row_count, metrics["shuffled"] / row_count

    return measure


@pytest.mark.parametrize(
    "plan, most_reads, most_shuffles",
    [
        (fraud.fraud_flags, 2, 1.5),
        (fraud.latest_fraud_flags, 2, 1.5),
        (fraud.rapid_fire_debits, 2, 1.5),
        (fraud.amount_outliers, 2.1, 0.2),
        (ledger.account_statement, 1.4, 0.3),
        (reporting.fraud_flags_view, 2, 1.6),
        (quality.ledger_convention_audit, 3.2, 1.2),
        (fraud.iterated_amount_outliers, 4.2, 1),
        (learning.unsupervised_anomaly_scores, 5.4, 1.3),
    ],
)
def test_ledger_reads_and_shuffles_stay_within_limits(
    passes, plan, most_reads, most_shuffles
):
    reads, shuffles = passes(plan)
    assert reads <= most_reads and shuffles <= most_shuffles


def test_slice_boundaries_are_cached_per_input_and_hot_key_filter_is_pushed_down(
    passes, explained
):
    assert [passes(ledger.running_balance)[0] for _ in range(2)] == [3, 2]
    assert re.search(
        r"PushedFilters: \[[^\n]*account_id,1", explained(ledger.running_balance)
    )
