from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import views
from tallyhouse.operators import hot_keys
from tallyhouse.schemas import ID, build_schema
from tests.comparison import assert_same_rows
from tests.metering import task_meter
from tests.rows import table

SCHEMA = build_schema(id=ID, key=ID, position=ID, value=ID)
FRAME_PREDICATES = {
    hot_keys.earlier: lambda other, own: other < own,
    hot_keys.later: lambda other, own: other > own,
    hot_keys.so_far: lambda other, own: other <= own,
    hot_keys.tied: lambda other, own: other == own,
    hot_keys.overall: lambda other, own: True,
}


def generate_skewed_rows(seed: int, count: int) -> list[tuple]:
    draw = random.Random(seed)
    return [
        (
            number,
            draw.choice([1, 1, None, draw.randint(2, 60)]),
            draw.choice(
                [None, 5, 6, draw.randint(-40, 40), draw.randint(-(2**62), 2**62)]
            ),
            draw.choice([None, draw.randint(-9, 9)]),
        )
        for number in range(count)
    ]


def largest_task_share(rows) -> float:
    sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Many partitions that are never merged, and no help from broadcasts or adaptive execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("seed, count", [(1, 12), (2, 200), (3, 900)])
def test_running_measures_equal_brute_force(big_spark, seed, count):
    rows = generate_skewed_rows(seed, count)
    cases = [
        (frame, aggregate)
        for frame in FRAME_PREDICATES
        for aggregate in (sum, min, max)
    ]
    measures = {
        f"m{number}": frame(aggregate.__name__, "value")
        for number, (frame, aggregate) in enumerate(cases)
    }

    def place(row):
        return -(2**63) if row[2] is None else row[2]

    def expected(row, frame, aggregate):
        group = (other for other in rows if other[1] == row[1] and other[3] is not None)
        seen = [
            other[3]
            for other in group
            if FRAME_PREDICATES[frame](place(other), place(row))
        ]
        return aggregate(seen) if seen else None

    result = hot_keys.with_window_measures(
        table(big_spark, SCHEMA, rows), ["key"], "position", "id", **measures
    )
    assert_same_rows(
        result.collect(),
        [(*row, *(expected(row, *case) for case in cases)) for row in rows],
    )


@pytest.mark.parametrize("seed, count", [(1, 12), (2, 200), (3, 900)])
def test_predecessors_and_totals_equal_brute_force(big_spark, seed, count):
    rows = generate_skewed_rows(seed, count)
    expected = []
    for number, key, position, value in rows:
        group = [row for row in rows if row[1] == key]
        before = [
            row[2]
            for row in group
            if None not in (position, row[2]) and (row[2], row[0]) < (position, number)
        ]
        summed = [row[3] for row in group if row[3] is not None]
        total = sum(summed) if summed else None
        expected.append(
            (number, key, position, value, max(before, default=None), total, None)
        )
    arguments = table(big_spark, SCHEMA, rows), "key", "position", "id"
    assert_same_rows(
        hot_keys.with_previous_position(
            *arguments, total="value", nothing="bigint(NULL)"
        ).collect(),
        expected,
    )
    assert_same_rows(
        hot_keys.with_previous_position(*arguments).collect(),
        [row[:5] for row in expected],
    )


@pytest.mark.parametrize("position", ["id", "7L", "bigint(NULL)"])
def test_predecessors_in_a_hot_group_are_found_in_many_tasks(wide_spark, position):
    rows = wide_spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    result = hot_keys.with_previous_position(rows, "key", position, "id", members="1")
    assert largest_task_share(result.filter("members > 0")) < 0.12
    assert result.filter("members = 20000").count() == 20_000


def test_the_fraud_view_spreads_a_huge_tie_on_one_account(wide_spark):
    entries = wide_spark.range(60_000).selectExpr(
        "id AS transaction_id",
        "if(id % 3 = 0, -1, id) AS account_id",
        "TIMESTAMP_NTZ '2024-01-01' AS transaction_date",
        "-1.00 AS amount",
        "'transfer' AS transaction_type",
    )
    flags = wide_spark.sql(views.FRAUD_FLAGS.query, transactions=entries)
    with task_meter(wide_spark) as measured:
        assert flags.count() == 19_999
    assert measured["largest_task"] < 0.12 * 60_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_a_plain_join(big_spark, how):
    facts = table(big_spark, SCHEMA, generate_skewed_rows(4, 600))
    lookup = big_spark.range(1, 40).selectExpr("int(id) AS key", "id * 10 AS extra")
    spread = hot_keys.skew_join(facts, lookup, ["key"], "id", how)
    assert_same_rows(spread.collect(), facts.join(lookup, "key", how).collect())


@pytest.mark.parametrize("position", ["id", "7L", "bigint(NULL)"])
def test_a_hot_group_is_spread_even_when_all_its_rows_tie(wide_spark, position):
    rows = wide_spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    result = hot_keys.with_window_measures(
        rows, ["key"], position, "id", seen=hot_keys.so_far("sum", "1")
    )
    assert largest_task_share(result.filter("seen > 0")) < 0.12
    assert result.agg(F.max("seen")).first()[0] == 20_000


@pytest.mark.parametrize("hot_key", ["5L", "NULL"])
def test_a_hot_join_key_is_spread(wide_spark, hot_key):
    facts = wide_spark.range(60_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup = wide_spark.range(60_000).selectExpr("id AS key", "id AS extra")
    assert (
        largest_task_share(hot_keys.skew_join(facts, lookup, ["key"], "id", "left"))
        < 0.12
    )


def test_thousands_of_cuts_plan_and_run_as_on_a_large_cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = session.range(150_000).selectExpr("id", "id % 3 AS key")
    result = hot_keys.with_window_measures(
        rows, ["key"], "id", "id", seen=hot_keys.so_far("sum", "1")
    )
    assert result.filter("seen = id div 3 + 1").count() == 150_000
