from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import functions as F

from tallyhouse.llm import frames
from tallyhouse.llm.components import connected_components
from tests.llm.corpus import documents, frame, with_conflicting_columns


def test_running_totals_handle_skewed_and_null_keys_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (i, rng.choice([None, "hot", "hot", f"g{i % 40}"]), i % 7) for i in range(900)
    ]
    df = frame(session, "id long, name string, value long", rows)
    result_df = frames.with_running_totals(
        df, {"total": F.col("value")}, order=["id"], by=["name"]
    )
    expected = {}
    for name in {row[1] for row in rows}:
        group_rows = [row for row in rows if row[1] == name]
        expected.update(
            zip(
                (row[0] for row in group_rows), accumulate(row[2] for row in group_rows)
            )
        )
    assert dict(result_df.select("id", "total").collect()) == expected


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, "b"), (1, None), (1, "a"), (2, "c"), (2, "c"), (None, "d")]
        )
    )
    deduplicated_df = frames.deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "a"),
        (2, "c"),
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *((node, node + 1) for node in range(100, 180)),
        *((900, leaf) for leaf in range(-3, 50)),
        (700, 700),
    ]
    components = dict(
        connected_components(frame(spark, "a long, b long", edges * 2)).collect()
    )
    assert components == dict.fromkeys(range(100, 181), 100) | dict.fromkeys(
        [*range(-3, 50), 900], -3
    )
