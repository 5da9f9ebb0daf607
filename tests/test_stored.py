from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from tallyhouse.sources import filesystem, scratch
from tallyhouse.sources.keyed import KeyIndexedTable
from tallyhouse.sources.scratch import materialize, releasing_scratch, new_scratch_path
from tallyhouse.sources.stored import StoredTable
from tests.rows import values


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "numbers"))


def test_read_returns_latest_overwrite_plus_later_appends(spark, stored):
    stored.append(spark.range(90, 92))
    stored.replace(spark.range(2))
    stored.append(spark.range(5, 6))
    snapshot = stored.read()
    stored.replace(snapshot.selectExpr("id + 1 AS id"))
    assert values(StoredTable(spark, stored.path).read(), "id") == [1, 2, 6]
    assert values(snapshot, "id") == [0, 1, 5]
    assert len(stored.superseded_paths()) == 3


def test_failed_write_preserves_previous_version(spark, stored):
    stored.replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        stored.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('stopped'), id) AS id"
            ),
            "second",
        )
    assert values(stored.read(), "id") == [0, 1]
    stored.replace(spark.range(1), "second")
    assert values(stored.read(), "id") == [0]


def test_tagged_append_is_idempotent_after_compaction(spark, stored):
    stored.append(spark.range(2), "batch0")
    stored.append(spark.range(2, 3), "batch1")
    stored.compact()
    assert values(stored.append(spark.range(7), "batch0"), "id") == [0, 1]
    assert values(stored.read(), "id") == [0, 1, 2]
    assert len(stored.superseded_paths() + stored.current_paths()) == 3


def test_compaction_rewrites_only_recent_appends(spark, stored):
    stored.replace(spark.range(1))
    for i in range(1, 8):
        stored.append(spark.range(i, i + 1))
        stored.compact(at_least=2)
    ids_per_path = [
        values(spark.read.parquet(path), "id") for path in stored.current_paths()
    ]
    assert ids_per_path == [[0], [1, 2, 3, 4], [5, 6], [7]]


def test_long_commit_log_is_not_listed_or_scanned(spark, stored, monkeypatch):
    stored.replace(spark.range(3))
    commits_dir = Path(stored.path, "_commits")
    for version in range(2, 5001):
        (commits_dir / f"{version:010d}.json").write_bytes(
            (commits_dir / "0000000001.json").read_bytes()
        )
    monkeypatch.delattr(filesystem, "child_sizes")
    with mock.patch.object(filesystem, "exists", wraps=filesystem.exists) as exists_spy:
        reopened = StoredTable(spark, stored.path)
        reopened.append(spark.range(3, 4))
        assert (reopened.next_number(), reopened.read().count()) == (5002, 4)
    assert exists_spy.call_count < 32


def test_retention_deletes_only_expired_versions_from_current_writer(spark, stored):
    StoredTable(spark, stored.path).replace(spark.range(1))
    (other_writer_path,) = stored.current_paths()
    stored.retained_writes = 1
    for row_count in range(2, 6):
        previous_paths = stored.current_paths()
        stored.replace(spark.range(row_count))
    assert stored.superseded_paths() == [other_writer_path, *previous_paths]
    assert stored.read().count() == 5


def test_key_indexed_table_prunes_files_on_read_and_rewrite(spark, stored):
    stored.rows_per_file = 10
    stored.replace(
        spark.range(100, numPartitions=1).union(
            spark.sql(f"VALUES ({2**63 - 1}), (NULL), ({-(2**63)})")
        )
    )
    indexed_table = KeyIndexedTable.over(stored, "id")
    keys = spark.sql("VALUES (9L), (90), (500), (NULL)")
    assert values(indexed_table.read_around(keys), "id") == [
        *range(10),
        *range(90, 100),
    ]
    assert values(indexed_table.read_from(2**63 - 1), "id") == [2**63 - 1]
    assert (
        indexed_table.rewrite(keys, lambda df: df.filter("id NOT IN (9, 90)")).count()
        == 18
    )
    assert values(stored.read(), "id") == [
        None,
        -(2**63),
        *(n for n in range(100) if n not in (9, 90)),
        2**63 - 1,
    ]


def test_job_deletes_only_its_own_scratch_tables(spark):
    preexisting_df = materialize(spark.range(2), "earlier")
    with releasing_scratch(spark):
        scratch_file, *_ = materialize(spark.range(2), "own").inputFiles()
    assert not filesystem.exists(spark, scratch_file) and preexisting_df.count() == 2


def test_lookup_is_broadcast_only_within_row_limit(big_spark, monkeypatch):
    def is_broadcast(row_count: int) -> bool:
        joined = big_spark.range(10).join(
            scratch.materialize_lookup(big_spark.range(row_count), "ids"), "id"
        )
        return "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 5)
    assert is_broadcast(5) and not is_broadcast(6)


def test_reading_missing_table_requires_schema(spark, stored):
    with pytest.raises(FileNotFoundError):
        stored.read()
    assert StoredTable(spark, stored.path, spark.range(0).schema).read().isEmpty()


def make_fake_session(master: str, conf: dict):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "work").startswith(
        "hdfs:///shared/tallyhouse/work-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "work")
