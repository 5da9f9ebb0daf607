"""Collect input and shuffle record counts from Spark task metrics."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def task_meter(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of task metrics for all jobs run in the block, populated when the block exits.

    `read` is the total input records, `shuffled` is the total shuffle records written, and
    `largest_task` is the maximum shuffle records read by a single task.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = store.taskList(stage_id, 0, 10_000).iterator()
        while tasks.hasNext():
            metrics = tasks.next().taskMetrics().get()
            record_counts["read"] += metrics.inputMetrics().recordsRead()
            record_counts["shuffled"] += metrics.shuffleWriteMetrics().recordsWritten()
            record_counts["largest_task"] = max(
                record_counts["largest_task"],
                metrics.shuffleReadMetrics().recordsRead(),
            )
