"""SparkSession helpers tuned for the library's jobs. Any other session produces the same results."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUGGESTED_SETTINGS = {
    # Use a shuffled hash join when the lookup side's partitions are small, to avoid sorting the ledger.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_settings_lock = threading.RLock()


def get_spark_session(app_name: str = "tallyhouse") -> SparkSession:
    """Get or create a session, applying any suggested settings not already set by the cluster or `spark-submit`.

    The Spark UI is disabled because jobs run unattended; use the Spark event log to inspect a run.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for key, value in SUGGESTED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the config of `spark`, but not its temporary views or current namespace."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config for a call that snapshots it, such as caching a plan."""
    with _settings_lock:
        previous_values = {key: spark.conf.get(key, None) for key in values}
        for key, value in values.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
