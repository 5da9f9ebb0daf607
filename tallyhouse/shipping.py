"""Distribute the library to executors so that Python workers can import it."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.sources import filesystem
from tallyhouse.sources.scratch import get_scratch_root

_shipped_application_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to executors once per application, unless it already runs from a `--py-files` archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_path = filesystem.qualify_path(
            spark, f"{get_scratch_root(spark)}/library-{uuid.uuid4().hex}.zip"
        )
        filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_application_ids.add(sc.applicationId)
