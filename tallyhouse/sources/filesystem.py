"""Hadoop FileSystem helpers for the operations that Spark's readers and writers do not cover."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def child_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each entry in a folder to its size in bytes, sorted by name. A missing folder gives an empty dict."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return {}
    return dict(
        sorted(
            (status.getPath().getName(), status.getLen())
            for status in filesystem.listStatus(hadoop_path)
        )
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so that readers never see partial content."""
    temp_path = f"{path.rpartition('/')[0]}/.unfinished-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve(spark, temp_path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(content)
    put_in_place(spark, temp_path, path)


def put_in_place(spark: SparkSession, finished: str, path: str) -> None:
    """Rename the fully written file `finished` to `path`, overwriting any existing file."""
    (filesystem, source), (_, target) = _resolve(spark, finished), _resolve(spark, path)
    if filesystem.exists(target):
        rename_enum = _get_hadoop_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        _get_hadoop_class(spark, "FileContext").getFileContext(
            filesystem.getUri(), filesystem.getConf()
        ).rename(source, target, options)
    elif not filesystem.rename(source, target):
        raise OSError(f"Could not rename {finished} to {path}")


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for randomly named folders created by the current run."""
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.delete(hadoop_path, True)
