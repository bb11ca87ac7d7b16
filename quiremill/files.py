"""File system utilities: the Hadoop client for driver-side job bookkeeping and the Arrow client for tasks."""

from __future__ import annotations

import time
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ARROW_STORES = ("abfs", "abfss", "file", "gcs", "gs", "hdfs", "s3")

SHELF_ENTRIES = 32


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URI."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that tasks resolve the path to the same storage as Spark does."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.isDirectory(jvm_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(jvm_path) or []
    )


def bucket_path(folder: str, seq_num: int) -> str:
    """Return the bucket directory for a sequence number. Bucketing keeps listings small as entries accumulate."""
    return (
        f"{folder}/later/{seq_num // SHELF_ENTRIES}"
        if seq_num >= SHELF_ENTRIES
        else folder
    )


def list_newest_first(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield the entries that match a glob pattern, newest first. Bucket directories are listed lazily."""

    def is_missing(bucket: int) -> bool:
        return not exists(spark, bucket_path(folder, bucket * SHELF_ENTRIES))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    for bucket in reversed(
        range(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
        )
    ):
        yield from reversed(
            matching(spark, f"{bucket_path(folder, bucket * SHELF_ENTRIES)}/{pattern}")
        )


def size_bytes(spark: SparkSession, path: str) -> int:
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.getContentSummary(jvm_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.create(jvm_path, False).close()


def version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size and modification time, which change when it is overwritten."""
    filesystem, jvm_path = hadoop_path(spark, path)
    status = filesystem.getFileStatus(jvm_path)
    return status.getLen(), status.getModificationTime()


def publish_file(spark: SparkSession, path: str, folder: str) -> None:
    """Move a completed file into `folder`, setting its modification time to the current time."""
    filesystem, source_path = hadoop_path(spark, path)
    _, target_path = hadoop_path(spark, f"{folder}/{source_path.getName()}")
    filesystem.setTimes(source_path, time.time_ns() // 1_000_000, -1)
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"{path} could not be moved to {folder}")


def create_directory(spark: SparkSession, path: str) -> None:
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.mkdirs(jvm_path)


def is_arrow_supported(uri: str) -> bool:
    """Check whether Arrow supports the URI scheme. Hadoop mount tables and plugins are only available to Spark."""
    scheme = uri.split(":", 1)[0]
    return _ARROW_SCHEMES.get(scheme, scheme) in _ARROW_STORES


def open_in_task(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `qualify_path`."""
    scheme, rest = uri.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the entries in `folder`, excluding those that Spark's readers treat as hidden."""
    filesystem, jvm_path = hadoop_path(spark, f"{folder}/[^._]*")
    return len(filesystem.globStatus(jvm_path) or [])
