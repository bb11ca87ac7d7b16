"""Spark session setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quiremill import files

BATCH_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A row can hold an entire document, so limit Arrow batches by size as well as row count.
    _ARROW_BATCH_BYTES_CONF: str(BATCH_BYTES),
    # Reduce planning overhead: jobs build many small plans, and streams rebuild the same ones every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCOPED_SCRATCH_PATHS: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("quiremill").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless the session already sets a limit.

    Spark's default is tens of megabytes, and the JVM and the worker each hold several off-heap copies of a batch.
    The setting is not restored afterwards because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder that the cluster names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quiremill-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed once, survives executor loss and has a known size."""
    path = scratch_path(df.sparkSession, label)
    if (scoped_paths := _SCOPED_SCRATCH_PATHS.get()) is not None:
        scoped_paths.append(path)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the block finishes, instead of waiting for garbage collection.

    A job with several large shuffles then only needs enough local disk for the largest one.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in the block, so streaming jobs don't accumulate them."""
    scoped_paths: list[str] = []
    token = _SCOPED_SCRATCH_PATHS.set(scoped_paths)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_PATHS.reset(token)
        for path in scoped_paths:
            filesystem, hadoop_path = files.hadoop_path(spark, path)
            filesystem.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
