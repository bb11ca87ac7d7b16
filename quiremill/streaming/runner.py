"""Read tables as streams and run streaming queries that write to a workspace."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quiremill import files
from quiremill.session import scratch_scope
from quiremill.sinks.tables import Table
from quiremill.sources.tables import SCHEMAS, table_path
from quiremill.workspace import Workspace

# Process a backlog in at least this many batches, so that results appear early and a restart loses little work.
MIN_BATCHES = 3
_STAGED_FILE_BYTES = 32 * 1024 * 1024

# Defaults, applied only to keys that the session doesn't set.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class _SingleFileSource:
    """A single-file table. Spark can't stream from it, so new rows are copied to a landing directory as part files."""

    def __init__(self, workspace: Workspace, name: str, arrival_column: str):
        self.workspace = workspace
        self.name = name
        self.arrival = arrival_column
        self.folder = f"{workspace.root}/stream_input/{name}"
        self._landed_version = None

    def land(self) -> None:
        """Append new rows to the landing directory in arrival order. If interrupted, the next call resumes."""
        spark = self.workspace.spark
        size_bytes, _ = version = files.version(
            spark, table_path(self.workspace.data_dir, self.name)
        )
        if version == self._landed_version:
            return
        files.create_directory(spark, self.folder)
        df = self.workspace.input(self.name)
        if files.count_files(spark, self.folder):
            df = df.exceptAll(spark.read.schema(df.schema).parquet(self.folder))
        num_partitions = MIN_BATCHES * math.ceil(
            size_bytes / _STAGED_FILE_BYTES / MIN_BATCHES
        )
        staging_dir = f"{self.folder}-drafts/{uuid.uuid4().hex}"
        df.repartitionByRange(num_partitions, self.arrival).write.parquet(staging_dir)
        if not spark.read.schema(df.schema).parquet(staging_dir).isEmpty():
            for part_file in files.matching(spark, f"{staging_dir}/part-*"):
                files.publish_file(spark, part_file, self.folder)
        self._landed_version = version


def _start_query(workspace: Workspace, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the state store defaults, then restore the session config, which queries copy at start."""
    conf = workspace.spark.conf
    context = workspace.spark.sparkContext
    # Each shuffle partition has its own state store for the life of the query, and AQE can't coalesce them.
    is_local = context.master.startswith("local")
    defaults = _STATE_STORE_CONF | (
        {"spark.sql.shuffle.partitions": context.defaultParallelism} if is_local else {}
    )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)


class StreamJob:
    """Manages the sources, checkpoint and execution of a named streaming query in a workspace."""

    def __init__(self, workspace: Workspace, name: str):
        self.workspace, self.name = workspace, name
        self.at_each_poll: list[Callable[[], object]] = []
        self._turn = threading.Lock()

    def folder(
        self, directory: str, schema: str, format: str = "parquet", **options: str
    ) -> DataFrame:
        """Stream existing and new files from a directory, oldest first, with a limit on files per batch."""
        spark = self.workspace.spark
        settings = self.workspace.settings
        files_per_batch = settings.files_per_batch
        if settings.poll_seconds is None:
            files_per_batch = max(
                1,
                min(
                    files_per_batch, files.count_files(spark, directory) // MIN_BATCHES
                ),
            )
        return spark.readStream.load(
            str(directory),
            format,
            schema,
            maxFilesPerTrigger=files_per_batch,
            **options,
        )

    def table(self, name: str, arrival_column: str) -> DataFrame:
        """Stream an input table: a directory in place, or a single file's new rows in `arrival_column` order."""
        path = table_path(self.workspace.data_dir, name)
        if not files.is_directory(self.workspace.spark, path):
            source = _SingleFileSource(self.workspace, name, arrival_column)
            source.land()
            self.at_each_poll.append(source.land)
            path = source.folder
        return self.folder(path, SCHEMAS[name])

    def run(
        self, stream: DataFrame, handler: Callable[[DataFrame, str], object]
    ) -> None:
        """Call `handler` with each batch's new or changed rows and the batch name, until the input is drained.

        If `poll_seconds` is set, the query runs indefinitely and the `at_each_poll` callbacks run between
        batches. A batch that is replayed after a restart has the same rows and the same name.
        """
        workspace = self.workspace
        poll_seconds = self.workspace.settings.poll_seconds

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._turn, scratch_scope(workspace.spark):
                handler(batch_df, f"{self.name}-{batch_id}")

        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(handle_batch)
        )
        query = _start_query(
            workspace,
            writer.option(
                "checkpointLocation", f"{workspace.root}/checkpoints/{self.name}"
            ),
        )
        try:
            while poll_seconds and not query.awaitTermination(poll_seconds):
                for callback in self.at_each_poll:
                    with self._turn, scratch_scope(workspace.spark):
                        callback()
            query.awaitTermination()
        finally:
            query.stop()

    def run_into(
        self,
        stream: DataFrame,
        table: Table,
        write_batch: Callable[[DataFrame, str], object],
    ) -> None:
        """Run a stream, skipping batches already committed to `table`. `write_batch` must write to `table` last."""

        def write_once(batch_df: DataFrame, batch_name: str) -> None:
            if table.has(batch_name):
                # The batch must still be evaluated for the query to commit its state store updates.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch_name)

        self.run(stream, write_once)
