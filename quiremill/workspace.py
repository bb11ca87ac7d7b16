"""Job workspace: access to the input tables and to the shared tables in the output directory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from pkgutil import resolve_name

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quiremill import files
from quiremill.operators.handover import (
    announcements,
    build_new_entries,
    build_replacement_entries,
)
from quiremill.operators.pdfs import PageSplitter
from quiremill.session import materialize, scratch_path
from quiremill.settings import DEFAULTS, Settings
from quiremill.sinks.chunks import RECEIPT_SCHEMA, ChunkStore
from quiremill.sinks.tables import KeyedTable, Table, empty_dataframe
from quiremill.sources.objects import ObjectSource, open_objects
from quiremill.sources.tables import SCHEMAS, read_table, table_path


class Workspace:
    """A read-only data directory and an output directory for all writes (a scratch directory by default).

    Document state, the chunk registry and the stored pages are initialized from the input tables, or empty if
    those don't exist. Once a job has modified one of them, the output directory holds its current version.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        output_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ):
        if data_dir is not None and not files.exists(spark, data_dir):
            raise FileNotFoundError(f"There is no data folder {data_dir}.")
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.root = files.qualify_path(
            spark, output_dir or scratch_path(spark, "workspace")
        )

    def input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _inherited(self, name: str) -> DataFrame | None:
        input_exists = self.data_dir is not None and files.exists(
            self.spark, table_path(self.data_dir, name)
        )
        return self.input(name) if input_exists else None

    def table(
        self, name: str, schema: StructType | str | None = None, format: str = "parquet"
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, format)

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        key_columns: Sequence[str],
        initial_df: DataFrame | None = None,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{name}", schema, key_columns, initial_df
        )

    @cached_property
    def objects(self) -> ObjectSource:
        return open_objects(self.spark, self.data_dir, self.settings)

    @cached_property
    def cut(self) -> PageSplitter | None:
        """The custom page splitter used by all jobs, or None to use the built-in reader."""
        return resolve_name(self.settings.splitter) if self.settings.splitter else None

    @property
    def state(self) -> KeyedTable:
        """The document state table. Not cached, so that a running stream sees the current input table."""
        return self.keyed_table(
            "file_state",
            SCHEMAS["file_state"],
            ["s3_key"],
            self._inherited("file_state"),
        )

    @cached_property
    def registry(self) -> KeyedTable:
        name = "chunk_registry"
        return self.keyed_table(
            name, SCHEMAS[name], ["chunk_key"], self._inherited(name)
        )

    @cached_property
    def chunks(self) -> ChunkStore:
        return ChunkStore(
            self.spark,
            self.root,
            self.settings.chunk_prefix,
            self._inherited("chunk_pages"),
        )

    @cached_property
    def successors(self) -> KeyedTable:
        """Mapping from each rewritten or emptied chunk to the chunk that now holds its remaining rows, if any."""
        return self.keyed_table(
            "chunk_successors", "old_key string, new_key string", ["old_key"]
        )

    @cached_property
    def receipts(self) -> Table:
        """One row per page stored in this workspace, and one per document that produced no pages."""
        return self.table(
            "page_receipts",
            f"{RECEIPT_SCHEMA}, verdict string, error string, is_pdf boolean",
        )

    @cached_property
    def update_log(self) -> Table:
        """Log of the updates that this workspace applied to the state table."""
        return self.table("state_events", SCHEMAS["state_events"])

    @cached_property
    def chunk_outbox(self) -> Table:
        """Chunk notifications for the downstream queue."""
        return self.table("outbox/chunks", SCHEMAS["chunk_messages"])

    @cached_property
    def work_outbox(self) -> Table:
        """New messages for the work queue."""
        return self.table("outbox/work", "message_id string, body string")

    @cached_property
    def completion_outbox(self) -> Table:
        """Messages that give the downstream stage the location of a document's text."""
        return self.table(
            "outbox/completions", "s3_key string, pages bigint, body string"
        )

    @cached_property
    def dead_letters(self) -> Table:
        return self.table("dead_letters", SCHEMAS["dead_letters"])

    def all_announcements(self) -> DataFrame:
        return self.with_inherited(self.chunk_outbox.read(), "chunk_messages")

    def all_dead_letters(self) -> DataFrame:
        return self.with_inherited(self.dead_letters.read(), "dead_letters")

    def all_updates(self) -> DataFrame:
        return self.with_inherited(self.update_log.read(), "state_events")

    def with_inherited(
        self, workspace_df: DataFrame, name: str, only: Column | str = "true"
    ) -> DataFrame:
        """Union `workspace_df` with the rows matching `only` in the input table `name`, if that table exists."""
        input_df = self._inherited(name)
        return (
            workspace_df
            if input_df is None
            else input_df.filter(only).unionByName(workspace_df)
        )

    def commit_chunks(
        self, changes: DataFrame, run_id: str, entries: DataFrame | None = None
    ) -> None:
        """Commit changes to the chunk store, then delete retired chunks from the registry and upsert `entries`."""
        self.chunks.commit(changes, run_id)
        retired = changes.filter(F.col("file_key").isNull()).select(
            "chunk_key", F.lit(True).alias("deleted")
        )
        added = (
            empty_dataframe(self.spark, self.registry.schema)
            if entries is None
            else entries
        )
        self.registry.upsert(
            added.withColumn("deleted", F.lit(False)).unionByName(retired, True), run_id
        )

    def hand_over(self, new_files: DataFrame, run_id: str) -> None:
        """Commit written chunks, register them, then enqueue their notifications. Each step is idempotent."""
        new_files = materialize(new_files, "new-chunks")
        self.commit_chunks(
            new_files, run_id, build_new_entries(new_files, self.registry.read())
        )
        self.chunk_outbox.append(announcements(new_files), run_id)

    def swap_chunks(
        self, rewrites: DataFrame, run_id: str, new_files: DataFrame | None = None
    ) -> None:
        """Retire each `old_key`, replacing it with its rewritten file if any, and publish `new_files` alongside.

        A chunk key always identifies the same file, so a rewritten chunk gets a new key. It replaces the old chunk
        in the registry, and a notification is enqueued if the downstream stage hadn't finished the old chunk.
        """
        replacements = rewrites.dropna(subset="chunk_key")
        changes = replacements.drop("old_key")
        entries = build_replacement_entries(replacements, self.registry.read())
        if new_files is not None:
            changes = changes.unionByName(new_files)
            entries = entries.unionByName(
                build_new_entries(new_files, self.registry.read())
            )
        entries = self.table("swapped_entries").append(entries, run_id)
        retired = rewrites.select(F.col("old_key").alias("chunk_key"))
        self.commit_chunks(
            changes.unionByName(retired, allowMissingColumns=True), run_id, entries
        )

        key_mapping = rewrites.select(
            F.col("old_key").alias("via"), F.col("chunk_key").alias("new_key")
        )
        remapped = (
            self.successors.read()
            .withColumnRenamed("new_key", "via")
            .join(key_mapping, "via")
            .drop("via")
        )
        self.successors.upsert(
            remapped.unionByName(key_mapping.withColumnRenamed("via", "old_key")),
            run_id,
        )
        self.chunk_outbox.append(
            announcements(entries.filter(F.col("status") == "enqueued")), run_id
        )

    def unfinished_run(self) -> str | None:
        """Return the ID of the most recent run if it is unfinished, otherwise None."""
        run_id, finished = self._last_run()
        return None if finished else run_id

    @contextmanager
    def run(self, job: str) -> Iterator[str]:
        """Start a run of a multi-write job, or resume its unfinished run, and yield the run ID.

        The job passes the run ID as the batch ID of each write, so a resumed run skips writes that are already
        committed. No other job can start a run until this one finishes, because it would see partial results.
        """
        run_id, finished = self._last_run()
        if finished:
            run_id = f"{parse_run_number(run_id) + 1 if run_id else 0:010d}-{job}"
            self._mark(run_id, "begun")
        elif run_id.split("-", 1)[1] != job:
            raise RuntimeError(
                f"Run {run_id} is unfinished. Start that job again before {job}."
            )
        yield run_id
        self._mark(run_id, "finished")

    def _mark(self, run_id: str, status: str) -> None:
        files.create_marker(
            self.spark,
            f"{files.bucket_path(f'{self.root}/runs', parse_run_number(run_id))}/{run_id}.{status}",
        )

    def _last_run(self) -> tuple[str | None, bool]:
        marker = next(
            files.list_newest_first(self.spark, f"{self.root}/runs", "[0-9]*"), None
        )
        if marker is None:
            return None, True
        run_id, status = marker.rsplit("/", 1)[1].split(".")
        return run_id, status == "finished"


def parse_run_number(run_id: str) -> int:
    return int(run_id.split("-")[0])


def read_logged_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Read the updates reported by workers, plus those from the workspace's ingests if `output_dir` is given."""
    if output_dir is None:
        return read_table(spark, data_dir, "state_events")
    return Workspace(spark, data_dir, output_dir).all_updates()
