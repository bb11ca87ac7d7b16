"""Streaming jobs for pages: pack them into chunks, monitor the downstream handoff, and send completion messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.times import seconds_between
from quiremill.operators.joins import lookup_join
from quiremill.operators.messages import with_chunk_key
from quiremill.operators.packing import get_last_bins
from quiremill.operators.pages import (
    LOCATION_COLUMNS,
    assign_chunks,
    compute_page_sizes,
)
from quiremill.operators.state import is_done
from quiremill.operators.texts import (
    COMPLETION_SCHEMA,
    completion_messages,
    has_page_number,
)
from quiremill.session import materialize
from quiremill.settings import DEFAULTS, SMALL_CHUNKS, Settings
from quiremill.sinks.tables import empty_dataframe
from quiremill.streaming.copies import deduplicate
from quiremill.streaming.runner import StreamJob
from quiremill.workspace import Workspace

HANDOFF_SECONDS = 60

_ASSIGNMENT_SCHEMA = "chunk_key string, row_no bigint, lane string, page_size bigint, chunk_no bigint, slot bigint, running_size bigint"
_OPEN_CHUNK_SCHEMA = "lane string, open_bin bigint, open_size bigint, open_items bigint"
_HANDOFF_SCHEMA = "chunk_key string, written_at timestamp, announced_at timestamp, lag_seconds double, overdue boolean"


def stream_pack_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SMALL_CHUNKS,
) -> DataFrame:
    """Assign incoming pages to chunks, keeping the last chunk of each `lane` open across batches and restarts.

    Open chunks are tracked in a table with one row per `lane`, so a hot key can still be packed by many tasks.
    Returns each page's `chunk_no` and its `slot` within that chunk.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    assignments = workspace.table("page_assignments", _ASSIGNMENT_SCHEMA)
    open_chunks = workspace.keyed_table("open_chunks", _OPEN_CHUNK_SCHEMA, ["lane"])

    def pack_batch(pages: DataFrame, batch_name: str) -> None:
        packed = assignments.append(
            assign_chunks(
                pages, LOCATION_COLUMNS, settings.chunk_bytes, open_chunks.read()
            ),
            batch_name,
        )
        open_chunks.upsert(
            get_last_bins(packed.withColumnRenamed("chunk_no", "bin_no")), batch_name
        )

    job = StreamJob(workspace, "packing")
    pages = compute_page_sizes(job.table("chunk_pages", "written_at"))
    job.run_into(
        pages.select(*LOCATION_COLUMNS, "lane", "page_size"), open_chunks, pack_batch
    )
    return assignments.read().drop("running_size")


def handoffs(pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each written chunk with the time of its first notification, if any, and an `overdue` flag.

    Both inputs are unioned into one aggregation. Unlike a stream-stream join, this keeps only two timestamps per
    chunk in state and doesn't depend on which input arrives first.
    """
    notifications = with_chunk_key(messages.select("body", "sent_at")).filter(
        F.col("chunk_key").isNotNull()
    )
    events = pages.select("chunk_key", "written_at").unionByName(
        notifications.drop("body"), allowMissingColumns=True
    )
    lag = seconds_between("written_at", "announced_at")
    return (
        events.groupBy("chunk_key")
        .agg(
            F.min("written_at").alias("written_at"),
            F.min("sent_at").alias("announced_at"),
        )
        .filter(F.col("written_at").isNotNull())
        .withColumns(
            {
                "lag_seconds": lag,
                "overdue": F.coalesce(lag > HANDOFF_SECONDS, F.lit(True)),
            }
        )
    )


def stream_chunk_handoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a table that flags chunks with no downstream notification within a minute of being written."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    table = workspace.keyed_table("chunk_handoffs", _HANDOFF_SCHEMA, ["chunk_key"])
    job = StreamJob(workspace, "handoffs")
    pages = job.table("chunk_pages", "written_at")
    messages = job.table("chunk_messages", "sent_at")
    job.run_into(handoffs(pages, messages), table, table.upsert)
    return table.read()


def get_completed_documents(received_pages: DataFrame, state: DataFrame) -> DataFrame:
    """Return the done documents whose pages are all in `received_pages`, which must be deduplicated."""
    expected = state.filter(is_done()).select(
        "s3_key", F.col("total_pages").alias("pages")
    )
    counts = (
        lookup_join(received_pages, expected, "s3_key", "inner")
        .filter("page_num < pages")
        .groupBy("s3_key", "pages")
        .count()
    )
    return counts.filter(F.col("count") == F.col("pages"))


def stream_completion_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Send each done document's completion message as soon as the text of all its pages has arrived.

    Pages are buffered in a table until their document is complete. They are checked against the current state on
    every batch, poll and startup, so text and state can arrive in either order. Returns the completion messages
    sent so far, one row per document.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    job = StreamJob(workspace, "completions")
    outbox = workspace.completion_outbox
    pending = workspace.keyed_table(
        "waiting_pages", "s3_key string, page_num bigint", ["s3_key", "page_num"]
    )

    def emit_completions(
        new_pages: DataFrame | None = None, batch_name: str = ""
    ) -> None:
        incoming = (
            empty_dataframe(spark, pending.schema)
            if new_pages is None
            else materialize(new_pages, "new-pages")
        )
        received_pages = pending.read().unionByName(incoming)
        state = workspace.state.read_for(received_pages.select("s3_key").distinct())
        completed = materialize(
            get_completed_documents(received_pages, state), "completed"
        )
        if new_pages is not None or not completed.isEmpty():
            outbox.append_new(
                completion_messages(completed, settings.processed_bucket), "s3_key"
            )
            tombstones = completed.select("s3_key", F.lit(True).alias("deleted"))
            changes = lookup_join(incoming, tombstones, "s3_key").union(
                lookup_join(pending.read(), tombstones, "s3_key", "inner")
            )
            pending.upsert(changes.fillna(False, ["deleted"]), batch_name)

    page_texts = job.table("page_texts", "extracted_at").filter(
        has_page_number() & F.col("text").isNotNull()
    )
    if pending.latest():
        emit_completions()
    job.at_each_poll.append(emit_completions)
    job.run_into(
        deduplicate(page_texts.select(pending.key), pending.key),
        pending,
        emit_completions,
    )
    sent = outbox.read().withColumn("message", F.from_json("body", COMPLETION_SCHEMA))
    return sent.select(
        "s3_key",
        "message.bucket",
        F.col("message.key").alias("text_key"),
        "message.status",
        "pages",
    )
