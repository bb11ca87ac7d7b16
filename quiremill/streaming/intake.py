"""Streaming jobs for queue deliveries: load captured ones into a typed table, and process them as they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.ingestion import Ingest
from quiremill.operators.messages import receive_count, sent_millis
from quiremill.operators.pages import count_rows_per_document
from quiremill.operators.state import STATE_FIELDS
from quiremill.session import materialize
from quiremill.settings import DEFAULTS, Settings
from quiremill.streaming.copies import deduplicate
from quiremill.streaming.runner import StreamJob
from quiremill.workspace import Workspace

# A raw delivery as returned by the queue, plus the time it was received.
CAPTURE_SCHEMA = (
    "MessageId string, ReceiptHandle string, Body string, "
    "Attributes struct<ApproximateReceiveCount: string, SentTimestamp: string, SenderId: string>, "
    "ReceivedAt timestamp"
)
_MESSAGE_SCHEMA = (
    "receipt_handle string, message_id string, body string, receive_count int, sent_at timestamp, "
    "sender_id string, received_at timestamp"
)


def typed_deliveries(captured: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return captured deliveries with their attributes parsed into typed columns."""
    attributes = F.col("Attributes").cast(
        "struct<approximate_receive_count: string, sent_timestamp: string, sender_id: string>"
    )
    deliveries = captured.select(
        F.col("ReceiptHandle").alias("receipt_handle"),
        F.col("MessageId").alias("message_id"),
        F.col("Body").alias("body"),
        attributes.alias("attributes"),
        F.col("ReceivedAt").alias("received_at"),
        *extra_columns,
    )
    return deliveries.select(
        "*",
        receive_count(),
        F.timestamp_millis(sent_millis()).alias("sent_at"),
        "attributes.sender_id",
    ).drop("attributes")


def stream_message_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream captured deliveries from a directory of JSON Lines files into a typed, deduplicated table.

    Here `data_dir` is that directory. Redeliveries have a new receipt handle, so they are kept. Lines that can't be
    parsed or have no receipt handle are quarantined with their text.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    job = StreamJob(workspace, "intake")
    table = workspace.table("typed_deliveries", _MESSAGE_SCHEMA)
    options = {"columnNameOfCorruptRecord": "line", "timeZone": "UTC"}
    captured = job.folder(data_dir, f"{CAPTURE_SCHEMA}, line string", "json", **options)
    invalid_line = F.coalesce(
        "line", F.when(F.isnull("ReceiptHandle"), F.to_json(F.struct("*")))
    ).alias("line")

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_df = materialize(batch_df, "captured")
        workspace.table("quarantine/captured_lines").append(
            batch_df.select("line").dropna(), batch_name
        )
        table.append(batch_df.filter(F.isnull("line")), batch_name)

    job.run_into(
        deduplicate(
            typed_deliveries(captured, invalid_line), ["receipt_handle", "line"]
        ),
        table,
        write_batch,
    )
    return table.read()


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full ingestion as a stream, processing deliveries in micro-batches and updating the state table.

    Drains the queue, or keeps running if `poll_seconds` is set. Returns the state table, with the number of
    pages that this workspace stores for each document.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    ingest = Ingest(workspace)
    job = StreamJob(workspace, "ingest")
    job.run(
        job.table("queue_messages", "received_at"),
        lambda batch_df, _: ingest.serve(batch_df),
    )
    state = workspace.state.read().select("s3_key", *STATE_FIELDS)
    return count_rows_per_document(state, workspace.chunks.own_pages(), "stored_pages")
