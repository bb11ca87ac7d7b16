"""Recovery jobs that redrive both dead-letter queues and reclaim documents abandoned by crashed workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.keys import deterministic_id
from quiremill.functions.times import parse_iso_time, seconds_between
from quiremill.operators import handover, routing, state
from quiremill.operators.messages import KEY_FIELDS, with_chunk_key, with_keys
from quiremill.plans.state import get_unmerged_updates
from quiremill.session import materialize, run_concurrently
from quiremill.settings import DEFAULTS, Settings
from quiremill.workspace import Workspace


def _read_dead_letters(workspace: Workspace, queue: str) -> DataFrame:
    return (
        workspace.all_dead_letters().filter(F.col("source_queue") == queue).distinct()
    )


def _requeue_documents(
    workspace: Workspace, documents: DataFrame, dedup_col: str
) -> None:
    """Enqueue one work message per document, skipping any already sent for the same `s3_key` and `dedup_col` value."""
    message_id = deterministic_id("s3_key", dedup_col).alias("message_id")
    requests = documents.select(
        message_id, routing.work_message_body(F.array("s3_key"))
    )
    workspace.work_outbox.append_new(requests, "message_id")


def redrive_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Classify the documents referenced by the work queue's dead letters and requeue the retryable ones.

    A document's `action` is 'drop' if it is already done, 'park' if its object is missing, otherwise 'resend'. It is
    requeued once no matter how many dead letters reference it, and again only after a newer dead letter arrives.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    dead_letters = _read_dead_letters(workspace, "documents")
    decoded = with_keys(dead_letters, fields=["failed_keys", *KEY_FIELDS])
    failed_documents = (
        decoded.select("message_id", "dead_at", F.explode("keys").alias("s3_key"))
        .groupBy("s3_key")
        .agg(
            F.count_distinct("message_id").alias("letters"),
            F.max("dead_at").alias("last_dead_at"),
        )
    )
    enriched = workspace.objects.with_last_modified(failed_documents).join(
        workspace.state.read(), "s3_key", "left"
    )
    action = (
        F.when(state.is_done(), "drop")
        .when(F.col("last_modified").isNull(), "park")
        .otherwise("resend")
    )
    documents = materialize(
        enriched.select(*failed_documents.columns, action.alias("action")),
        "dead-documents",
    )
    malformed = decoded.filter("malformed").select(*dead_letters.columns)
    run_concurrently(
        spark,
        lambda: _requeue_documents(
            workspace, documents.filter(F.col("action") == "resend"), "last_dead_at"
        ),
        lambda: workspace.table("parked_documents").replace(
            documents.filter(F.col("action") == "park")
        ),
        lambda: workspace.table("quarantine/document_letters").replace(malformed),
    )
    return documents


def redrive_chunk_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resend notifications for the chunks in the downstream stage's dead-letter queue.

    A chunk's `action` is 'drop' if it is already done, 'park' if it is missing, 'wait' if it is in flight, otherwise
    'resend'. Resent chunks are marked as enqueued in the registry, so a rerun treats them as in flight. A rewritten
    chunk is resolved to its successor before it is classified and resent.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    dead_letters = with_chunk_key(_read_dead_letters(workspace, "chunks"))
    has_chunk_key = F.coalesce(F.col("chunk_key") != "", F.lit(False))
    existing = (
        workspace.chunks.pages()
        .select("chunk_key", F.lit(True))
        .distinct()
        .toDF("current_key", "exists")
    )
    action = (
        F.when(state.is_done(), "drop")
        .when(F.col("exists").isNull(), "park")
        .when(handover.in_flight(), "wait")
        .otherwise("resend")
    )
    classified = (
        dead_letters.filter(has_chunk_key)
        .groupBy("chunk_key")
        .agg(F.count("*").alias("letters"))
        .join(
            workspace.successors.read(), F.col("chunk_key") == F.col("old_key"), "left"
        )
        .withColumn("current_key", F.coalesce("new_key", "chunk_key"))
        .join(
            workspace.registry.read().withColumnRenamed("chunk_key", "current_key"),
            "current_key",
            "left",
        )
        .join(existing, "current_key", "left")
        .select("chunk_key", "letters", "status", action.alias("action"), "current_key")
    )
    with workspace.run("redrive-chunks") as run_id:
        chunks, _ = run_concurrently(
            spark,
            lambda: workspace.table("chunk_redrives").append(classified, run_id),
            lambda: workspace.table("quarantine/chunk_letters").replace(
                dead_letters.filter(~has_chunk_key), run_id
            ),
        )
        resent = (
            chunks.filter(F.col("action") == "resend")
            .select(F.col("current_key").alias("chunk_key"))
            .distinct()
        )
        workspace.registry.upsert(
            handover.enqueued(resent, F.current_timestamp()), run_id
        )
        workspace.chunk_outbox.append(
            handover.announcements(resent, F.lit(run_id)), run_id
        )
    return chunks.drop("current_key")


def reclaim_stuck_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reclaim documents that have been processing with no update for longer than the visibility timeout.

    Idle time is measured against the latest event in the log. A stuck document is requeued, or dead-lettered if its
    failed attempts have reached the max receive count. One message is sent each time the document gets stuck.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    events = workspace.input("state_events")
    current_state = state.merge(workspace.state.read(), get_unmerged_updates(workspace))
    attempts = F.coalesce("attempts", F.lit(0))
    processing = current_state.filter(F.col("status") == "processing").select(
        "s3_key",
        parse_iso_time(F.col("last_updated")).alias("last_updated"),
        attempts.alias("attempts"),
        F.when(attempts >= settings.max_receives, "dead_letter")
        .otherwise("requeue")
        .alias("action"),
    )
    now = events.select(F.max("event_time")).scalar()
    processing = materialize(
        processing.withColumn("idle_seconds", seconds_between("last_updated", now)),
        "processing",
    )
    stuck = processing.filter(
        F.col("last_updated").isNull()
        | (F.col("idle_seconds") > settings.visibility_seconds)
    )

    dead_letters = stuck.filter(F.col("action") == "dead_letter").select(
        deterministic_id("s3_key", "last_updated").alias("message_id"),
        F.lit("documents").alias("source_queue"),
        routing.dead_letter_body(F.array("s3_key")),
        F.current_timestamp().alias("dead_at"),
    )
    run_concurrently(
        spark,
        lambda: _requeue_documents(
            workspace, stuck.filter(F.col("action") == "requeue"), "last_updated"
        ),
        lambda: workspace.dead_letters.append_new(dead_letters, "message_id"),
    )
    return stuck.select("s3_key", "last_updated", "idle_seconds", "attempts", "action")
