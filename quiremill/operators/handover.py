"""Hand chunks over to the downstream stage: registry entries, queue notifications and status tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiremill.functions.keys import deterministic_id
from quiremill.functions.payloads import byte_length, page_size
from quiremill.functions.strict_json import json_object
from quiremill.functions.times import period_number
from quiremill.operators.joins import lookup_join
from quiremill.operators.messages import with_chunk_key
from quiremill.operators.state import STATUSES, is_done


def in_flight(status_col: str = "status") -> Column:
    """Return whether a chunk is enqueued or processing downstream. Never null."""
    return F.coalesce(F.col(status_col).isin("enqueued", "processing"), F.lit(False))


def enqueued(chunks: DataFrame, enqueued_at: Column) -> DataFrame:
    """Build registry entries that mark the chunks as enqueued for the downstream stage."""
    return chunks.select(
        "chunk_key",
        F.lit("enqueued").alias("status"),
        F.unix_seconds(enqueued_at).alias("ts"),
    )


def build_new_entries(chunks: DataFrame, registry: DataFrame) -> DataFrame:
    """Build entries for unregistered chunks. Expects one row per chunk, with its `written_at`."""
    return enqueued(
        chunks.join(registry, "chunk_key", "left_anti"), F.col("written_at")
    )


def build_replacement_entries(
    replacements: DataFrame, registry: DataFrame
) -> DataFrame:
    """Build entries for chunks that replace a registered `old_key`: re-enqueue if in flight, else copy its entry."""
    return replacements.join(
        registry.withColumnRenamed("chunk_key", "old_key"), "old_key"
    ).select(
        "chunk_key",
        F.when(in_flight(), "enqueued").otherwise(F.col("status")).alias("status"),
        F.when(in_flight(), F.unix_seconds("written_at"))
        .otherwise(F.col("ts"))
        .alias("ts"),
    )


def classify_changes(changes: DataFrame, registry: DataFrame) -> DataFrame:
    """Deduplicate status changes, add any rejection `reason`, and flag those before the last enqueue as `outdated`."""
    entries = registry.select("chunk_key", "ts", F.lit(True).alias("registered"))
    is_known_status = F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
    reason = F.when(~is_known_status, "unknown_status").when(
        F.col("registered").isNull(), "unregistered"
    )
    is_outdated = F.coalesce(period_number("changed_at", 1) < F.col("ts"), F.lit(False))
    joined = lookup_join(changes.distinct(), entries, "chunk_key")
    return joined.select(
        *changes.columns, reason.alias("reason"), is_outdated.alias("outdated")
    )


def apply_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply classified changes to the registry, adding `previous_status`, `changed_at` and an `outdated` count.

    'processing' is ignored on a done chunk, so only the latest outcome and the latest 'processing' change affect
    the result. This avoids sorting each chunk's changes.
    """
    change = F.when(~F.col("outdated"), F.struct("changed_at", "change_id", "status"))
    is_start = F.col("status") == "processing"
    change_summary = changes.filter(F.col("reason").isNull()).groupBy("chunk_key")
    change_summary = change_summary.agg(
        F.max(F.when(~is_start, change)).alias("outcome"),
        F.max(change).alias("last"),
        F.count_if("outdated").alias("outdated"),
    )
    applied_change = F.when(
        is_done(F.coalesce("outcome.status", "status")), F.col("outcome")
    ).otherwise(F.col("last"))
    return registry.join(change_summary, "chunk_key", "left").select(
        "chunk_key",
        F.coalesce(applied_change["status"], "status").alias("status"),
        "ts",
        F.col("status").alias("previous_status"),
        applied_change["changed_at"].alias("changed_at"),
        F.coalesce("outdated", F.lit(0)).alias("outdated"),
    )


def announcements(chunks: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Add a notification message for each chunk, with a deterministic id derived from `chunk_key` and `id_cols`."""
    return chunks.withColumns(
        {
            "message_id": deterministic_id("chunk_key", *id_cols),
            "body": json_object(s3_key=F.col("chunk_key")),
            "sent_at": F.current_timestamp(),
        }
    )


def unannounced(
    registry: DataFrame, pages: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the enqueued registry entries whose chunk exists but has no notification message."""
    notified_chunks = (
        with_chunk_key(messages.select("body")).select("chunk_key").distinct()
    )
    return (
        registry.filter(F.col("status") == "enqueued")
        .join(pages.select("chunk_key").distinct(), "chunk_key", "left_semi")
        .join(notified_chunks, "chunk_key", "left_anti")
    )


def summarize_chunks(
    pages: DataFrame, registry: DataFrame, size_limit: int
) -> DataFrame:
    """Return each chunk's counts and sizes, its `fill` as a fraction of `size_limit`, and an `in_flight` flag."""
    chunks = pages.groupBy("chunk_key").agg(
        F.count("*").alias("pages"),
        F.count_distinct("doc_id").alias("documents"),
        F.sum(byte_length("page_bytes")).alias("payload_bytes"),
        F.sum(page_size("page_bytes")).alias("estimated_size"),
        (F.sum(page_size("page_bytes")) / size_limit).alias("fill"),
        F.max("written_at").alias("written_at"),
    )
    return chunks.join(registry, "chunk_key", "left").select(
        *chunks.columns, in_flight().alias("in_flight")
    )


def reconcile(pages: DataFrame, registry: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile stored pages, the registry and messages, returning the first applicable `finding` per chunk."""
    notifications = with_chunk_key(messages.select("message_id", "body")).filter(
        F.col("chunk_key") != ""
    )
    chunk_refs = (
        pages.select("chunk_key", F.lit("file").alias("trace"))
        .unionByName(registry.select("chunk_key", F.lit("entry").alias("trace")))
        .unionByName(
            notifications.select("chunk_key", "message_id"), allowMissingColumns=True
        )
    )
    chunks = chunk_refs.groupBy("chunk_key").agg(
        F.bool_or(F.col("trace").eqNullSafe("file")).alias("has_file"),
        F.bool_or(F.col("trace").eqNullSafe("entry")).alias("registered"),
        F.count_distinct("message_id").alias("announcements"),
    )
    finding = (
        F.when(~F.col("has_file"), "no_file")
        .when(~F.col("registered"), "unregistered")
        .when(F.col("announcements") == 0, "unannounced")
        .when(F.col("announcements") > 1, "announced_again")
        .otherwise("ok")
    )
    return chunks.withColumn("finding", finding)


def document_progress(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Count each document's chunks and pages completed downstream, and mark it `ready` once all pages are done."""
    pages_with_status = lookup_join(
        pages.select("chunk_key", "doc_id", "page_number"), registry, "chunk_key"
    )

    def count_distinct_if(column: str, condition: Column) -> Column:
        return F.count_distinct(F.when(condition, F.col(column)))

    progress = pages_with_status.groupBy("doc_id").agg(
        F.count_distinct("chunk_key").alias("chunks"),
        count_distinct_if("chunk_key", is_done()).alias("chunks_done"),
        count_distinct_if("chunk_key", in_flight()).alias("chunks_in_flight"),
        F.count_distinct("page_number").alias("pages"),
        count_distinct_if("page_number", is_done()).alias("pages_done"),
    )
    return progress.withColumn("ready", F.col("pages_done") == F.col("pages"))
