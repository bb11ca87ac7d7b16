"""Jobs downstream of ingestion: consuming announced chunks and importing their statuses into the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.keys import deterministic_id
from quiremill.functions.strict_json import json_object
from quiremill.operators import handover
from quiremill.operators.joins import lookup_join, filter_by_keys
from quiremill.operators.messages import with_chunk_key
from quiremill.operators.pdfs import PAGE_SEPARATOR, read_payloads
from quiremill.operators.state import is_done
from quiremill.session import materialize, run_concurrently
from quiremill.settings import DEFAULTS, Settings
from quiremill.sinks.chunks import PAGE_COLUMNS
from quiremill.workspace import Workspace

_RECORD_SCHEMA = "chunk_key string, row_no bigint, s3_key string, page_num bigint, text string, scanned boolean"
_BAD_PAGE_SCHEMA = (
    "chunk_key string, row_no bigint, doc_id string, page_number bigint, verdict string"
)


def _resolve_chunk_outcomes(
    workspace: Workspace, announced_chunks: DataFrame, previous_outcomes: DataFrame
) -> DataFrame:
    """Return each announced chunk's `outcome` and `unread` flag. Replaced chunks are skipped."""

    def flag_keys(keys: DataFrame, flag_name: str) -> DataFrame:
        return keys.toDF("chunk_key").distinct().withColumn(flag_name, F.lit(True))

    outcome = (
        F.when(F.col("was_read"), "done")
        .when(is_done() | F.col("replaced"), "skipped")
        .when(F.col("has_rows"), "done")
        .otherwise("failed")
    )
    return (
        announced_chunks.join(workspace.registry.read(), "chunk_key", "left")
        .join(
            flag_keys(workspace.chunks.pages().select("chunk_key"), "has_rows"),
            "chunk_key",
            "left",
        )
        .join(
            flag_keys(workspace.successors.read().select("old_key"), "replaced"),
            "chunk_key",
            "left",
        )
        .join(
            flag_keys(
                previous_outcomes.filter(is_done("outcome")).select("chunk_key"),
                "was_read",
            ),
            "chunk_key",
            "left",
        )
        .select(
            "chunk_key",
            outcome.alias("outcome"),
            (is_done(outcome) & F.isnull("was_read")).alias("unread"),
        )
    )


def consume_announced_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract page text records from announced chunks that aren't done, and write scanned pages out for OCR.

    Invalid pages are quarantined individually. A chunk with no file fails and is sent to the dead-letter queue. The
    registry is updated last, and no chunk is read twice. Returns each announced chunk with its `outcome` and, if it
    was read, its counts of records, scanned pages and invalid pages, and the MD5 of its concatenated text.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    outcomes_table = workspace.table(
        "chunk_outcomes", "chunk_key string, outcome string, unread boolean"
    )
    records_table = workspace.table("page_text_records", _RECORD_SCHEMA)
    bad_pages_table = workspace.table("quarantine/announced_pages", _BAD_PAGE_SCHEMA)
    messages = with_chunk_key(workspace.all_announcements())
    has_chunk_key = F.coalesce(F.col("chunk_key") != "", F.lit(False))
    is_valid = F.col("verdict") == "ok"
    is_scanned = F.col("kind") == "scanned"

    with workspace.run("consume-chunks") as run:
        announced_chunks = messages.filter(has_chunk_key).select("chunk_key").distinct()
        chunks = outcomes_table.replace(
            _resolve_chunk_outcomes(workspace, announced_chunks, outcomes_table.read()),
            run,
        )
        unread_locations = filter_by_keys(
            workspace.chunks.places(), chunks.filter("unread").select("chunk_key")
        )
        pages = materialize(
            read_payloads(workspace.chunks.with_payloads(unread_locations)),
            "announced-pages",
        )
        texts = pages.filter(is_valid).withColumnsRenamed(
            {"doc_id": "s3_key", "page_number": "page_num"}
        )
        dead_letters = chunks.filter(F.col("outcome") == "failed").select(
            deterministic_id("chunk_key", "outcome").alias("message_id"),
            F.lit("chunks").alias("source_queue"),
            json_object(s3_key=F.col("chunk_key")).alias("body"),
            F.current_timestamp().alias("dead_at"),
        )
        run_concurrently(
            spark,
            lambda: records_table.append(texts.withColumn("scanned", is_scanned), run),
            lambda: workspace.table("scanned_pages").append(
                pages.filter(is_scanned).select(*PAGE_COLUMNS), run
            ),
            lambda: bad_pages_table.append(pages.filter(~is_valid), run),
            lambda: workspace.table("quarantine/chunk_messages").replace(
                messages.filter(~has_chunk_key).distinct(), run
            ),
            lambda: workspace.dead_letters.append_new(dead_letters, "message_id", run),
        )
        registry_updates = workspace.registry.read().join(
            chunks.filter(F.col("outcome") != "skipped"), "chunk_key"
        )
        workspace.registry.upsert(
            registry_updates.withColumn("status", F.col("outcome")), run
        )

    # Each group holds one chunk's text, so the collected list is bounded by the chunk size limit.
    ordered_texts = F.sort_array(F.collect_list(F.struct("row_no", "text")))["text"]
    processed_pages = records_table.read().unionByName(
        bad_pages_table.read(), allowMissingColumns=True
    )
    chunk_stats = processed_pages.groupBy("chunk_key").agg(
        F.count("text").alias("records"),
        F.count_if("scanned").alias("scanned_pages"),
        F.count("verdict").alias("bad_pages"),
        F.md5(F.array_join(ordered_texts, PAGE_SEPARATOR)).alias("text_md5"),
    )
    return lookup_join(chunks.drop("unread"), chunk_stats, "chunk_key")


def import_chunk_statuses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downstream status changes into the registry without overwriting a more recent enqueue.

    Changes are applied in event-time order, so late-arriving changes are ordered correctly on the next import, and
    imports are idempotent. Changes with an unknown status or chunk are quarantined. Returns each entry with its
    `previous_status`, the timestamp of the last applied change, and its number of `outdated` changes.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    previous_registry = workspace.registry.read()
    with workspace.run("import-statuses") as run:
        changes = materialize(
            handover.classify_changes(
                workspace.input("chunk_status_changes"), previous_registry
            ),
            "changes",
        )
        invalid_changes = changes.dropna(subset="reason").drop("outdated")
        imported, _ = run_concurrently(
            spark,
            lambda: workspace.table("status_imports").replace(
                handover.apply_changes(previous_registry, changes), run
            ),
            lambda: workspace.table("quarantine/status_changes").replace(
                invalid_changes, run
            ),
        )
        workspace.registry.upsert(
            imported.filter("not status <=> previous_status"), run
        )
    return workspace.registry.read().join(imported.drop("status", "ts"), "chunk_key")
