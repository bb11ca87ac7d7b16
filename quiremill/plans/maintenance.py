"""Page store maintenance jobs: compaction, purging and document replacement.

Each job writes its new files first and then updates the catalogue atomically. Existing files are never
modified, so in-progress reads can finish.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.payloads import page_size
from quiremill.functions.times import parse_iso_time
from quiremill.ingestion import Ingest, log_attempts, outcomes_of
from quiremill.operators.audits import page_coverage
from quiremill.operators.handover import in_flight
from quiremill.operators.joins import lookup_join, filter_by_keys
from quiremill.operators.pages import (
    PAGE_KEY,
    LOCATION_COLUMNS,
    latest_copies,
    count_rows_per_document,
)
from quiremill.operators.pdfs import inspect_pdfs
from quiremill.operators.state import build_state_from_outcomes, is_done
from quiremill.plans.audits import get_done_documents, validate_payloads
from quiremill.plans.chunks import repack
from quiremill.session import materialize
from quiremill.settings import DEFAULTS, Settings
from quiremill.sinks.chunks import build_catalogue_entries
from quiremill.sources.objects import Wanted, propagate_fetch_errors
from quiremill.workspace import Workspace

# File age is measured as of the start of the bucket listing. An earlier time can only reduce the set of unused files.
INVENTORY_SNAPSHOT_SETTINGS = Settings(now="2025-03-10T00:00:00Z")


def compact_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compact undersized chunks already consumed downstream into full-size chunks, deduplicating their pages.

    The new chunks replace the old ones in the registry with status 'done' and are not announced. Moved pages keep
    their `written_at`, so they don't take precedence over newer copies elsewhere. Returns every row in the
    compacted store with its previous location.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    with workspace.run("compact") as run:
        page_sizes = workspace.chunks.places(page_size("page_bytes").alias("page_size"))
        done_chunks = workspace.registry.read().filter(is_done()).select("chunk_key")
        candidates = materialize(
            lookup_join(page_sizes, done_chunks, "chunk_key", "inner"),
            "compaction-candidates",
        )
        chunk_sizes = candidates.groupBy("chunk_key").agg(
            F.sum("page_size").alias("size")
        )
        small_chunks = workspace.table("compacted_chunks").append(
            chunk_sizes.filter(F.col("size") < settings.chunk_bytes), run
        )

        # Use a single lane so only one undersized chunk remains. Packing is still parallelized within a lane.
        deduplicated = latest_copies(
            lookup_join(candidates, small_chunks, "chunk_key", "left_semi"),
            "page_size",
            "s3_source",
            "origin",
        )
        single_lane_pages = deduplicated.withColumn("lane", F.lit(""))
        receipts = repack(
            workspace,
            single_lane_pages,
            workspace.chunks.with_payloads,
            run,
            also_store=["written_at"],
        )
        page_moves = workspace.table("page_moves").append(receipts, run)

        new_files = build_catalogue_entries(page_moves)
        registry_entries = new_files.select(
            "chunk_key",
            F.lit("done").alias("status"),
            F.unix_seconds("written_at").alias("ts"),
        )
        catalogue_changes = new_files.unionByName(
            small_chunks.select("chunk_key"), allowMissingColumns=True
        )
        workspace.commit_chunks(catalogue_changes, run, registry_entries)

    old_locations = page_moves.select(
        F.col("file_key").alias("chunk_key"),
        F.col("file_row").alias("row_no"),
        F.struct(*LOCATION_COLUMNS).alias("origin"),
    )
    current_pages = workspace.chunks.pages().select(
        *LOCATION_COLUMNS, *PAGE_KEY, F.md5("page_bytes").alias("payload_md5")
    )
    return current_pages.join(old_locations, LOCATION_COLUMNS, "left").select(
        *[
            F.coalesce(f"origin.{name}", name).alias(f"old_{name}")
            for name in LOCATION_COLUMNS
        ],
        *PAGE_KEY,
        "payload_md5",
        F.col("origin").isNotNull().alias("moved"),
        "chunk_key",
    )


def _rewrite_chunks_excluding(
    workspace: Workspace, documents: DataFrame, chunks: DataFrame, run: str
) -> DataFrame:
    """Rewrite `chunks` without the pages of `documents` and return each `old_key` with its new file.

    The remaining rows are unchanged, and only their payloads are read. No file is written for a chunk left empty.
    """
    affected_rows = filter_by_keys(
        workspace.chunks.places(), chunks.select("chunk_key")
    )
    remaining_rows = workspace.chunks.with_payloads(
        lookup_join(affected_rows, documents.select("doc_id"), "doc_id", "left_anti")
    )
    sorted_rows = remaining_rows.withColumnRenamed("chunk_key", "old_key").repartition(
        "old_key"
    )
    sorted_rows = sorted_rows.sortWithinPartitions("old_key", "row_no")
    receipts = workspace.chunks.write(
        sorted_rows, run, F.col("old_key"), also_store=["row_no", "written_at"]
    )
    rewritten = workspace.table("rewritten_chunks").append(
        build_catalogue_entries(receipts, F.col("old_key")), run
    )
    return chunks.select(F.col("chunk_key").alias("old_key")).join(
        rewritten, "old_key", "left"
    )


def purge_failed_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Remove the pages of failed documents from the store, rewriting only the affected chunks.

    Returns each chunk with its row counts before and after, and its `action`: 'untouched', 'deferred' while in
    flight downstream, 'removed' if no rows remain, or 'rewritten'. A rewritten chunk gets a new key, which is
    recorded in the `chunk_successors` table.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    failed_ids = (
        workspace.state.read()
        .filter(F.col("status") == "failed")
        .select(F.col("s3_key").alias("doc_id"))
    )
    action = (
        F.when(F.col("leftovers") == 0, "untouched")
        .when(in_flight(), "deferred")
        .when(F.col("leftovers") == F.col("rows_before"), "removed")
        .otherwise("rewritten")
    )
    with workspace.run("purge") as run:
        chunk_actions = (
            lookup_join(
                workspace.chunks.pages(),
                failed_ids.withColumn("leftover", F.lit(True)),
                "doc_id",
            )
            .groupBy("chunk_key")
            .agg(
                F.count("*").alias("rows_before"),
                F.count("leftover").alias("leftovers"),
            )
            .join(workspace.registry.read(), "chunk_key", "left")
            .select("chunk_key", "rows_before", "leftovers", action.alias("action"))
        )
        plan = workspace.table("purges").append(chunk_actions, run)
        affected_chunks = plan.filter(F.col("action").isin("removed", "rewritten"))
        rewrites = _rewrite_chunks_excluding(
            workspace, failed_ids, affected_chunks, run
        )
        workspace.swap_chunks(rewrites, run)

    counts = (
        workspace.chunks.pages()
        .groupBy("chunk_key")
        .agg(F.count("*").alias("rows_after"))
    )
    counts_with_old_key = counts.join(
        rewrites.dropna(subset="chunk_key"), "chunk_key", "left"
    )
    rows_after = counts_with_old_key.select(
        F.coalesce("old_key", "chunk_key").alias("chunk_key"), "rows_after"
    )
    return plan.join(rows_after, "chunk_key", "left").fillna(0, ["rows_after"])


def _was_overwritten() -> Column:
    """Return a predicate matching objects that may have been overwritten since their last state update."""
    uploaded_at = F.col("last_modified")
    state_updated_at = parse_iso_time(F.col("last_updated"))
    return uploaded_at.isNotNull() & (
        state_updated_at.isNull() | (uploaded_at > state_updated_at)
    )


def reprocess_overwritten_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reprocess documents that were overwritten after being marked done, which regular ingestion always skips.

    If the new version is readable, its pages atomically replace all existing ones ('replaced'). Otherwise the
    existing pages are retained ('kept'). Returns each overwritten document with its row counts before and after.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    done_documents = workspace.objects.with_last_modified(
        workspace.state.read().filter(is_done())
    )
    stale_documents = count_rows_per_document(
        done_documents.filter(_was_overwritten()).select("s3_key"),
        workspace.chunks.pages(),
        "old_rows",
    )
    with workspace.run("reprocess") as run:
        plan = workspace.table("reprocess/documents").append(stale_documents, run)
        receipts = Ingest(workspace).store_pages(Wanted.of(plan), run)
        replaced = outcomes_of(receipts).filter(F.col("verdict") == "ok")

        replaced_ids = replaced.select(F.col("s3_key").alias("doc_id"))
        old_rows = lookup_join(
            workspace.chunks.pages(), replaced_ids, "doc_id", "left_semi"
        )
        affected_chunks = workspace.table("reprocess/chunks").append(
            old_rows.select("chunk_key").distinct(), run
        )
        workspace.swap_chunks(
            _rewrite_chunks_excluding(workspace, replaced_ids, affected_chunks, run),
            run,
            build_catalogue_entries(receipts),
        )
        log_attempts(workspace, replaced, run)
        with_state = replaced.join(workspace.state.read(), "s3_key").withColumn(
            "occurrences", F.lit(1)
        )
        workspace.state.upsert(build_state_from_outcomes(with_state), run)

    return (
        count_rows_per_document(plan, workspace.chunks.pages(), "rows_now")
        .join(
            replaced.select("s3_key", F.lit("replaced").alias("action")),
            "s3_key",
            "left",
        )
        .select(
            "s3_key",
            F.coalesce("action", F.lit("kept")).alias("action"),
            "old_rows",
            "rows_now",
        )
    )


def _plan_repairs(workspace: Workspace, incomplete_documents: DataFrame) -> DataFrame:
    """Assign a repair `action` to documents with missing pages. Only sources that appear unchanged are fetched."""
    sources = workspace.objects.with_last_modified(
        incomplete_documents.join(workspace.state.read(), "s3_key")
    )
    sources = materialize(
        sources.withColumn("overwritten", _was_overwritten()), "repair-sources"
    )
    fetch_requests = Wanted.of(
        sources.filter("last_modified is not null and not overwritten")
    )
    verdicts = propagate_fetch_errors(
        inspect_pdfs(workspace.objects.fetch(fetch_requests), workspace.cut)
    )
    action = (
        F.when(F.col("last_modified").isNull(), "source_gone")
        .when(
            F.col("overwritten") | (F.col("pages") != F.col("total_pages")),
            "source_changed",
        )
        .when(F.col("verdict") != "ok", "source_unreadable")
        .otherwise("repaired")
    )
    return sources.join(verdicts, "s3_key", "left").select(
        *incomplete_documents.columns, action.alias("action")
    )


def repair_lost_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restore pages with no valid copy for documents marked done, which regular ingestion would never recover.

    Only missing pages are written, and only from the original, unchanged source file. Returns each affected document
    with its `lost_pages` count and its row counts before and after. Its `action` is 'repaired', 'source_gone',
    'source_unreadable' or 'source_changed'. Use `reprocess_overwritten_documents` for changed sources.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    documents = get_done_documents(workspace)
    with workspace.run("repair") as run:
        locations = filter_by_keys(
            workspace.chunks.places().select(*PAGE_KEY, "origin"),
            documents.select("doc_id"),
        )
        copies = validate_payloads(workspace, workspace.chunks.with_payloads(locations))
        valid_pages = materialize(
            copies.filter(F.col("verdict") == "ok").select(*PAGE_KEY).distinct(),
            "sound-pages",
        )
        missing_counts = (
            page_coverage(documents, valid_pages)
            .select("doc_id", "missing_pages")
            .toDF("s3_key", "lost_pages")
        )
        repair_actions = _plan_repairs(
            workspace, missing_counts.filter(F.col("lost_pages") > 0)
        )
        plan = workspace.table("repairs").append(
            count_rows_per_document(
                repair_actions, workspace.chunks.pages(), "old_rows"
            ),
            run,
        )

        fetch_requests = Wanted.of(plan.filter(F.col("action") == "repaired"))
        receipts = Ingest(workspace).store_pages(
            fetch_requests,
            run,
            skip=filter_by_keys(valid_pages, fetch_requests.keys.toDF("doc_id")),
        )
        workspace.hand_over(build_catalogue_entries(receipts), run)
    return count_rows_per_document(plan, workspace.chunks.pages(), "rows_now")


def list_unused_chunk_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = INVENTORY_SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Write the list of chunk files that were retired, or orphaned by a failed task, and are no longer needed.

    Covers the output bucket listing and the workspace's own files. A file is retained while it has visible rows,
    while it is in flight downstream, and until it is known to be older than the grace period, since a running job
    may own it. No job deletes stored files; use this list with the storage system's expiration mechanism.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    if run := workspace.unfinished_run():
        raise RuntimeError(
            f"Run {run} is unfinished and may still need files that aren't in the catalogue."
        )
    now = (
        dt.datetime.fromisoformat(settings.now)
        if settings.now
        else dt.datetime.now(dt.UTC)
    )
    key = F.col("file_key")
    is_past_grace_period = F.col("last_modified") < now - dt.timedelta(
        hours=settings.grace_hours
    )
    is_chunk_file = key.startswith(f"{workspace.chunks.prefix}/") & ~key.endswith("/")
    chunk_files = workspace.with_inherited(
        workspace.chunks.listing(), "chunk_files", only=is_chunk_file
    )
    unused_files = (
        chunk_files.filter(is_past_grace_period)
        .dropDuplicates(["file_key"])
        .join(
            workspace.chunks.pages().select("chunk_key").distinct(),
            key == F.col("chunk_key"),
            "left_anti",
        )
        .join(workspace.registry.read(), key == F.col("chunk_key"), "left")
        .filter(~in_flight())
        .select(
            *chunk_files.columns, F.col("chunk_key").isNotNull().alias("registered")
        )
    )
    return workspace.table("unused_chunk_files").replace(unused_files)
