"""Jobs that pack pages into chunks, publish chunks downstream, and report chunk contents and page locations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.keys import top_folder
from quiremill.functions.payloads import byte_length, page_size
from quiremill.operators import handover, pages
from quiremill.operators.pages import PAGE_KEY, LOCATION_COLUMNS
from quiremill.session import materialize
from quiremill.settings import DEFAULTS, SMALL_CHUNKS, Settings
from quiremill.sinks.chunks import RECEIPT_SCHEMA, build_catalogue_entries
from quiremill.sources.payloads import origin, payloads_from
from quiremill.sources.tables import read_table
from quiremill.workspace import Workspace


def repack(
    workspace: Workspace,
    selected_pages: DataFrame,
    load_payloads: Callable[[DataFrame], DataFrame],
    run_id: str,
    open_bins: DataFrame | None = None,
    also_store: Sequence[str] = (),
) -> DataFrame:
    """Bin-pack `selected_pages` by `lane` and `page_size`, and return the receipts for copying them from `origin`.

    The packing plan is sent to the source files, so payloads are shuffled only once, to their chunks, at any plan size.
    """
    page_metadata = selected_pages.select(
        *LOCATION_COLUMNS,
        *PAGE_KEY,
        *also_store,
        "s3_source",
        "origin",
        "lane",
        "page_size",
    )
    plan = pages.assign_chunks(
        page_metadata, PAGE_KEY, workspace.settings.chunk_bytes, open_bins
    )
    chunk_cols = ["lane", "chunk_no"]
    sorted_pages = (
        load_payloads(plan)
        .repartition(*chunk_cols)
        .sortWithinPartitions(*chunk_cols, "slot")
    )
    return workspace.chunks.write(
        sorted_pages, run_id, F.concat_ws("/", *chunk_cols), also_store=also_store
    )


def pack_pages(
    spark: SparkSession, data_dir: str, settings: Settings = SMALL_CHUNKS
) -> DataFrame:
    """Assign every stored row to a new chunk in its lane, filling each chunk until it reaches the size limit."""
    page_sizes = pages.compute_page_sizes(read_table(spark, data_dir, "chunk_pages"))
    assignments = pages.assign_chunks(
        page_sizes, PAGE_KEY + LOCATION_COLUMNS, settings.chunk_bytes
    )
    return assignments.select(
        *LOCATION_COLUMNS, "lane", "page_size", "chunk_no", "running_size"
    )


def write_page_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the latest copy of each page to size-bounded chunks per top-level folder, then register and publish them.

    This builds a separate chunk store, so use a dedicated output directory. Pages written by earlier runs are
    skipped, and each lane's chunk numbering continues. Returns one row per chunk, with counts read from its file.
    """
    workspace = Workspace(spark, None, output_dir, settings)
    source_pages = read_table(spark, data_dir, "chunk_pages").select("*", origin())
    load_payloads = partial(payloads_from, source_pages, "page_bytes")
    packed_table = workspace.table(
        "packed_pages", f"{RECEIPT_SCHEMA}, lane string, chunk_no bigint"
    )
    with workspace.run("write-chunks") as run_id:
        latest_pages = pages.latest_copies(
            source_pages, "s3_source", "origin", page_size=page_size("page_bytes")
        )
        new_pages = latest_pages.join(
            packed_table.read(), PAGE_KEY, "left_anti"
        ).withColumn("lane", top_folder(F.col("doc_id")))
        next_chunks = (
            packed_table.read()
            .groupBy("lane")
            .agg((F.max("chunk_no") + 1).alias("open_bin"))
        )
        next_chunks = next_chunks.withColumns(
            {"open_size": F.lit(0), "open_items": F.lit(0)}
        )
        receipts = packed_table.append(
            repack(workspace, new_pages, load_payloads, run_id, next_chunks), run_id
        )
        workspace.hand_over(build_catalogue_entries(receipts), run_id)

    chunk_numbers = (
        packed_table.read()
        .select("lane", "chunk_no", F.col("file_key").alias("chunk_key"))
        .distinct()
    )
    chunk_stats = (
        workspace.chunks.pages()
        .groupBy("chunk_key")
        .agg(
            F.count("*").alias("pages"),
            F.count_distinct("doc_id").alias("documents"),
            F.sum(byte_length("page_bytes")).alias("payload_bytes"),
        )
    )
    return chunk_numbers.join(chunk_stats, "chunk_key").select(
        "lane", "chunk_no", *chunk_stats.columns
    )


def register_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Insert unregistered chunks into the registry as enqueued. Existing entries are never modified.

    Returns the updated registry with `inserted` and `was_in_flight` flags.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    existing_entries = workspace.registry.read()
    chunks = (
        workspace.chunks.pages()
        .groupBy("chunk_key")
        .agg(F.max("written_at").alias("written_at"))
    )
    with workspace.run("register") as run_id:
        workspace.registry.upsert(
            handover.build_new_entries(chunks, existing_entries), run_id
        )
    existing_flags = existing_entries.select(
        "chunk_key",
        F.lit(False).alias("inserted"),
        handover.in_flight().alias("was_in_flight"),
    )
    return (
        workspace.registry.read()
        .join(existing_flags, "chunk_key", "left")
        .fillna({"inserted": True, "was_in_flight": False})
    )


def publish_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a message for each enqueued chunk that exists and is still unpublished, and return the new messages."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    with workspace.run("publish") as run_id:
        registry = workspace.registry.read()
        stored_pages = workspace.chunks.pages()
        unpublished_chunks = handover.unannounced(
            registry, stored_pages, workspace.all_announcements()
        )
        messages = materialize(
            handover.announcements(unpublished_chunks), "announcements"
        )
        workspace.chunk_outbox.append(messages, run_id)
    return messages.select("chunk_key", "ts", "body")


def chunk_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize each written chunk's contents, fill level and whether it is still in flight downstream."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    return handover.summarize_chunks(
        workspace.chunks.pages(), workspace.registry.read(), settings.chunk_bytes
    )


def latest_stored_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the latest copy of each page, dropping duplicates caused by retries and concurrent workers.

    Returns each selected copy's source location, its payload MD5 and the number of copies.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    latest_pages = pages.latest_copies(workspace.chunks.places(), "s3_source", "origin")
    written_pages = workspace.table("latest_pages").replace(
        workspace.chunks.with_payloads(latest_pages)
    )
    return written_pages.select(
        *PAGE_KEY,
        *LOCATION_COLUMNS,
        "s3_source",
        F.md5("page_bytes").alias("payload_md5"),
        "copies",
    )


def page_locator_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write an index that maps each document's page ranges to chunks."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    ranges = pages.page_ranges(workspace.chunks.pages())
    return workspace.table("page_index").replace(
        ranges.sortWithinPartitions("doc_id", "first_page")
    )


def downstream_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report downstream progress per document. A document is `ready` once every page is in a done chunk."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    return handover.document_progress(
        workspace.chunks.pages(), workspace.registry.read()
    )


def chunk_replay_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Group chunks that share documents, so each group can be replayed or expired without splitting a document."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    return pages.replay_groups(workspace.chunks.pages())
