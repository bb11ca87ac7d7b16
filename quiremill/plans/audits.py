"""Jobs that audit stored pages and verify them by reassembling the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.operators import audits, handover, pdfs
from quiremill.operators.joins import lookup_join
from quiremill.operators.pages import PAGE_KEY, LOCATION_COLUMNS, latest_copies
from quiremill.operators.state import is_done
from quiremill.session import materialize
from quiremill.settings import DEFAULTS, Settings
from quiremill.workspace import Workspace


def get_done_documents(workspace: Workspace) -> DataFrame:
    """Return `doc_id` and `total_pages` for done documents, whose pages should all be stored."""
    done_documents = workspace.state.read().filter(
        is_done() & F.col("total_pages").isNotNull()
    )
    return done_documents.select(F.col("s3_key").alias("doc_id"), "total_pages")


def validate_payloads(workspace: Workspace, stored_pages: DataFrame) -> DataFrame:
    """Run `inspect_payloads`, but only require pages from text files or custom splitters to decompress."""
    verdicts = pdfs.inspect_payloads(stored_pages)
    non_pdf_documents = (
        workspace.receipts.read()
        .filter(~F.col("is_pdf") & F.isnotnull("file_key"))
        .select("doc_id", "is_pdf")
    )
    verdict = F.when(
        (F.col("verdict") == "bad_page") & ~F.col("is_pdf"), "ok"
    ).otherwise(F.col("verdict"))
    return (
        lookup_join(verdicts, non_pdf_documents.distinct(), "doc_id")
        .withColumn("verdict", verdict)
        .select(*verdicts.columns)
    )


def verify_stored_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that every stored payload decompresses to a readable single-page PDF, and quarantine invalid rows."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    stored_pages = workspace.chunks.pages().select(
        *LOCATION_COLUMNS, *PAGE_KEY, "page_bytes"
    )
    verdicts = materialize(
        validate_payloads(workspace, stored_pages).drop("content_md5"), "page-verdicts"
    )
    workspace.table("quarantine/stored_pages").replace(
        verdicts.filter(F.col("verdict") != "ok")
    )
    return verdicts


def audit_lost_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find done documents with missing or extra pages, for example because a worker crashed before flushing."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    coverage = audits.page_coverage(
        get_done_documents(workspace), workspace.chunks.pages()
    )
    has_mismatch = (F.col("missing_pages") > 0) | (F.col("extra_pages") > 0)
    return coverage.filter(has_mismatch).withColumnRenamed("doc_id", "s3_key")


def audit_page_copies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report duplicate pages, their storage overhead and whether their contents conflict."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    return audits.repeated_pages(workspace.chunks.pages())


def reconcile_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile chunk files, registry entries and announcements to find incomplete handovers."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    return handover.reconcile(
        workspace.chunks.pages(),
        workspace.registry.read(),
        workspace.all_announcements(),
    )


def reassemble_pdfs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild done documents from the latest valid copy of each page, to recover sources removed from the bucket.

    Writes the PDFs to one table and the documents with missing or invalid pages to another. Returns each
    rebuilt document with the page count and content MD5 read from its new PDF.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    documents = get_done_documents(workspace).filter(F.col("total_pages") >= 1)
    in_range = (F.col("page_number") >= 0) & (
        F.col("page_number") < F.col("total_pages")
    )
    candidate_pages = lookup_join(
        workspace.chunks.places().drop("s3_source"), documents, "doc_id", "inner"
    ).filter(in_range)

    inspected_pages = pdfs.inspect_payloads(
        workspace.chunks.with_payloads(
            candidate_pages.withColumn("lies_at", F.col("origin"))
        )
    )
    latest_pages = latest_copies(
        inspected_pages.filter(F.col("verdict") == "ok"), origin=F.col("lies_at")
    )
    latest_pages = materialize(
        latest_pages.select(*PAGE_KEY, "origin"), "chosen-copies"
    )
    page_counts = documents.join(
        latest_pages.groupBy("doc_id").agg(F.count("*").alias("sound_pages")),
        "doc_id",
        "left",
    )
    incomplete = page_counts.fillna(0, ["sound_pages"]).filter(
        F.col("sound_pages") < F.col("total_pages")
    )
    incomplete = workspace.table("incomplete_documents").replace(incomplete)

    page_locations = lookup_join(
        latest_pages, incomplete.select("doc_id"), "doc_id", "left_anti"
    )
    rebuilt_pdfs = workspace.table("rebuilt_pdfs").replace(
        pdfs.merge_pages_to_pdfs(workspace.chunks.with_payloads(page_locations))
    )
    return pdfs.inspect_pdfs(rebuilt_pdfs.drop("error")).select(
        "doc_id", "pages", "content_md5"
    )
