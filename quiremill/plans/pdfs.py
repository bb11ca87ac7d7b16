"""Jobs that process all PDFs in the input bucket. Each reads the objects once and avoids shuffling their content."""

from __future__ import annotations

import math
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.payloads import byte_length
from quiremill.operators import pdfs
from quiremill.operators.recognition import run_ocr
from quiremill.session import materialize
from quiremill.settings import DEFAULTS, Settings
from quiremill.sources.objects import propagate_fetch_errors, open_objects
from quiremill.sources.tables import SCHEMAS
from quiremill.workspace import Workspace

_SCANS_PER_TASK = 500


def _objects(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Fetch all objects. Those that can't be fetched are treated as unreadable; `validate_pdfs` reports the reason."""
    return open_objects(spark, data_dir, settings).fetch_all().drop("fetch_error")


def _resolve_splitter(settings: Settings) -> pdfs.PageSplitter | None:
    return resolve_name(settings.splitter) if settings.splitter else None


def validate_pdfs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each object's validation result and page count, and quarantine unreadable objects with the reason."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    objects = workspace.objects.fetch_all().withColumn(
        "size_bytes", byte_length("content")
    )
    verdicts = materialize(
        propagate_fetch_errors(pdfs.inspect_pdfs(objects, workspace.cut)).drop(
            "content_md5"
        ),
        "verdicts",
    )
    unreadable = verdicts.filter(F.col("verdict") != "ok").select(
        "s3_key", "verdict", "error"
    )
    workspace.table("quarantine/unreadable_objects").replace(unreadable)
    return verdicts.select("s3_key", "verdict", "pages", "size_bytes")


def split_pdf_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split readable PDFs into gzipped, self-contained single-page PDFs with dimensions, rotation and content MD5."""
    split_fn = (
        pdfs.splitter(_resolve_splitter(settings))
        if settings.splitter
        else pdfs.split_pdfs
    )
    pages = split_fn(_objects(spark, data_dir, settings)).filter(
        F.col("page_number").isNotNull()
    )
    metadata_columns = (
        [] if settings.splitter else ["width", "height", "rotation", "content_md5"]
    )
    return pdfs.to_page_records(pages, settings.bucket, *metadata_columns)


def extract_page_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the embedded text from each page of every readable PDF. Blank and scanned pages yield ''."""
    return pdfs.page_texts(
        _objects(spark, data_dir, settings), _resolve_splitter(settings)
    )


def extract_pdf_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a JSON record of each readable PDF's version, page count, title, producer and creation time."""
    records = pdfs.extract_document_metadata(
        _objects(spark, data_dir, settings), _resolve_splitter(settings)
    )
    return (
        Workspace(spark, data_dir, output_dir)
        .table("pdf_metadata", format="json")
        .replace(records)
    )


def route_pages_to_ocr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write scanned pages as page records for OCR. Pages with embedded text don't need OCR.

    Returns each readable document with its counts of text, scanned and blank pages, and its scanned page numbers.
    """
    pages = materialize(
        pdfs.classify_pages(
            _objects(spark, data_dir, settings), _resolve_splitter(settings)
        ),
        "page-kinds",
    )
    is_scanned = F.col("kind") == "scanned"
    scanned_pages = pdfs.to_page_records(pages.filter(is_scanned), settings.bucket)
    Workspace(spark, data_dir, output_dir, settings).table("scanned_pages").replace(
        scanned_pages
    )
    return pages.groupBy("s3_key").agg(
        *[
            F.count_if(F.col("kind") == kind).alias(f"{kind}_pages")
            for kind in ("text", "scanned", "blank")
        ],
        F.sort_array(F.collect_list(F.when(is_scanned, F.col("page_number")))).alias(
            "ocr_pages"
        ),
    )


def recognize_scanned_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run OCR on the pages written by `route_pages_to_ocr`, using the model in the `recognizer` setting.

    There is no built-in model. OCR is expensive, so a page is reprocessed only if its scan changes. Failed pages
    are quarantined and retried on the next run. Returns all page text records written so far.
    """
    if not settings.recognizer:
        raise ValueError("Name a text recognition model in the recognizer setting.")
    workspace = Workspace(spark, data_dir, output_dir, settings)
    texts_table = workspace.table(
        "recognized_texts", f"{SCHEMAS['page_texts']}, scan_md5 string"
    )
    scanned_pages = (
        workspace.table("scanned_pages")
        .read()
        .withColumnsRenamed({"doc_id": "s3_key", "page_number": "page_num"})
    )
    key_columns = ["s3_key", "page_num", "scan_md5"]
    pending_pages = scanned_pages.withColumn("scan_md5", F.md5("page_bytes")).join(
        texts_table.read(), key_columns, "left_anti"
    )

    # Partition by page with a fixed target count per task, so long documents don't cause skew.
    num_partitions = max(1, math.ceil(pending_pages.count() / _SCANS_PER_TASK))
    ocr_results = materialize(
        run_ocr(
            pending_pages.repartition(num_partitions, *key_columns),
            resolve_name(settings.recognizer),
        ),
        "recognized",
    )
    texts_table.append(ocr_results.filter(F.col("error").isNull()))
    workspace.table("quarantine/scanned_pages").replace(
        ocr_results.filter(F.col("error").isNotNull()).drop("text")
    )
    return texts_table.read().drop("scan_md5")
