"""Jobs that process plain-text documents and per-page OCR output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.payloads import byte_length, gzipped, page_size
from quiremill.operators import texts
from quiremill.operators.pages import PAGE_KEY, assign_chunks
from quiremill.session import run_concurrently
from quiremill.settings import DEFAULTS, SMALL_CHUNKS, Settings
from quiremill.sources.tables import read_table
from quiremill.workspace import Workspace


def split_text_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split plain-text documents into pages of a fixed number of code points, so they can be batched like PDF pages."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return texts.split_texts(documents, settings.text_page_chars)


def batch_text_documents(
    spark: SparkSession, data_dir: str, settings: Settings = SMALL_CHUNKS
) -> DataFrame:
    """Plan the chunks for plain-text documents, one lane per source, and return per-chunk statistics."""
    lane = F.coalesce("source", F.lit("")).alias("lane")
    documents = read_table(spark, data_dir, "documents").select("doc_id", lane, "text")
    pages = texts.split_texts(documents, settings.text_page_chars)
    page_sizes = pages.select(
        *PAGE_KEY, "lane", page_size("page_text").alias("page_size")
    )
    return (
        assign_chunks(page_sizes, PAGE_KEY, settings.chunk_bytes)
        .groupBy("lane", "chunk_no")
        .agg(
            F.count("*").alias("pages"),
            F.count_if((F.col("slot") == 0) | (F.col("page_number") == 0)).alias(
                "documents"
            ),
            F.sum("page_size").alias("total_size"),
        )
    )


def write_text_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest text for each page and quarantine records without a valid page number."""
    workspace = Workspace(spark, data_dir, output_dir)
    records = workspace.input("page_texts")
    text_pages, _ = run_concurrently(
        spark,
        lambda: workspace.table("text_pages").replace(texts.current_texts(records)),
        lambda: workspace.table("quarantine/page_texts").replace(
            records.filter(~texts.has_page_number())
        ),
    )
    return text_pages


def gzip_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gzip each page's latest text individually. The compressed bytes are deterministic across runs."""
    pages = texts.current_texts(read_table(spark, data_dir, "page_texts"))
    return pages.withColumn("page_bytes", gzipped(F.col("text").cast("binary"))).select(
        "s3_key",
        "page_num",
        "page_bytes",
        byte_length("page_bytes").alias("gzip_bytes"),
        byte_length("text").alias("raw_bytes"),
        F.md5("text").alias("raw_md5"),
    )


def assemble_document_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Concatenate each document's page texts with form feeds, then write the full text and its JSON metadata."""
    workspace = Workspace(spark, data_dir, output_dir)
    pages = texts.current_texts(workspace.input("page_texts"))
    documents = workspace.table("document_texts").replace(texts.assemble(pages))
    workspace.table("document_text_metadata", format="json").replace(
        documents.drop("text")
    )
    return documents
