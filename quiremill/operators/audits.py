"""Data quality checks for stored pages: completeness, duplicates and reconciliation with the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiremill.functions.payloads import byte_length, unzipped_digest
from quiremill.operators.joins import lookup_join
from quiremill.operators.pages import PAGE_KEY, RECENCY_ORDER


def page_coverage(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the stored, missing and extra pages of each `doc_id` relative to its `total_pages`.

    The expected page range is never generated. The first missing page is either 0 or directly follows a stored
    page, so it is the smallest of those candidates that is in range and not stored.
    """
    page_number = F.col("page_number")
    page_and_successor = F.stack(
        F.lit(2),
        page_number,
        F.lit(True),
        F.try_add(page_number, F.lit(1)),
        F.lit(False),
    )
    candidates = (
        pages.select("doc_id", page_and_successor.alias("page_number", "stored"))
        .union(documents.select("doc_id", F.lit(0), F.lit(False)))
        .groupBy(*PAGE_KEY)
        .agg(F.max("stored").alias("stored"))
    )
    is_expected = (page_number >= 0) & (page_number < F.col("total_pages"))
    stored_pages = F.count_if(F.col("stored") & is_expected)
    return (
        lookup_join(
            candidates, documents.select("doc_id", "total_pages"), "doc_id", "inner"
        )
        .groupBy("doc_id", "total_pages")
        .agg(
            stored_pages.alias("stored_pages"),
            (F.greatest("total_pages", F.lit(0)) - stored_pages).alias("missing_pages"),
            F.count_if(F.col("stored") & ~is_expected).alias("extra_pages"),
            F.min(F.when(~F.col("stored") & is_expected, page_number)).alias(
                "first_missing"
            ),
        )
    )


def repeated_pages(pages: DataFrame) -> DataFrame:
    """Return duplicated pages with their copy and version counts and the bytes used by all but the latest copy."""
    copy_metadata = F.struct(*RECENCY_ORDER, byte_length("page_bytes").alias("size"))
    copies = pages.select(
        *PAGE_KEY,
        copy_metadata.alias("copy"),
        unzipped_digest("page_bytes").alias("version"),
    )
    return (
        copies.groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("copy.chunk_key").alias("chunks"),
            F.count_if(F.col("version").isNull()).alias("unreadable"),
            F.count_distinct("version").alias("versions"),
            (F.sum("copy.size") - F.max("copy")["size"]).alias("spare_bytes"),
        )
        .filter(F.col("copies") > 1)
    )


def compare_with_manifest(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each document's distinct pages in the manifest, in storage, and in only one of the two."""
    combined = manifest.select(*PAGE_KEY, F.lit(True).alias("is_entry")).union(
        pages.select(*PAGE_KEY, F.lit(False))
    )
    presence = combined.groupBy(*PAGE_KEY).agg(
        F.max("is_entry").alias("listed"), (~F.min("is_entry")).alias("stored")
    )
    return presence.groupBy(F.col("doc_id").alias("s3_key")).agg(
        F.count_if("listed").alias("listed_pages"),
        F.count_if("stored").alias("stored_pages"),
        F.count_if(~F.col("listed")).alias("unlisted"),
        F.count_if(~F.col("stored")).alias("unstored"),
    )
