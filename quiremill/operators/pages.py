"""Deduplicate stored pages, pack them into chunks and index their locations.

Payloads are by far the largest column, so these operators work on keys and sizes. Payloads are joined in only
when they have to be written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.functions.keys import top_folder
from quiremill.functions.payloads import byte_length, page_size
from quiremill.operators.components import connected_components
from quiremill.operators.joins import lookup_join
from quiremill.operators.ordered import preceding_frame
from quiremill.operators.packing import CloseAtLimit, pack_bins
from quiremill.session import materialize

PAGE_KEY = ["doc_id", "page_number"]
LOCATION_COLUMNS = ["chunk_key", "row_no"]
RECENCY_ORDER = ("written_at", *LOCATION_COLUMNS)

_BLOCK_BITS = 16


def latest_copies(pages: DataFrame, *columns: str, **expressions: Column) -> DataFrame:
    """Return the location, `columns` and `expressions` of each page's latest copy, plus the number of `copies`."""
    record = F.struct(
        *RECENCY_ORDER,
        *columns,
        *[value.alias(name) for name, value in expressions.items()],
    ).alias("copy")
    latest = (
        pages.select(*PAGE_KEY, record)
        .groupBy(*PAGE_KEY)
        .agg(F.max("copy").alias("copy"), F.count("*").alias("copies"))
    )
    return latest.select(*PAGE_KEY, "copy.*", "copies")


def count_rows_per_document(
    documents: DataFrame, pages: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the number of rows in `pages` for each `s3_key`."""
    counts = pages.groupBy(F.col("doc_id").alias("s3_key")).agg(
        F.count("*").alias(output_col)
    )
    return documents.join(counts, "s3_key", "left").fillna(0, [output_col])


def compute_page_sizes(pages: DataFrame) -> DataFrame:
    """Return each row's keys, `lane` (the document's top-level folder) and `page_size`."""
    return pages.select(
        *LOCATION_COLUMNS,
        *PAGE_KEY,
        top_folder(F.col("doc_id")).alias("lane"),
        page_size("page_bytes").alias("page_size"),
    )


def assign_chunks(
    items: DataFrame,
    order_by: list[str],
    size_limit: int,
    open_bins: DataFrame | None = None,
) -> DataFrame:
    """Assign a `chunk_no` to rows with a `lane` and a `page_size`, using the chunk writer's packing rule."""
    return pack_bins(
        items, order_by, "page_size", CloseAtLimit(size_limit), open_bins
    ).withColumnRenamed("bin_no", "chunk_no")


def page_ranges(pages: DataFrame) -> DataFrame:
    """Return each document's maximal ranges of consecutive pages whose latest copies are in the same chunk.

    Ranges are first computed within blocks of page numbers. Only those that touch a block boundary are then
    merged per document, so long documents don't cause skew.
    """

    def merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
        group_keys = ["doc_id", "chunk_key", "block"]
        window = preceding_frame(Window.partitionBy(*group_keys).orderBy("first_page"))
        preceding_page_count = F.coalesce(
            F.sum(F.col("last_page") - F.col("first_page") + 1).over(window), F.lit(0)
        )
        return (
            ranges.withColumn("run", F.col("first_page") - preceding_page_count)
            .groupBy(*group_keys, "run")
            .agg(
                F.min("first_page").alias("first_page"),
                F.max("last_page").alias("last_page"),
                F.sum("payload_bytes").alias("payload_bytes"),
            )
        )

    def block_index(page_number: Column) -> Column:
        return F.shiftright(page_number, _BLOCK_BITS)

    page_number = F.col("page_number")
    latest_pages = latest_copies(pages, payload_bytes=byte_length("page_bytes"))
    block_ranges = merge_adjacent_ranges(
        latest_pages.withColumns(
            {
                "first_page": page_number,
                "last_page": page_number,
                "block": block_index(page_number),
            }
        )
    )
    is_interior = block_index(F.col("first_page") - 1) == block_index(
        F.col("last_page") + 1
    )
    merged_ranges = merge_adjacent_ranges(
        block_ranges.withColumn("block", F.when(is_interior, F.col("block")))
    )
    return merged_ranges.select(
        "doc_id", "first_page", "last_page", "chunk_key", "payload_bytes"
    )


def replay_groups(pages: DataFrame) -> DataFrame:
    """Label each chunk with its connected component and that component's chunk and document counts.

    Chunks are connected if they share a document. Each of a document's chunks is linked only to its first chunk,
    so the number of edges grows linearly with the rows rather than quadratically.
    """
    document_chunks = materialize(
        pages.select("doc_id", "chunk_key").distinct(), "holdings"
    )
    first_chunks = document_chunks.groupBy("doc_id").agg(
        F.min("chunk_key").alias("first_chunk")
    )
    edges = (
        lookup_join(document_chunks, first_chunks, "doc_id")
        .groupBy("chunk_key", "first_chunk")
        .count()
    )
    edges = materialize(edges, "chunk-links")
    components = connected_components(
        edges.select(F.col("chunk_key").alias("a"), F.col("first_chunk").alias("b"))
    )

    # Count each document only at its first chunk, so that summing per group doesn't double count.
    document_count = F.sum(
        F.when(F.col("chunk_key") == F.col("first_chunk"), F.col("count"))
    )
    members = (
        edges.groupBy("chunk_key")
        .agg(document_count.alias("documents"))
        .join(components.withColumnRenamed("node", "chunk_key"), "chunk_key", "left")
        .withColumn("component", F.coalesce("component", "chunk_key"))
    )
    members = materialize(members, "chunk-groups")
    groups = members.groupBy("component").agg(
        F.min("chunk_key").alias("group_key"),
        F.count("*").alias("group_chunks"),
        F.sum("documents").alias("group_documents"),
    )
    return lookup_join(members, groups, "component").select(
        "chunk_key", "group_key", "group_chunks", "group_documents"
    )
