"""Chunk storage: one Snappy-compressed Parquet file of pages per chunk, and a catalogue of committed files.

The downstream stage consumes individual files by name, which Spark's built-in writer doesn't support, so tasks write
staged files through Arrow. Only staged files listed in a completed stage's write receipts are moved to the chunk
directory, under content-hashed names. Output from failed or duplicate task attempts stays in the staging directory.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quiremill import files
from quiremill.operators.joins import broadcast_if_small, lookup_join
from quiremill.session import use_small_batches
from quiremill.settings import PAGE_OVERHEAD_BYTES
from quiremill.sinks.tables import KeyedTable, empty_dataframe
from quiremill.sources.payloads import (
    supports_late_materialization,
    join_payloads,
    origin,
    with_payloads,
)
from quiremill.sources.tables import SCHEMAS

PAGE_COLUMNS = ("doc_id", "page_number", "s3_source", "page_bytes")

_LARGE_COLUMNS = ("s3_source", "page_bytes")
_RECEIPT_FIELDS = (
    "payload_bytes bigint, draft_key string, file_key string, file_row bigint"
)
RECEIPT_SCHEMA = (
    f"doc_id string, page_number bigint, {_RECEIPT_FIELDS}, stored_at timestamp"
)
_STAGING_DIR = "chunk_drafts"
_MOVES_PER_TASK = 50
_CATALOGUE_SCHEMA = "chunk_key string, file_key string, pages bigint, payload_bytes bigint, written_at timestamp"
# Pages moved from older chunks keep their original row_no or written_at in the file.
_FILE_SCHEMA = "doc_id string, page_number bigint, s3_source string, page_bytes binary, row_no bigint, written_at timestamp"
# Payloads are large and unique, so skip dictionary encoding and statistics for them.
_FILE_OPTIONS = {
    "compression": "snappy",
    "use_dictionary": ["doc_id", "s3_source"],
    "write_statistics": ["doc_id", "page_number"],
}


def _split_into_files(
    batches: Iterable[pa.RecordBatch], limit: float
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (file number, batch slice) pairs, starting a new file when the group changes or the size reaches `limit`."""
    file_no, current_group, file_size = 0, None, 0
    for batch in batches:
        start = 0
        lengths = pc.binary_length(batch["page_bytes"]).to_pylist()
        for index, (group, length) in enumerate(
            zip(batch["_group"].to_pylist(), lengths)
        ):
            if group != current_group or file_size >= limit:
                if index > start:
                    yield file_no, batch[start:index]
                file_no = file_no + 1
                current_group = group
                file_size = 0
                start = index
            if length is not None:
                file_size += length + PAGE_OVERHEAD_BYTES
        if len(batch) > start:
            yield file_no, batch[start:]


def _write_staged_chunk(
    batches: Iterable[pa.RecordBatch],
    filesystem: FileSystem,
    root: str,
    prefix: str,
    run_id: str,
    columns: list[str],
) -> Iterator[pa.RecordBatch]:
    """Stream one chunk to a staged file and yield the write receipts for its rows.

    Page receipts are buffered until the final file name is known. Receipts for rows without a payload are yielded
    immediately because their number is unbounded.
    """
    digest = hashlib.sha256(run_id.encode())
    staging_key = f"{_STAGING_DIR}/{uuid.uuid4().hex}.draft"
    staging_path = f"{root}/{staging_key}"
    buffered_metadata = []
    writer = None
    with ExitStack() as stack:
        for batch in batches:
            has_payload, lengths = batch["page_bytes"].is_valid(), pc.binary_length(
                batch["page_bytes"]
            )
            metadata = batch.drop_columns([*_LARGE_COLUMNS, "_group"]).append_column(
                "payload_bytes", lengths.cast(pa.int64())
            )
            if batch["page_bytes"].null_count:
                yield _build_receipts(metadata.filter(pc.invert(has_payload)))
            pages = batch.filter(has_payload)
            if len(pages) == 0:
                continue
            # take() copies the rows, so the underlying buffer that also holds the payloads can be freed.
            buffered_metadata.append(metadata.take(pc.indices_nonzero(has_payload)))
            if writer is None:
                schema = pages.select(columns).schema
                writer = stack.enter_context(
                    pq.ParquetWriter(staging_path, schema, filesystem, **_FILE_OPTIONS)
                )
                digest.update(pages["_group"][0].as_py().encode())
            writer.write_batch(pages.select(columns))
            for page in pages.select(
                ["doc_id", "page_number", "page_bytes"]
            ).to_pylist():
                digest.update(
                    b"%a %d %d "
                    % (page["doc_id"], page["page_number"], len(page["page_bytes"]))
                )
                digest.update(page["page_bytes"])

    file_key = f"{prefix}/{digest.hexdigest()[:32]}.parquet"
    row_offset = 0
    for metadata_batch in buffered_metadata:
        yield _build_receipts(metadata_batch, staging_key, file_key, row_offset)
        row_offset += len(metadata_batch)


def _build_receipts(
    batch: pa.RecordBatch,
    staging_key: str | None = None,
    file_key: str | None = None,
    row_offset: int | None = None,
) -> pa.RecordBatch:
    for name, key in {"draft_key": staging_key, "file_key": file_key}.items():
        batch = batch.append_column(
            name, pa.repeat(pa.scalar(key, pa.string()), len(batch))
        )
    return batch.append_column(
        "file_row", pc.add(pa.arange(0, len(batch)), pa.scalar(row_offset, pa.int64()))
    )


def _publish(filesystem: FileSystem, staging_path: str, target_path: str) -> None:
    try:
        filesystem.move(staging_path, target_path)
    except OSError:
        # An earlier attempt may have already moved the file.
        if not filesystem.get_file_info(target_path).is_file:
            raise


def _file_key(directory: str) -> Column:
    return F.concat(F.lit(f"{directory}/"), "_metadata.file_name").alias("file_key")


def build_catalogue_entries(
    receipts: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Aggregate receipts into one catalogue entry per file for `ChunkStore.commit`. The file key is the chunk key."""
    return (
        receipts.filter(F.col("file_key").isNotNull())
        .groupBy(
            F.col("file_key").alias("chunk_key"),
            "file_key",
            "draft_key",
            *extra_group_cols,
        )
        .agg(
            F.count("*").alias("pages"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.max("stored_at").alias("written_at"),
        )
    )


class ChunkStore:
    """A page store in which catalogued chunk files override the `inherited` rows of pre-existing chunks.

    The catalogue maps each chunk to its file, or to null if the chunk is retired.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str,
        inherited: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self.prefix = prefix.strip("/")
        self.inherited = inherited
        self._folder = f"{root}/{self.prefix}"
        self.catalogue = KeyedTable(
            spark, f"{root}/chunk_catalogue", _CATALOGUE_SCHEMA, ["chunk_key"]
        )

    def write(
        self,
        pages: DataFrame,
        run_id: str,
        group: Column,
        limit: float = math.inf,
        also_store: Sequence[str] = (),
    ) -> DataFrame:
        """Write each partition's pages in order, starting a new file when `group` changes or the size reaches `limit`.

        Returns write receipts: the input rows without their payloads, plus the fields of `RECEIPT_SCHEMA`. Rows without
        a payload pass through unwritten. The staged files are written as a side effect of evaluating the receipts, so
        materialize the receipts before using them.
        """
        uri = self.root
        prefix = self.prefix
        columns = [*PAGE_COLUMNS, *also_store]

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = files.open_in_task(uri)
            filesystem.create_dir(f"{root}/{_STAGING_DIR}")
            for _, slices in groupby(_split_into_files(batches, limit), itemgetter(0)):
                yield from _write_staged_chunk(
                    map(itemgetter(1), slices),
                    filesystem,
                    root,
                    prefix,
                    run_id,
                    columns,
                )

        use_small_batches(pages.sparkSession)
        passthrough_fields = [
            field for field in pages.schema if field.name not in _LARGE_COLUMNS
        ]
        schema = StructType([*passthrough_fields, *StructType.fromDDL(_RECEIPT_FIELDS)])
        receipts = pages.withColumn("_group", group.cast("string")).mapInArrow(
            write_partition, schema
        )
        return receipts.withColumn("stored_at", F.current_timestamp())

    def commit(self, changes: DataFrame, run_id: str) -> None:
        """Move the staged files in `changes` to their final paths, then update the catalogue atomically.

        Each change is a row from `build_catalogue_entries`, or a tombstone with only a `chunk_key` to retire that chunk.
        """
        uri, prefix = self.root, self.prefix

        def publish_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = files.open_in_task(uri)
            filesystem.create_dir(f"{root}/{prefix}")
            for batch in batches:
                for change in (
                    batch.select(["draft_key", "file_key"]).drop_null().to_pylist()
                ):
                    _publish(
                        filesystem,
                        f"{root}/{change['draft_key']}",
                        f"{root}/{change['file_key']}",
                    )
                yield batch

        # Parallelize even though `changes` is tiny, because every move on an object store is a copy.
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            changes.count() // _MOVES_PER_TASK,
        )
        if num_partitions > 1:
            changes = changes.repartition(num_partitions, "chunk_key")
        self.catalogue.upsert(
            changes.mapInArrow(publish_partition, changes.schema), run_id
        )

    def pages(self) -> DataFrame:
        """Return all visible rows with the `chunk_pages` schema."""
        return self._visible().drop("origin")

    def places(self, *derived_cols: Column) -> DataFrame:
        """Return all visible rows with `origin` instead of `page_bytes`, so `with_payloads` can load a subset later."""
        return self._visible().select("*", *derived_cols).drop("page_bytes")

    def with_payloads(self, page_refs: DataFrame) -> DataFrame:
        """Load `page_bytes` for rows selected from `places`, replacing their `origin` column."""
        if self.inherited is None or supports_late_materialization(self.inherited):
            return with_payloads(page_refs, "page_bytes")
        return join_payloads(page_refs, "page_bytes", self._visible())

    def own_pages(self) -> DataFrame:
        """Return the visible rows from files written to this store, excluding inherited rows."""
        return self._pages_of(broadcast_if_small(self.catalogue.read())).drop("origin")

    def _visible(self) -> DataFrame:
        inherited = (
            None if self.inherited is None else self.inherited.select("*", origin())
        )
        if inherited is not None and not self.catalogue.latest():
            return inherited
        catalogue = broadcast_if_small(self.catalogue.read())
        if inherited is None:
            return self._pages_of(catalogue)
        unchanged = lookup_join(
            inherited, catalogue.select("chunk_key"), "chunk_key", "left_anti"
        )
        return unchanged.unionByName(self._pages_of(catalogue))

    def _pages_of(self, catalogue: DataFrame) -> DataFrame:
        paths = [self._folder] if files.exists(self.spark, self._folder) else []
        pages = (
            self.spark.read.schema(_FILE_SCHEMA)
            .parquet(*paths)
            .select(
                *PAGE_COLUMNS,
                F.coalesce("row_no", "_metadata.row_index").alias("row_no"),
                F.col("written_at").alias("first_written_at"),
                _file_key(self.prefix),
                origin(),
            )
        )
        written_at = F.coalesce("first_written_at", "written_at").alias("written_at")
        return pages.join(catalogue, "file_key").select(
            "chunk_key", "row_no", *PAGE_COLUMNS, written_at, "origin"
        )

    def listing(self) -> DataFrame:
        """List all chunk files and staged files, visible or not, with the `chunk_files` schema."""
        all_files = empty_dataframe(self.spark, SCHEMAS["chunk_files"])
        for directory in (self.prefix, _STAGING_DIR):
            if files.exists(self.spark, f"{self.root}/{directory}"):
                dir_files = self.spark.read.format("binaryFile").load(
                    f"{self.root}/{directory}"
                )
                all_files = all_files.union(
                    dir_files.select(_file_key(directory), "length", "modificationTime")
                )
        return all_files
