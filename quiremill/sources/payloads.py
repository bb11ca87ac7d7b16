"""Late materialization of payloads: select rows by key first, then read only their payloads.

A scan records each row's `origin`, its location in a Parquet file. Joins and aggregations then run on narrow rows.
Finally, the selected rows are repartitioned by file split and the payloads are attached without being shuffled.
If only Spark can read the store, tasks can't open its files directly, so the payloads are joined in instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quiremill import files
from quiremill.session import BATCH_BYTES


def origin() -> Column:
    """Return a row's location in a Parquet scan: its file path, split offset and row index within the file."""
    fields = {"file": "file_path", "split": "file_block_start", "row": "row_index"}
    return F.struct(
        *[F.col(f"_metadata.{field}").alias(name) for name, field in fields.items()]
    ).alias("origin")


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["origin"].field("file"))
        start = 0
        for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield file, batch[start:end]
            start = end


def _attach_payloads(
    source: pq.ParquetFile, column: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge-join a file's payloads to rows sorted by row index, skipping row groups with no requested rows."""
    row_groups = [
        source.metadata.row_group(group_index)
        for group_index in range(source.num_row_groups)
    ]
    group_offsets = np.cumsum([0] + [group.num_rows for group in row_groups])
    current_group, start, end = None, 0, 0
    for batch in batches:
        while len(batch):
            row_indices = batch["origin"].field("row").to_numpy()
            if (
                group_index := int(
                    np.searchsorted(group_offsets, row_indices[0], side="right")
                )
                - 1
            ) != current_group:
                batch_size = max(
                    1,
                    row_groups[group_index].num_rows
                    * BATCH_BYTES
                    // max(row_groups[group_index].total_byte_size, 1),
                )
                payload_batches = source.iter_batches(
                    min(batch_size, 4_096), [group_index], [column], use_threads=False
                )
                current_group = group_index
                end = group_offsets[group_index]
            while row_indices[0] >= end:
                payload_array = next(payload_batches)[0]
                start, end = end, end + len(payload_array)
            count = np.searchsorted(row_indices, end)
            payloads = payload_array.take(row_indices[:count] - start).cast(pa.binary())
            yield batch[:count].drop_columns("origin").append_column(column, payloads)
            batch = batch[count:]


def supports_late_materialization(scan: DataFrame) -> bool:
    """Return whether tasks can directly open the input files of a single-table scan."""
    paths = scan._jdf.inputFiles()
    return len(paths) == 0 or files.is_arrow_supported(paths[0])


def join_payloads(rows: DataFrame, column: str, scan: DataFrame) -> DataFrame:
    """Like `with_payloads`, but join to a `scan` that has `origin` and `column`. Reads every payload in the scan."""
    join_key = F.col("origin").dropFields("split")
    payloads = scan.select(join_key.alias("origin"), column)
    return (
        rows.drop(column)
        .withColumn("origin", join_key)
        .join(payloads, "origin")
        .drop("origin")
    )


def payloads_from(scan: DataFrame, column: str, rows: DataFrame) -> DataFrame:
    """Attach payloads to rows selected from a single-table `scan`, using the cheapest method its store supports."""
    return (
        with_payloads(rows, column)
        if supports_late_materialization(scan)
        else join_payloads(rows, column, scan)
    )


def with_payloads(rows: DataFrame, column: str) -> DataFrame:
    """Replace each row's `origin` with the binary `column` at that location. Only referenced files are opened."""

    def read_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, file_batches in groupby(
            _split_batches_by_file(batches), itemgetter(0)
        ):
            filesystem, path = files.open_in_task(unquote(file))
            # Without a buffer, a row group's whole column would be read at once.
            with pq.ParquetFile(
                path, filesystem=filesystem, buffer_size=BATCH_BYTES, pre_buffer=False
            ) as source:
                yield from _attach_payloads(
                    source, column, map(itemgetter(1), file_batches)
                )

    # Set the partition count explicitly, or AQE would coalesce these partitions of narrow rows into a few huge tasks.
    spark, rows = rows.sparkSession, rows.drop(column)
    num_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    partitioned = rows.repartition(
        num_partitions, "origin.file", "origin.split"
    ).sortWithinPartitions("origin.file", "origin.row")
    return partitioned.mapInArrow(
        read_payloads,
        StructType(list(rows.drop("origin").schema)).add(column, "binary"),
    )
