"""Streaming deduplication that avoids shuffling every duplicate of a row to a single task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same `key_columns` values are identical.

    Batch queries drop duplicates in Spark's partial aggregation. Streaming deduplication has no such step and would
    shuffle every duplicate of a row to one task, so each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "row", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("row", "min")]
            )["row_min"]
            yield batch.take(first_indices.combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_columns)
