"""Flat-map a Python function over a payload column, emitting size-bounded Arrow batches."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quiremill.session import BATCH_BYTES, use_small_batches

_RECORD_BYTES = 256

ExpandFn = Callable[..., Iterable[tuple]]


def format_error(exc: BaseException) -> str:
    """Format an exception's type and message as valid UTF-8 text for a string column."""
    return f"{type(exc).__name__}: {exc}".encode(errors="replace").decode()


def _map_ordered(
    expand_fn: ExpandFn, values: Iterable, num_threads: int
) -> Iterator[Iterable[tuple]]:
    """Yield each value's records in input order, with at most `num_threads` values in flight."""
    if num_threads == 1:
        yield from map(expand_fn, values)
        return
    with ThreadPoolExecutor(num_threads) as pool:
        futures = deque()
        for value in values:
            futures.append(pool.submit(list, expand_fn(value)))
            if len(futures) == num_threads:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)


def expand_payloads(
    df: DataFrame,
    payload_col: str,
    expand_fn: ExpandFn,
    record_ddl: str,
    num_threads: int = 1,
) -> DataFrame:
    """Return one row per record that `expand_fn` yields for a payload, passing the other columns through.

    `record_ddl` is the record schema as a DDL string. There is no shuffle, and row order is preserved. Records
    are flushed in batches, so a document's output can far exceed task memory. Increase `num_threads` for
    I/O-bound generators.
    """
    use_small_batches(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name != payload_col]
    record_schema = StructType.fromDDL(record_ddl)
    output_schema = StructType([*passthrough_fields, *record_schema])
    passthrough_names = [field.name for field in passthrough_fields]
    output_names = output_schema.names
    record_types = to_arrow_schema(record_schema).types

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = batch.select(passthrough_names).take(row_indices).columns
        record_arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*records), record_types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            [*passthrough_arrays, *record_arrays], names=output_names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records, buffered_bytes = [], [], 0
            payloads = (value.as_py() for value in batch.column(payload_col))
            for row_index, expanded in enumerate(
                _map_ordered(expand_fn, payloads, num_threads)
            ):
                for record in expanded:
                    row_indices.append(row_index)
                    records.append(record)
                    buffered_bytes += _RECORD_BYTES + sum(
                        [len(item) for item in record if type(item) in (bytes, str)]
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield build_batch(batch, row_indices, records)
                        row_indices, records, buffered_bytes = [], [], 0
            if records:
                yield build_batch(batch, row_indices, records)

    return df.mapInArrow(expand_batches, output_schema)
