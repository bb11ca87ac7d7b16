"""Helpers for Arrow data inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of texts without nulls, end to end, and where each starts, followed by the total."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def blocks(
    batches: Iterable[pa.RecordBatch],
    key: str,
    least_bytes: int,
    most_bytes: float = np.inf,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows that are sorted by `key` into blocks.

    A block ends at the first change of key after `least_bytes`, or wherever it has reached `most_bytes`.
    """
    held, size, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        changes = run_starts(keys)
        row_bytes = batch.nbytes / max(len(keys), 1)
        start = 0
        while start < len(keys):
            if held and (
                size >= most_bytes or size >= least_bytes and keys[start] != last_key
            ):
                yield pa.concat_batches(held)
                held, size = [], 0
            following = np.searchsorted(
                changes, start + max(1, np.ceil((least_bytes - size) / row_bytes))
            )
            end = changes[following] if following < len(changes) else len(keys)
            end = int(min(end, start + np.ceil((most_bytes - size) / row_bytes)))
            held.append(batch[start:end])
            size = size + (end - start) * row_bytes
            last_key = keys[end - 1]
            start = end
    if held:
        yield pa.concat_batches(held)
