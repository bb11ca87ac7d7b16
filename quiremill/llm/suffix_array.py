"""Two-stage suffix sorting (Itoh and Tanaka, SPIRE 1999) for one block of bytes inside a task.

A suffix is *S-type* if it is smaller than the suffix starting one byte later, and *L-type* otherwise. Only S-type
suffixes are sorted by comparison. The order of the L-type suffixes is induced in one scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quiremill.llm.batches import run_starts

_PAIR_BATCH_SIZE = 16_384


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view whose row i is the first `depth` bytes of suffix i, padded with zeros."""
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The next differing byte determines the type of a run of equal bytes."""
    runs = run_starts(data)
    return np.repeat(
        np.append(data[runs[:-1]] < data[runs[1:]], False),
        np.diff(runs, append=len(data)),
    )


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first `depth` bytes."""
    suffixes = np.empty(len(data), np.int64)
    if not len(data):
        return suffixes
    is_s_type = s_type_mask(data)
    prefixes = _prefixes(data, depth)
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    buckets = np.flatnonzero(bucket_sizes)
    s_starts = bucket_ends - np.bincount(data[is_s_type], minlength=256)

    # S-type suffixes fill the end of each bucket. Reverse them so the shorter one sorts first if padding causes a tie.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_buckets = np.split(
        s_suffixes[np.argsort(data[s_suffixes], kind="stable")],
        np.cumsum(bucket_ends - s_starts),
    )
    for byte in buckets:
        keys = prefixes[s_buckets[byte]].view(f"S{depth}").ravel()
        suffixes[s_starts[byte] : bucket_ends[byte]] = s_buckets[byte][
            np.argsort(keys, kind="stable")
        ]

    bucket_heads = bucket_ends - bucket_sizes

    def induce(sorted_suffixes: np.ndarray) -> None:
        """Insert the L-type predecessors of `sorted_suffixes` at the heads of their buckets, preserving order."""
        predecessors = (
            sorted_suffixes[(sorted_suffixes > 0) & ~is_s_type[sorted_suffixes - 1]] - 1
        )
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        first_bytes = data[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[
            (bucket_heads + counts - np.cumsum(counts))[first_bytes]
            + np.arange(len(predecessors))
        ] = predecessors
        bucket_heads[:] += counts

    induce(np.array([len(data)]))
    for byte in buckets:
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        while cursor < bucket_heads[byte]:
            pending = suffixes[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(pending)
        induce(suffixes[s_starts[byte] : bucket_ends[byte]])
    return suffixes


def lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix with the previous one in `suffixes`.

    Lengths are capped at `depth`, and the first entry is 0. Adjacent suffixes are compared in chunks that double in
    size, since most pairs differ early.
    """
    lcp = np.zeros(len(suffixes), np.int64)
    prefixes = _prefixes(data, depth)
    for batch_start in range(1, len(suffixes), _PAIR_BATCH_SIZE):
        active = np.arange(
            batch_start, min(batch_start + _PAIR_BATCH_SIZE, len(suffixes))
        )
        offset = 0
        while len(active) and offset < depth:
            chunk = prefixes[:, offset : 2 * offset + 32]
            mismatches = chunk[suffixes[active]] != chunk[suffixes[active - 1]]
            first_mismatch = mismatches.argmax(axis=1)
            is_equal = ~mismatches[np.arange(len(active)), first_mismatch]
            lcp[active] += np.where(is_equal, chunk.shape[1], first_mismatch)
            active = active[is_equal]
            offset = offset + chunk.shape[1]
    return np.minimum(lcp, len(data) - np.maximum(suffixes, np.roll(suffixes, 1)))
