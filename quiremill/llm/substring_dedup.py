"""Exact substring deduplication with sharded suffix arrays (based on Lee et al., ACL 2022).

A *window* is any `min_bytes` consecutive bytes of a text. A suffix array over the whole corpus would not fit on one
machine, so windows are sharded by a key that is the same for identical windows:

1. A window's *anchor* is its minimizer: the smallest hash of its byte n-grams. Consecutive windows with the same
   anchor form a *piece*. An anchor that occurs once in the corpus cannot be part of a duplicate window, so its piece
   is never shuffled.
2. The remaining pieces are shuffled by anchor. Each task builds a suffix array over a block of pieces and marks
   windows as duplicates where adjacent suffixes share a prefix of `min_bytes` bytes.
3. A skewed anchor with too many pieces for one block is salted across several. Each of those blocks also emits a
   128-bit digest per distinct window, and a digest emitted by more than one block marks a duplicate as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.llm.batches import blocks, flatten_to_bytes, concat_ranges, run_starts
from quiremill.llm.documents import (
    DOC_KEY,
    join_decisions,
    join_large_decisions,
    materialize_shared,
    text_hash,
    with_text,
)
from quiremill.llm.expressions import replace_spans, text_or_empty
from quiremill.llm.suffix_array import lcp_array, suffix_array
from quiremill.operators.joins import lookup_join

MIN_BYTES = 200
SHARD_PIECES = 4_096

_PIECE_WINDOWS = 256
_BLOCK_BYTES = 512 * 1024
_SCAN_BYTES = 64 * 1024
# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _utf8() -> Column:
    return text_or_empty().cast("binary")


def _anchors(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the window starts with it. N-grams span up to a third of a window."""
    hashes, width = data + _HASH_MULTIPLIER, 1
    while 6 * width <= min_bytes:
        mixed = hashes[:-width] * _HASH_MULTIPLIER
        hashes = (mixed ^ (mixed >> np.uint64(29))) + hashes[width:]
        width = 2 * width
    hashes *= _HASH_MULTIPLIER

    rolling_min = hashes
    covered = 1
    ngrams_per_window = min_bytes - width + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    return rolling_min, rolling_min == hashes[: len(rolling_min)]


def _iter_scan_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over cache-sized byte ranges. Split points within a text depend only on that text."""
    n_splits = np.diff(offsets) // _SCAN_BYTES
    splits = np.repeat(offsets[:-1], n_splits) + _SCAN_BYTES * concat_ranges(
        np.ones_like(n_splits), n_splits
    )
    return pairwise(
        np.unique(
            np.concatenate(
                [offsets[run_starts(offsets // _SCAN_BYTES)], splits, offsets[-1:]]
            )
        )
    )


def _split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> Iterator[dict[str, np.ndarray]]:
    """Split the windows of concatenated texts into pieces.

    `sightings` is 2 if a window other than the piece's last starts with the anchor, which is always the case when
    the piece contains duplicate windows.
    """
    for start, end in _iter_scan_ranges(offsets):
        if start + min_bytes > len(data):
            break
        anchors, starts_with_anchor = _anchors(
            data[start : end + min_bytes - 1], min_bytes
        )
        text_bounds = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [start, start + len(anchors) + min_bytes])
                )
            ]
            - start
        )
        splits = np.unique(
            np.concatenate(
                [run_starts(anchors), text_bounds, text_bounds - min_bytes + 1]
            )
        )
        splits = splits[(splits >= 0) & (splits < len(anchors))]
        n_parts = -(-np.diff(splits, append=len(anchors)) // _PIECE_WINDOWS)
        splits = np.repeat(splits, n_parts) + _PIECE_WINDOWS * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        window_counts = np.diff(splits, append=len(anchors))
        starts_with_anchor[splits + window_counts - 1] = False

        row_idx = np.searchsorted(offsets, start + splits, side="right") - 1
        pieces = {
            "row": row_idx,
            "start": (start + splits - offsets[row_idx]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "anchor": anchors[splits].view(np.int64),
            "sightings": 1
            + np.logical_or.reduceat(starts_with_anchor, splits).astype(np.int32),
        }
        in_bounds = start + splits + min_bytes <= offsets[row_idx + 1]
        yield {name: values[in_bounds] for name, values in pieces.items()}


def _build_piece_index(docs: DataFrame, min_bytes: int) -> DataFrame:
    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chunks := [
                pa.record_batch(part)
                for part in _split_into_pieces(
                    *flatten_to_bytes(batch["text"]), min_bytes
                )
            ]:
                pieces = pa.concat_batches(chunks)
                keys = batch.select(DOC_KEY).take(pieces["row"])
                yield pa.record_batch(
                    keys.columns + pieces.columns[1:], DOC_KEY + pieces.schema.names[1:]
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), text_hash(), _utf8().alias("text")
    )
    return texts.mapInArrow(
        index_batches,
        "doc_id long, text_hash long, start int, windows int, anchor long, sightings int",
    )


def _find_candidate_pieces(
    docs: DataFrame, min_bytes: int, shard_pieces: int
) -> DataFrame:
    """Return each `piece` with a non-unique anchor, with its document key, `start`, `shard`, `salted` and `copies`."""
    index = materialize_shared(_build_piece_index(docs, min_bytes), "piece-index")
    repeated_anchors = (
        index.groupBy("anchor").agg(F.sum("sightings").alias("n")).filter("n > 1")
    )
    n_salts = F.ceil(F.col("n") / shard_pieces)
    shard = F.xxhash64("anchor", F.pmod(F.xxhash64(*DOC_KEY, "start"), n_salts))
    piece = F.struct(
        "start", "windows", shard.alias("shard"), (n_salts > 1).alias("salted")
    )
    candidates = lookup_join(index, repeated_anchors, "anchor", "inner").groupBy(
        DOC_KEY
    )
    candidates = candidates.agg(
        F.collect_set(piece).alias("pieces"),
        (F.count_if(F.col("start") == 0) > 1).alias("twinned"),
    )
    candidates = materialize_shared(candidates, "wanted-pieces")

    def extract_pieces(doc_pieces: DataFrame, copies: int) -> DataFrame:
        joined, decision_col = join_large_decisions(
            docs.select("doc_id", "text"), doc_pieces
        )
        pieces = joined.select(f"{decision_col}.*", _utf8().alias("text")).select(
            *DOC_KEY, "text", F.inline("pieces")
        )
        content = F.substring(
            "text", F.col("start") + 1, F.col("windows") + (min_bytes - 1)
        )
        return pieces.select(
            *DOC_KEY,
            "start",
            "shard",
            "salted",
            F.lit(copies).alias("copies"),
            content.alias("piece"),
        )

    # Salting cannot distribute identical rows, so deduplicate their pieces and count each one twice.
    single_copy_pieces = extract_pieces(candidates.filter("not twinned"), 1)
    duplicate_docs = candidates.filter("twinned")
    return (
        single_copy_pieces
        if duplicate_docs.isEmpty()
        else single_copy_pieces.union(extract_pieces(duplicate_docs, 2).distinct())
    )


def _find_repeats(block: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the spans of duplicate windows within a block, plus one digest per distinct window of a salted shard."""
    encoded = block["piece"].dictionary_encode()
    data, offsets = flatten_to_bytes(encoded.dictionary)
    suffixes = suffix_array(data, min_bytes)
    group_by_position = np.empty(len(data), np.int64)
    group_by_position[suffixes] = np.cumsum(
        lcp_array(data, suffixes, min_bytes) < min_bytes
    )

    piece_idx = encoded.indices.to_numpy()
    window_counts = np.diff(offsets)[piece_idx] - min_bytes + 1
    row_idx = np.repeat(np.arange(len(block)), window_counts)
    positions = concat_ranges(offsets[piece_idx], window_counts)
    group_ids = group_by_position[positions]
    is_duplicate = (
        np.bincount(group_ids, block["copies"].to_numpy()[row_idx])[group_ids] > 1
    )

    run_idx = run_starts(row_idx, is_duplicate)
    run_lengths = np.diff(run_idx, append=len(row_idx))[is_duplicate[run_idx]]
    run_idx = run_idx[is_duplicate[run_idx]]
    salted_idx = np.flatnonzero(block["salted"].to_numpy(zero_copy_only=False)[row_idx])
    digest_idx = salted_idx[np.unique(group_ids[salted_idx], return_index=True)[1]]
    content = data.tobytes()
    digests = [
        xxhash.xxh3_128_digest(content[start : start + min_bytes])
        for start in positions[digest_idx].tolist()
    ]

    output_idx = np.concatenate([run_idx, digest_idx])
    starts = concat_ranges(block["start"].to_numpy(), window_counts)[output_idx]
    ends = (
        starts + np.concatenate([run_lengths, np.ones_like(digest_idx)]) + min_bytes - 1
    )
    columns = [
        *block.select(DOC_KEY).take(row_idx[output_idx]).columns,
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]
    columns.append(pa.array([None] * len(run_idx) + digests, pa.binary()))
    return pa.record_batch(columns, [*DOC_KEY, "start", "end", "digest"])


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans.

    `starts` and `ends` must be sorted independently, so that a start greater than the previous end marks a gap.
    """
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Return the key and `spans` (merged [start, end) byte ranges) of each document that has duplicate windows."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "shard", _BLOCK_BYTES):
            yield _find_repeats(block, min_bytes)

    shards = (
        _find_candidate_pieces(docs, min_bytes, shard_pieces)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    results = shards.mapInArrow(
        search_blocks, "doc_id long, text_hash long, start int, end int, digest binary"
    )
    results = materialize_shared(results, "repeats")
    # Each digest has at most one row per salt, which bounds the window partition size.
    digest_counts = results.filter("digest is not null").withColumn(
        "n", F.count("*").over(Window.partitionBy("digest"))
    )
    spans = results.filter("digest is null").union(
        digest_counts.filter("n > 1").drop("n")
    )
    bounds = spans.groupBy(DOC_KEY).agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")]
    )
    return bounds.select(
        *DOC_KEY, _merge_spans(F.col("start"), F.col("end")).alias("spans")
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once, within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed. Every row is returned with
    `n_bytes` (the original length), `removed_spans` and `kept_bytes`, overwriting existing columns with those names.
    `text` is `kept_bytes` with U+FFFD wherever a removal split a character, and `n_chars` is updated to match.
    `shard_pieces` bounds task memory and does not affect the result.

    A null text is treated as empty and stays null; long texts are not truncated. Each row is a separate document
    regardless of its id, so identical rows are duplicates of each other. Other columns pass through, and empty input
    gives an empty result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    joined, decision_col = join_decisions(
        docs,
        materialize_shared(
            repeated_spans(docs, min_bytes, shard_pieces), "repeated-spans"
        ),
    )
    spans = F.coalesce(F.col(decision_col)["spans"], F.array())
    n_bytes = F.length(_utf8()).cast("long")
    deduped = joined.withColumns(
        {
            "n_bytes": n_bytes,
            "removed_spans": spans,
            "kept_bytes": replace_spans(_utf8(), spans),
        }
    )
    valid_text = F.when(
        F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return with_text(deduped.drop(decision_col), valid_text)
