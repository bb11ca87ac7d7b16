"""SimHash near-duplicate detection with an exact, tiled Hamming distance comparison.

A *tile* is a bounded array of distinct fingerprints with the same popcount. The difference between two popcounts is
a lower bound on the Hamming distance, so only tiles whose popcounts differ by at most the radius are paired. Each
task compares all fingerprint pairs across two tiles using XOR and popcount.

Tiling alone is still quadratic, so a large corpus is first hash-partitioned into *cells*, once for each of a few bit
masks. Fingerprints within the radius match under at least one mask and therefore share a cell, so no edge is missed.
The masks widen as the corpus grows to keep the cell size stable (Manku, Jain and Das Sarma, WWW 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.llm.documents import (
    DOC_KEY,
    join_decisions,
    materialize_shared,
    text_hash,
    unique_column_name,
)
from quiremill.operators.components import connected_components
from quiremill.operators.joins import lookup_join
from quiremill.session import use_small_batches

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42

TILE_SIZE = 4_096
CELL_SIZE = 32_768
_SHINGLE_BATCH_SIZE = 65_535
_PAIR_BATCH_SIZE = 131_072


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Words are split on ASCII
    whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words forms a single shingle, and a text
    with no words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id`, `text_hash` and the 64-bit `fingerprint` for each row."""

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    use_small_batches(docs.sparkSession)
    return docs.select(
        "doc_id",
        text_hash(),
        simhash_udf(F.col("text").cast("binary")).alias("fingerprint"),
    )


def link_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that give the same connected components as all cross-tile pairs within the Hamming radius.

    Union-find emits at most one edge per fingerprint, so a dense cluster of near-duplicates never yields all pairs.
    """
    root = np.arange(len(left) + len(right))
    batch_rows = max(1, _PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_rows):
        matches = np.flatnonzero(
            np.bitwise_count(left[start : start + batch_rows, None] ^ right) <= radius
        )
        a = start + matches // len(right)
        b = len(left) + matches % len(right)
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
    nodes = np.concatenate([left, right])
    has_edge = nodes != nodes[root]
    return nodes[has_edge], nodes[root[has_edge]]


def cell_masks(
    fingerprint_count: int, radius: int = RADIUS, cell_size: int = CELL_SIZE
) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius match under at least one.

    The bits are split into `radius + n` bands, of which at least `n` must match, and each combination of `n` bands
    forms a mask. A larger `n` allows more cells but replicates each fingerprint more times. `n` is chosen to minimize
    the estimated number of comparisons; for a small corpus it is 0, which puts all fingerprints in one cell.
    """

    def estimate_comparisons(n: int) -> float:
        mask_bits = n * (64 // max(radius + n, 1))
        return math.comb(radius + n, n) * max(
            fingerprint_count / 2**mask_bits, min(fingerprint_count, cell_size)
        )

    n = min(range(64), key=estimate_comparisons)
    bands = [
        sum(1 << bit for bit in range(first_bit, 64, radius + n))
        for first_bit in range(radius + n)
    ]
    return (
        np.array([sum(mask_bands) for mask_bands in combinations(bands, n)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _fingerprint_cells(
    value: Column, fingerprint_count: int, radius: int, cell_size: int
) -> Column:
    """Return an array of cell ids for a fingerprint, one per mask."""
    keys = [
        F.xxhash64(value.bitwiseAND(mask))
        for mask in cell_masks(fingerprint_count, radius, cell_size)
    ]
    n_cells = F.lit(max(1, math.ceil(fingerprint_count / cell_size)))
    return F.array(
        *[
            F.pmod(key, n_cells) * len(keys) + mask_idx
            for mask_idx, key in enumerate(keys)
        ]
    )


def _build_tiles(
    distinct_fps: DataFrame, radius: int, tile_size: int, cell_size: int
) -> DataFrame:
    """Group fingerprints into `members` arrays by `cell`, popcount (`ones`) and `part`, and materialize the result.

    Skewed cells are split into more parts.
    """
    fp = F.col("fingerprint")
    cells = _fingerprint_cells(fp, distinct_fps.count(), radius, cell_size)
    bucketed = distinct_fps.select(
        fp, F.explode(cells).alias("cell"), F.bit_count(fp).alias("ones")
    )
    part_counts = bucketed.groupBy("cell", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    salted = lookup_join(bucketed, part_counts, ["cell", "ones"]).withColumn(
        "part", F.pmod(F.xxhash64(fp), F.col("parts"))
    )
    return materialize_shared(
        salted.groupBy("cell", "ones", "part").agg(F.collect_list(fp).alias("members")),
        "tiles",
    )


def tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the keys of each unordered pair of tiles in the same cell whose popcounts differ by at most `radius`."""
    left = tiles.select(
        "cell",
        "ones",
        "part",
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("to_ones"),
    )
    right = tiles.select(
        "cell", F.col("ones").alias("to_ones"), F.col("part").alias("to_part")
    )
    return left.join(right, ["cell", "to_ones"]).filter(
        "ones < to_ones or part <= to_part"
    )


def find_near_duplicate_edges(
    distinct_fps: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges give the same connected components as the full set of pairs within the Hamming radius.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                a, b = link_tiles(
                    *[tile.values.to_numpy().view(np.uint64) for tile in pair], radius
                )
                if len(a):
                    yield pa.record_batch(
                        {"a": a.view(np.int64), "b": b.view(np.int64)}
                    )

    tiles = _build_tiles(distinct_fps, radius, tile_size, cell_size)
    pairs = lookup_join(
        tile_pairs(tiles, radius), tiles, ["cell", "ones", "part"], "inner"
    )
    right_tiles = tiles.toDF("cell", "to_ones", "to_part", "to_members")
    pairs = lookup_join(pairs, right_tiles, ["cell", "to_ones", "to_part"], "inner")
    return pairs.select("members", "to_members").mapInArrow(
        compare_tiles, "a long, b long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id`, `component_size`, `is_first`.
    Documents are connected if their fingerprints differ in at most `radius` bits. `component_id` is the smallest id
    in the component, and `is_first` flags that document. `tile_size` and `cell_size` only affect performance.

    Null, empty and blank texts have fingerprint zero and are matched like any other; long texts are not truncated.
    Null ids sort last, so `component_id` is null only if no member has an id. Ties on id are broken by text hash,
    and duplicate rows get identical results. Other columns are ignored, and empty input gives an empty result.
    """
    doc_fps = materialize_shared(fingerprints(docs, shingle_words), "fingerprints")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY)
    fp_stats = materialize_shared(
        doc_fps.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        ),
        "values",
    )

    labels = connected_components(
        find_near_duplicate_edges(fp_stats, radius, tile_size, cell_size)
    ).toDF("fingerprint", "component")
    labeled_fps = materialize_shared(
        fp_stats.join(labels, "fingerprint"), "linked-values"
    )
    component_stats = labeled_fps.groupBy("component").agg(
        F.min("first").alias("group_first"), F.sum("n").alias("group_n")
    )
    fp_components = lookup_join(
        labeled_fps.select("fingerprint", "component"), component_stats, "component"
    )

    canonical_key = F.coalesce("group_first", "first")
    return lookup_join(
        doc_fps, fp_stats.join(fp_components, "fingerprint", "left"), "fingerprint"
    ).select(
        *DOC_KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("group_n", "n").alias("component_size"),
        canonical_key.eqNullSafe(sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep only the first document of each `find_near_duplicates` component, with all its columns.

    If several rows share that id and text, keep the one that sorts first by its other columns.
    """
    members = find_near_duplicates(docs, shingle_words, radius).filter(
        "component_size > 1"
    )
    duplicate_keys = (
        members.groupBy(*DOC_KEY, "is_first")
        .count()
        .filter("not is_first or count > 1")
    )
    duplicate_keys = materialize_shared(duplicate_keys.drop("count"), "near-copies")
    joined, decision_col = join_decisions(docs, duplicate_keys)
    unique_docs = joined.filter(F.col(decision_col).isNull()).drop(decision_col)
    if duplicate_keys.filter("is_first").isEmpty():
        return unique_docs

    # Spark limits each task's output to one row per key before the window shuffle.
    tied_docs = joined.filter(F.col(decision_col)["is_first"]).drop(decision_col)
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(
        F.struct("*").cast("string")
    )
    return unique_docs.union(
        tied_docs.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
