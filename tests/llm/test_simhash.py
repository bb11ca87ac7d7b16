from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quiremill.llm import queries, simhash
from tests.helpers import rows, read_input_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def group_by_hamming_distance(values, radius: int = 3) -> set[frozenset]:
    return find_connected_components(
        values,
        [
            (a, b)
            for a in values
            for b in values
            if ((a ^ b) % 2**64).bit_count() <= radius
        ],
    )


def expected_rows(documents: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    expected = Counter()
    for component in group_by_hamming_distance({value for _, value in fingerprints}):
        members = [member for member in fingerprints if member[1] in component]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((*member, component_id) for member in members)
    return expected


def test_sample_corpus_matches_all_pairs_reference(spark, given_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_input_rows(given_dir, "documents")
    ]
    expected = Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_rows(documents)
    )
    assert (
        to_multiset(
            queries.simhash_near_dedup(spark, given_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_find_near_duplicates_handles_edge_case_documents(spark):
    result = rows(
        simhash.find_near_duplicates(
            make_documents_df(spark, make_edge_case_documents(), clashing=True)
        )
    )
    unsigned_rows = Counter(
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in result
    )
    assert unsigned_rows == expected_rows(make_edge_case_documents())
    assert unsigned_rows[9_002, 0, 9_000] == 1


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("count", [10**6, 10**9, 10**11, 10**13])
def test_cell_masks_bound_cell_size_and_cover_all_pairs_within_radius(count, radius):
    masks = [mask % 2**64 for mask in simhash.cell_masks(count, radius)]
    assert len(masks) <= 20 and all(
        count / 2 ** mask.bit_count() <= simhash.CELL_SIZE for mask in masks
    )
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], radius)):
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    ("tile_size", "cell_size", "as_if"),
    [(7, 10_000, None), (3, 20, None), (3, 20, 10**11)],
)
def test_components_stay_connected_across_tiles_and_cells(
    spark, no_broadcasts, monkeypatch, tile_size, cell_size, as_if
):
    if as_if:
        masks = simhash.cell_masks(as_if)
        monkeypatch.setattr(simhash, "cell_masks", lambda *_: masks)
    rng = random.Random(1)
    fingerprints = {0, -1, 7, 2**63 - 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(20):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4]))
            )
            fingerprints.add(value - 2**63)
    fingerprints_df = table(
        spark, {"fingerprint": pa.int64()}, [(value,) for value in fingerprints]
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, 3, tile_size, cell_size
    ).collect()
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints
    )


def test_tiles_are_not_paired_when_popcount_difference_exceeds_radius(spark):
    tiles_df = table(
        spark,
        dict.fromkeys(["cell", "ones", "part"], pa.int32()),
        [(0, 30, 0), (0, 33, 0), (0, 37, 0)],
    )
    assert set(to_multiset(simhash.tile_pairs(tiles_df, 3), "ones", "to_ones")) == {
        (30, 30),
        (30, 33),
        (33, 33),
        (37, 37),
    }


def test_dense_component_yields_linear_edge_count():
    tile = np.array([1 << i | 1 << j for i in range(64) for j in range(i)], np.uint64)
    src, dst = simhash.link_tiles(tile, tile, radius=4)
    assert len(src) <= 2 * len(tile) and len(set(dst)) == 1


def test_drop_near_duplicates_keeps_one_row_per_component(spark, no_broadcasts):
    original = generate_text(1, 3_000)
    documents = [
        (5, original + " more"),
        (3, original),
        (4, original.upper().replace("É", "é")),
        *make_edge_case_documents(),
    ]
    deduped = rows(
        simhash.drop_near_duplicates(make_documents_df(spark, documents, clashing=True))
    )
    expected_ids = [3, 9_000, 9_003, 9_004, 9_005, 9_006, 9_007, 9_008, 9_008, None, -5]
    assert Counter(row["doc_id"] for row in deduped) == Counter(expected_ids)
    assert_conflicting_columns_preserved(deduped)
