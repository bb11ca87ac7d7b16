from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quiremill.llm import queries, substring_dedup
from quiremill.llm.suffix_array import lcp_array, suffix_array
from tests.helpers import rows, read_input_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def reference_substring_dedup(documents: list[tuple], min_bytes: int) -> list[tuple]:
    """Return the expected (doc_id, n_bytes, removed_spans, kept_bytes) for each document."""
    texts = [(text or "").encode() for _, text in documents]
    window_counts = Counter(
        hash(text[i : i + min_bytes])
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(documents, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[i : i + min_bytes])] > 1:
                mask[i : i + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, removed in zip(text, mask) if not removed),
            )
        )
    return results


def outcome(result: list[dict]) -> Counter:
    spans_per_row = [
        tuple((span["start"], span["end"]) for span in row["removed_spans"])
        for row in result
    ]
    return Counter(
        (row["doc_id"], row["n_bytes"], spans, row["kept_bytes"])
        for row, spans in zip(result, spans_per_row)
    )


@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=150).map(bytes),
    st.sampled_from([1, 3, 40, 200]),
)
@settings(deadline=None, max_examples=300)
def test_two_stage_sorting_orders_all_suffixes(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(data, order, depth).tolist() == expected_lcp


def test_sample_corpus_matches_sliding_window_reference(spark, given_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_input_rows(given_dir, "documents")
    ]
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_substring_dedup(
            documents, 200
        )
    )
    result_df = queries.suffix_array_dedup(spark, given_dir)
    assert (
        to_multiset(
            result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_dedup_handles_edge_cases_and_min_length_boundary(spark):
    at_threshold, below_threshold = (
        "".join(random.Random(size).choices("abc", k=size)) for size in (200, 199)
    )
    full_text = generate_text(3, 45)
    documents = [
        *[
            (1, f"<{at_threshold}>"),
            (2, f"[{at_threshold}]"),
            (3, f"<{below_threshold}>"),
            (4, f"[{below_threshold}]"),
        ],
        *[
            (5, full_text[:130]),
            (6, full_text[130:]),
            (7, full_text),
            (8, "x" * 200),
            (9, "y" * 201),
        ],
        *[
            (10, "é" + generate_text(4, 60)),
            (11, "ũ" + generate_text(4, 60)),
            (12, generate_text(903, 30_000)[55_000:58_000]),
        ],
        *make_edge_case_documents(),
    ]
    result = rows(
        substring_dedup.remove_repeated_substrings(
            make_documents_df(spark, documents, clashing=True)
        )
    )
    assert outcome(result) == Counter(reference_substring_dedup(documents, 200))
    texts = {row["doc_id"]: (row["text"], row["n_chars"]) for row in result}
    assert [texts[doc_id] for doc_id in (1, 9, 10, 9_000)] == [
        ("<>", 2),
        ("", 0),
        ("\ufffd", 1),
        (None, None),
    ]
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(("min_bytes", "shard_pieces"), [(12, 3), (50, 2)])
def test_skewed_anchors_are_salted_without_missing_duplicates(
    spark, no_broadcasts, monkeypatch, min_bytes, shard_pieces
):
    monkeypatch.setattr(substring_dedup, "_BLOCK_BYTES", 0)
    rng = random.Random(min_bytes)
    fragments = [
        "".join(rng.choices("ab", k=rng.randrange(1, min_bytes))) for _ in range(12)
    ]
    documents = [
        (doc_id, "".join(rng.choices(fragments + list("cdefgh"), k=8)))
        for doc_id in range(200)
    ]
    result = rows(
        substring_dedup.remove_repeated_substrings(
            make_documents_df(spark, documents), min_bytes, shard_pieces
        )
    )
    assert outcome(result) == Counter(reference_substring_dedup(documents, min_bytes))
