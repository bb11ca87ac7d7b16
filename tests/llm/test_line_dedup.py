from __future__ import annotations

from collections import Counter
from itertools import accumulate, pairwise

import xxhash
from pyspark.sql import functions as F

from quiremill.llm import line_dedup, queries
from tests.helpers import rows, read_input_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    lines,
    make_edge_case_documents,
)


def reference_chunks(text: str) -> list[tuple[str, ...]]:
    text_lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in text_lines]
    # Flip the top bit so that unsigned hashes sort in the same order as Spark's signed ones.
    rolling_hashes = [
        curr ^ (prev << 1 | prev >> 63) % 2**64 ^ 2**63
        for prev, curr in pairwise([0, *hashes])
    ]
    boundaries = [
        i + 1
        for i in range(1, len(text_lines) - 2)
        if rolling_hashes[i - 1] > rolling_hashes[i] < rolling_hashes[i + 1]
    ]
    return [
        tuple(text_lines[start:end])
        for start, end in pairwise([0, *boundaries, len(text_lines)])
    ]


def test_matches_single_pass_reference_on_sample_corpus(spark, given_dir):
    seen, expected = set(), Counter()
    for row in sorted(
        read_input_rows(given_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        text_lines, removed_indices = row["text"].split("\n"), set()
        spans = set(
            pairwise(accumulate(map(len, reference_chunks(row["text"])), initial=0))
        )
        spans |= {
            (first, last + 1)
            for first, last in pairwise(
                i for i, line in enumerate(text_lines) if line.strip()
            )
        }
        for start, end in sorted(spans):
            chunk = tuple(text_lines[start:end])
            if chunk in seen and len(chunk) > 1 and "".join(chunk).strip():
                removed_indices.update(range(start, end))
            seen.add(chunk)
        remaining_lines = [
            line for i, line in enumerate(text_lines) if i not in removed_indices
        ]
        expected[
            row["doc_id"], "\n".join(remaining_lines), len("\n".join(remaining_lines))
        ] += 1
    assert (
        to_multiset(
            queries.line_chunk_dedup(spark, given_dir), "doc_id", "text", "n_chars"
        )
        == expected
    )


def test_detects_duplicate_passage_at_any_offset(spark, no_broadcasts):
    passage = lines(1, 40)
    documents = [
        (
            offset,
            "\n".join([*lines(10 + offset, offset), *passage, *lines(50 + offset, 5)]),
        )
        for offset in range(9)
    ]
    for row in rows(line_dedup.dedup_lines(make_documents_df(spark, documents))):
        remaining_lines = row["text"].split("\n")
        assert len(set(remaining_lines) - set(passage)) == row["doc_id"] + 5
        assert len(set(remaining_lines) & set(passage)) <= 8 or (
            row["doc_id"],
            row["n_removed_lines"],
        ) == (0, 0)


def test_fully_removes_short_duplicate_passages_mid_document(spark):
    documents, expected = [], []
    for i in range(280):
        passage = ["\n", "\n\n"][i % 2].join(lines(i, 2 + i % 7))
        for doc_id in (1_000 + i, 2_000 + i):
            unique_lines = lines(doc_id, 8)
            documents.append(
                (doc_id, "\n".join([*unique_lines[:4], passage, *unique_lines[4:]]))
            )
        expected += [
            (*documents[-2], 0),
            (doc_id, "\n".join(unique_lines), passage.count("\n") + 1),
        ]
    result = line_dedup.dedup_lines(make_documents_df(spark, documents))
    assert to_multiset(result, "doc_id", "text", "n_removed_lines") == Counter(expected)


def test_removes_only_exact_duplicates_from_edge_cases_when_all_hashes_collide(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda: F.lit(0))
    unchanged = [
        (1, "one line"),
        (2, "one line"),
        (3, "\n\n\n"),
        (4, "\n\n\n"),
        (5, "a\nb"),
        (6, "a\r\nb"),
    ]
    documents = [*unchanged, (7, "a\nb"), *make_edge_case_documents()]
    duplicates = [(7, "a\nb"), (None, "\n".join(lines(902, 12)))]
    result = rows(
        line_dedup.dedup_lines(make_documents_df(spark, documents, clashing=True))
    )
    assert to_multiset(result, "doc_id", "text") == Counter(
        (doc[0], "") if doc in duplicates else doc for doc in documents
    )
    assert_conflicting_columns_preserved(result)


def test_removes_all_occurrences_when_keep_first_is_false(spark):
    result = line_dedup.dedup_lines(
        make_documents_df(spark, [(1, "a\nb"), (2, "a\nb"), (3, "a\nc")]),
        keep_first=False,
    )
    assert to_multiset(result, "text", "n_removed_lines") == {
        ("", 2): 2,
        ("a\nc", 0): 1,
    }
