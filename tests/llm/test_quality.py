from __future__ import annotations

import re
from collections import Counter

import pytest

from quiremill.llm import quality, queries
from tests.helpers import rows, read_input_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    lines,
    make_edge_case_documents,
    generate_text,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_windows": " ".join([generate_text(2, 26)] * 2 + [generate_text(3, 48)]),
    "many_symbols": generate_text(4, 100).replace(" ", "# ", 11),
    "repeated_lines": "".join(
        f"{generate_text(5 + n, 12)}\nmenu\nhome\n" for n in range(9)
    ),
    "odd_word_length": generate_text(6, 60).replace("w", "w" * 20),
    "shouting": generate_text(7, 60).replace("w", "WWW").upper(),
    "bullet_list": "\n".join(f" - {line}" for line in lines(8, 10)),
    "trailing_off": "\n".join(f"{line}..." for line in lines(9, 10)),
    "too_long": generate_text(10, 100_001),
}


def reference_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    nonblank_lines = [
        line for line in (text or "").split("\n") if word_pattern.search(line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.build_quality_table(
        make_documents_df(
            spark,
            [
                *enumerate(LOW_QUALITY_TEXTS.values()),
                (20, generate_text(20, 50)),
                (21, "# # #"),
            ],
        )
    )


def test_sample_corpus_matches_reference_counts_and_quality_labels(spark, given_dir):
    results_by_id = {
        row["doc_id"]: row for row in rows(queries.quality_rules(spark, given_dir))
    }
    for document in read_input_rows(given_dir, "documents"):
        row, counts = results_by_id[document["doc_id"]], reference_counts(
            document["text"]
        )
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row["base_failed"] and row["kept"])
    labels = [
        label
        for label in read_input_rows(given_dir, "labels")
        if not results_by_id[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        results_by_id[label["doc_id"]]["kept"] == label["quality"] for label in labels
    ) > 0.98 * len(labels)


def test_edge_case_documents_match_reference_counts(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c d a b c d y",
        "ab c d a bc d",
        "x\nx\n x\n\n\n \n \nx",
    ]
    documents = [*enumerate(texts), *make_edge_case_documents()]
    quality_df = quality.build_quality_table(
        make_documents_df(spark, documents, clashing=True)
    )
    assert to_multiset(quality_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in documents
    )


def test_each_rule_sets_its_own_failure_bit(ledger):
    bits_by_id = dict(ledger.select("doc_id", "failure_bits").collect())
    failed_rules = {
        doc_id: [rule.name for rule in quality.RULES if bits >> rule.bit & 1]
        for doc_id, bits in bits_by_id.items()
    }
    assert [
        failed_rules[doc_id] for doc_id in (*range(len(LOW_QUALITY_TEXTS)), 20)
    ] == [*[[name] for name in LOW_QUALITY_TEXTS], []]


def test_ablations_report_effect_of_toggling_each_rule(ledger):
    quality_rows = ledger.select("failure_bits", "n_words").collect()
    policies = {policy.version: policy for policy in quality.POLICIES}
    report = rows(quality.compute_ablations(ledger))
    assert set(to_multiset(report, "policy", "kept_docs")) == {
        ("v1-base", 8),
        ("v2-standard", 4),
        ("v3-strict", 1),
    }
    for row in report:
        mask, rule_bit = (
            policies[row["policy"]].mask,
            quality.Policy.of("", row["rule"]).mask,
        )
        flipped_word_counts = [
            n_words
            for bits, n_words in quality_rows
            if bool(bits & mask) != bool(bits & (mask ^ rule_bit))
        ]
        expected = (
            bool(mask & rule_bit),
            len(flipped_word_counts),
            sum(flipped_word_counts),
        )
        assert (row["enabled"], row["flipped_docs"], row["flipped_words"]) == expected


def test_filter_drops_rejected_rows_with_duplicate_or_null_ids(spark, no_broadcasts):
    documents = [*make_edge_case_documents(), (9_008, "short"), (None, "short")]
    filtered = rows(
        quality.filter_by_quality(make_documents_df(spark, documents, clashing=True))
    )
    assert Counter(row["doc_id"] for row in filtered) == {
        9_005: 1,
        9_007: 2,
        9_008: 2,
        None: 2,
    }
    assert_conflicting_columns_preserved(filtered)
