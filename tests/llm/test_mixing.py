from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from quiremill.llm import mixing
from tests.helpers import group_by_key, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
)

TARGETS = {
    "source": {"web": 0.4, "books": 0.4, None: 0.2},
    "lang": {"en": 1, "fr": 1},
    "topic": {"news": 0.3, "art": 0.7, "absent": 5},
}


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(60_000).selectExpr(
        "id as doc_id",
        "string(id) as text",
        "case when id % 10 < 7 then 'web' when id % 10 < 9 then 'books' when id % 20 = 9 then 'mail' end as source",
        "case when id % 7 < if(id % 10 < 7, 5, 2) then 'en' when id % 97 = 0 then 'xx' else 'fr' end as lang",
        "if(id % 3 = 0, 'art', 'news') as topic",
        "if(id % 10 < 7, 10, 20) + id % 11 as n_tokens",
    )


def compute_token_shares(records: list[dict], dimension: str, weight_col: str) -> dict:
    groups = group_by_key(records, dimension)
    tokens = {
        value: sum(row["n_tokens"] * row[weight_col] for row in group)
        for value, group in groups.items()
    }
    return {value: count / sum(tokens.values()) for value, count in tokens.items()}


def test_mix_matches_all_target_marginals(spark, skewed):
    mixed = rows(mixing.mix(skewed, TARGETS))
    assert len(mixed) == 60_000 and max(row["probability"] for row in mixed) == 1
    for weight_col, tolerance in (("probability", 1e-6), ("sampled", 0.015)):
        source_shares = compute_token_shares(mixed, "source", weight_col)
        assert [source_shares["web"], source_shares["books"]] == pytest.approx(
            [0.4, 0.4], abs=tolerance
        )
        assert compute_token_shares(mixed, "lang", weight_col) == pytest.approx(
            {"en": 0.5, "fr": 0.5, "xx": 0}, abs=tolerance
        )
        assert compute_token_shares(mixed, "topic", weight_col) == pytest.approx(
            {"news": 0.3, "art": 0.7}, abs=tolerance
        )


def test_mixture_meets_token_budget_and_sampling_is_partition_independent(
    spark, skewed
):
    mixture = mixing.fit_mixture(
        mixing.count_tokens(skewed, list(TARGETS)), TARGETS, budget=50_000
    )
    assert (mixture.tokens, mixture.largest_miss) == pytest.approx(
        (50_000, 0), abs=1e-3
    )
    baseline, repartitioned, reseeded = (
        to_multiset(mixing.draw(docs_df, mixture, seed).filter("sampled"), "doc_id")
        for docs_df, seed in ((skewed, 0), (skewed.repartition(5), 0), (skewed, 1))
    )
    assert baseline == repartitioned != reseeded


def test_default_targets_downweight_dominant_source_and_retain_most_tokens_despite_tiny_source(
    spark, skewed
):
    counts_df = mixing.count_tokens(skewed, list(mixing.EXPONENTS)).union(
        spark.sql("select 'tiny', 'en', 'art', 1")
    )
    targets = mixing.tempered_targets(counts_df)
    mixture = mixing.fit_mixture(counts_df, targets)
    assert 0.4 < targets["source"]["web"] < 0.5 and mixture.largest_miss < 1e-6
    assert mixture.tokens > 0.6 * sum(mixture.cells["tokens"].to_pylist())


@pytest.mark.parametrize(
    ("max_cells", "n_named"), [(mixing.MAX_CELLS, 2_000), (1_200, 99)]
)
def test_sources_are_pooled_only_when_max_cells_is_exceeded(
    spark, skewed, monkeypatch, max_cells, n_named
):
    monkeypatch.setattr(mixing, "MAX_CELLS", max_cells)
    docs_df = skewed.drop("source").selectExpr(
        "*", "string(if(doc_id < 20000, 0, doc_id % 2000)) as source"
    )
    targets = mixing.tempered_targets(
        mixing.count_tokens(docs_df, list(mixing.EXPONENTS))
    )
    named_targets = {
        source: share
        for source, share in targets["source"].items()
        if source is not None
    }
    mixed = rows(mixing.mix(docs_df))
    shares = compute_token_shares(mixed, "source", "probability")
    assert len(named_targets) == n_named and {
        source: shares[source] for source in named_targets
    } == pytest.approx(named_targets, abs=1e-6)
    assert len(mixed) == 60_000 and all(row["probability"] > 0 for row in mixed)


def test_all_source_targets_are_met_with_many_languages(spark, skewed):
    columns = [
        "string(doc_id % 3000) source",
        "string(doc_id % 200) lang",
        "10 + doc_id % 3000 div 600 n_tokens",
    ]
    docs_df = skewed.selectExpr(
        "doc_id", "text", "string(doc_id div 40000) topic", *columns
    )
    targets = mixing.tempered_targets(
        mixing.count_tokens(docs_df, list(mixing.EXPONENTS))
    )
    assert set(targets["source"]) == set(map(str, range(3_000)))
    assert compute_token_shares(
        rows(mixing.mix(docs_df)), "source", "probability"
    ) == pytest.approx(targets["source"])


def test_calibrate_returns_valid_probabilities_for_conflicting_targets():
    category_codes = np.array([0, 1])
    probabilities = mixing.calibrate(
        np.ones(2),
        [category_codes, category_codes],
        [np.array([0.9, 0.1]), np.array([0.2, 0.8])],
        np.inf,
    )
    assert probabilities == pytest.approx([0.25, 1])


def test_mix_handles_edge_case_documents(spark):
    documents = [
        *make_edge_case_documents(),
        (1, "Copyright by someone"),
        (2, 'name = "value"'),
    ]
    mixed = rows(
        mixing.mix(
            mixing.with_mixing_columns(
                make_documents_df(spark, documents, clashing=True)
            )
        )
    )
    assert to_multiset(mixed, "doc_id", "text") == Counter(documents)
    assert all(0 <= row["probability"] <= 1 for row in mixed) and any(
        row["sampled"] for row in mixed
    )
    assert {
        row["doc_id"]: row["topic"] for row in mixed if row["topic"] != "general"
    } == {1: "legal", 2: "code"}
    assert_conflicting_columns_preserved(mixed)


def test_corpus_without_tokens_yields_empty_sample(spark):
    mixed_df = mixing.mix(
        mixing.with_mixing_columns(make_documents_df(spark, [(1, None), (2, " ")]))
    )
    assert to_multiset(mixed_df, "probability", "sampled") == {(0.0, False): 2}
