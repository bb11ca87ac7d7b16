from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from quiremill.llm import queries
from quiremill.llm.documents import materialize_shared
from quiremill.sources.tables import table_path
from tests.helpers import rows
from tests.llm.corpus import (
    make_documents_df,
    lines,
    make_edge_case_documents,
    generate_text,
)


def test_each_stage_processes_full_output_of_previous_stage(spark):
    footer = lines(1, 30)
    original = generate_text(2, 3_000)
    clean_docs = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100, 200)]
    dirty_docs = [
        (1, "\n".join([generate_text(3, 60), *footer])),
        (2, "\n".join([generate_text(4, 60), *footer])),
    ]
    dirty_docs += [(3, original), (4, f"{original} more"), (5, "too short")]
    docs_df = make_documents_df(
        spark, clean_docs + dirty_docs + make_edge_case_documents(), clashing=True
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_shared(stage(spark, docs_df, "unused"), name)
        results.append(rows(docs_df))

    assert all(list(result[0]) == corpus_pipeline.COLUMNS for result in results[:-1])
    filtered_ids, trimmed_ids, deduped_ids, sampled_ids = (
        Counter(row["doc_id"] for row in result) for result in results[:-1]
    )
    assert filtered_ids == Counter(
        [*range(100, 200), 1, 2, 3, 4, 9_005, 9_007, 9_007, 9_008, 9_008, None, None]
    )
    assert filtered_ids - trimmed_ids == {None: 1} and trimmed_ids - deduped_ids == {
        4: 1,
        9_007: 1,
    }
    line_counts = {row["doc_id"]: row["text"].count("\n") for row in results[1]}
    assert line_counts[1] == 30 and line_counts[2] < 6
    assert sampled_ids and sampled_ids < deduped_ids
    assert (
        Counter(segment["doc_id"] for segment in results[-1] if segment["start"] == 0)
        == sampled_ids
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.exact_top_k,
        queries.hash_shards,
        queries.line_chunk_dedup,
        queries.quality_rule_ablations,
        queries.quality_rules,
        queries.raked_mixture,
        queries.retrieval_packing,
        queries.simhash_near_dedup,
        queries.suffix_array_dedup,
        queries.url_verdicts,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_tables_produce_no_rows(spark, given_dir, tmp_path, side_by_side, job):
    def run(job) -> list[dict]:
        for name in ("documents", "embeddings", "pages"):
            empty_df = spark.read.parquet(table_path(given_dir, name)).limit(0)
            empty_df.write.parquet(table_path(tmp_path / job.__name__, name))
        return rows(job(spark, tmp_path / job.__name__))

    assert side_by_side(run) == []
