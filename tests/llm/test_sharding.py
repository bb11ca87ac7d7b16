from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quiremill.llm import sharding
from tests.helpers import group_by_key, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)


def size(row: dict) -> int:
    return len((row["text"] or "").encode())


def reference_shards(
    records: list[dict], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if sum(map(size, records)) <= max_bytes:
        return {row["doc_id"]: f"s{prefix}" for row in records}
    buckets = group_by_key(records, lambda row: row["bits"][: len(prefix) + 1])
    return {
        doc_id: shard
        for bits, bucket in buckets.items()
        for doc_id, shard in reference_shards(bucket, max_bytes, bits).items()
    }


def test_splits_only_oversized_buckets(spark, no_broadcasts):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 5 if doc_id % 4 else 130))
            for doc_id in range(400)
        ],
    )
    hashed_rows = rows(
        docs_df.withColumn("bits", F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0"))
    )
    sharded_df = sharding.assign_shards(docs_df, shard_bytes=1_000)
    shards = dict(sharded_df.select("doc_id", "shard").collect())
    assert shards == reference_shards(hashed_rows, 1_000)
    assert get_executed_plan(sharded_df).count(
        "SortMergeJoin"
    ) > 1 and "Python" not in get_executed_plan(sharded_df)


def test_write_shards_respects_size_limit_with_edge_cases_and_duplicates(
    spark, tmp_path
):
    documents = [*make_edge_case_documents(), *[(1, generate_text(1, 100))] * 60]
    docs_df = make_documents_df(spark, documents, clashing=True)
    written_rows = rows(
        sharding.write_shards(docs_df, str(tmp_path / "out"), shard_bytes=5_000)
    )
    assert to_multiset(written_rows, "doc_id", "text") == Counter(documents)
    assert_conflicting_columns_preserved(written_rows)
    for shard, shard_rows in group_by_key(written_rows, "shard").items():
        (file,) = (tmp_path / f"out/shard={shard}").glob("*.parquet")
        assert pq.ParquetFile(file).metadata.num_rows == len(shard_rows)
        assert sum(map(size, shard_rows)) <= 5_000 or len(shard_rows) == 1
