"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are checkpointed as Parquet on shared storage and
read back, so executor loss only recomputes the current stage. A stage's temporary tables are deleted when it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiremill.llm import line_dedup, mixing, packing, quality, simhash
from quiremill.llm.queries import piece_digests
from quiremill.session import freeing_shuffles, scratch_path, scratch_scope
from quiremill.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the standard quality policy. Null and empty texts are dropped as too short."""
    return quality.filter_by_quality(docs.select(COLUMNS), quality.STANDARD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Documents that lose all their lines are dropped.

    Texts that were already null or empty pass through unchanged, and duplicate rows produce identical results.
    """
    deduped_df = line_dedup.dedup_lines(docs.select(COLUMNS))
    return deduped_df.filter("n_removed_lines = 0 or n_chars > 0").select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample towards a more uniform mix of source, language and topic, including null sources and languages."""
    return (
        mixing.mix(mixing.with_mixing_columns(docs.select(COLUMNS)))
        .filter("sampled")
        .select(COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, grouping related documents. A null text yields only the EOS token."""
    return piece_digests(packing.pack_documents(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Extra columns are dropped; empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark), freeing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
