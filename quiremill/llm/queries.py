"""Queries that run each operator with its production parameters on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.llm import (
    line_dedup,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    threshold_search,
    url_filter,
)
from quiremill.session import scratch_path
from quiremill.sources.tables import table_path

# Active URL filter rules, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near-duplicates."""
    components = simhash.find_near_duplicates(_read(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    deduped = substring_dedup.remove_repeated_substrings(
        _read(spark, data_dir, "documents")
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings in the full table by inner product."""
    vector = threshold_search.quantize(F.col("embedding")).alias("vector")
    vectors = _read(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector
    )
    return threshold_search.top_k(vectors, vectors.filter("id % 50 = 0"), k=5)


def hash_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 64 MiB of text, and return each written document's shard and size."""
    written = sharding.write_shards(
        _read(spark, data_dir, "documents"), output_dir or scratch_path(spark, "shards")
    )
    return written.select("doc_id", "shard", sharding.text_bytes().alias("n_bytes"))


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a more balanced source, language and topic mix."""
    mixed = mixing.mix(mixing.with_mixing_columns(_read(spark, data_dir, "documents")))
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with a CRC32 checksum."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "similarity",
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into sequences of 2,048 tokens and return the position of each document piece."""
    return piece_digests(packing.pack_documents(_read(spark, data_dir, "documents")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's URL filter verdict and the matching rule."""
    classified = url_filter.classify_urls(
        _read(spark, data_dir, "pages"), url_filter.create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that already appear in an earlier document or earlier in the same document."""
    return line_dedup.dedup_lines(_read(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base rules, and whether it passes the standard policy."""
    evaluated = quality.apply_policy(
        quality.build_quality_table(_read(spark, data_dir, "documents")),
        quality.STANDARD,
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = quality.BASE.rejects().alias("base_failed")
    return evaluated.select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy"
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality policy and rule, count the documents and words affected by toggling only that rule."""
    return quality.compute_ablations(
        quality.build_quality_table(_read(spark, data_dir, "documents"))
    )
