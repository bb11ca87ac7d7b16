"""Size-bounded sharding with extendible hashing (Fagin et al., TODS 1979), using only SQL functions.

A bucket holds the documents whose hash starts with its *prefix*. Only buckets over the byte limit are split, on the
next bit, until all fit. As the corpus grows, a document therefore moves only if its own shard is split.

The *directory* maps the leading bits of a hash, a *slot*, to its bucket. A single aggregation of bytes per slot
determines all splits down to that depth. The few slots that are still too large get an additional directory level,
which avoids doubling the entire directory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.llm.documents import (
    broadcast_if_small,
    materialize_shared,
    unique_column_name,
)
from quiremill.llm.expressions import text_or_empty
from quiremill.operators.joins import lookup_join

SHARD_BYTES = 64 * 1024 * 1024

_HASH_BITS = 63
_SPARE_BITS = 3
_LEVEL_BITS = 12


@dataclass(frozen=True)
class DirectoryLevel:
    bits: int
    slots: DataFrame
    """Each occupied `slot`, its bucket's `depth`, and whether the bucket `overflows` (oversized but unsplittable)."""


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _HASH_BITS)


def text_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def _slot(hash_value: Column, bits: int) -> Column:
    return F.shiftright(hash_value, _HASH_BITS - bits)


def _split_buckets(
    sizes: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Compute the bucket depth of each `bits`-bit slot, given that all prefixes shorter than `min_depth` are oversized.

    Bucket size never increases with depth, so a slot's depth is the number of its oversized prefixes.
    """
    slots = sizes.groupBy(_slot(F.col("hash"), bits).alias("slot"))
    slots = slots.agg(
        F.sum("bytes").alias("bytes"), (F.min("hash") == F.max("hash")).alias("one_key")
    )
    prefixes = slots.select(
        "*", F.explode(F.sequence(F.lit(min_depth), F.lit(bits - 1))).alias("length")
    )
    prefixes = prefixes.withColumn(
        "prefix", F.expr(f"shiftright(slot, {bits} - length)")
    )
    splittable = (F.count("*") > 1) | ~F.bool_and("one_key")
    buckets = prefixes.groupBy("length", "prefix").agg(
        ((F.sum("bytes") > max_bytes) & splittable).alias("splits")
    )
    depths = lookup_join(prefixes, buckets, ["length", "prefix"]).groupBy(
        "slot", "bytes", "one_key"
    )
    depths = depths.agg((min_depth + F.count_if("splits")).cast("int").alias("depth"))
    too_large = F.col("bytes") > max_bytes
    one_key = F.col("one_key")
    return depths.withColumns(
        {"overflows": too_large & one_key, "open": too_large & ~one_key}
    ).drop("bytes", "one_key")


def build_directory(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES
) -> list[DirectoryLevel]:
    """Build the levels of the hash directory. Each document's hash belongs to exactly one level."""
    if shard_bytes < 1:
        raise ValueError(f"shard_bytes must be at least 1, not {shard_bytes}")
    sizes = materialize_shared(
        docs.select(_hash().alias("hash"), text_bytes().alias("bytes")),
        "document-sizes",
    )
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    levels = []
    min_depth = 0
    bits = math.ceil(total_bytes / shard_bytes).bit_length() + _SPARE_BITS
    while True:
        slots = materialize_shared(
            _split_buckets(sizes, min_depth, bits, shard_bytes), "directory"
        )
        levels.append(DirectoryLevel(bits, slots.filter("not open").drop("open")))
        if (slots_to_split := slots.filter("open").select("slot")).isEmpty():
            return levels
        sizes = sizes.join(
            broadcast_if_small(slots_to_split),
            _slot(F.col("hash"), bits) == F.col("slot"),
            "left_semi",
        )
        min_depth = bits
        bits = min(bits + _LEVEL_BITS, _HASH_BITS)


def _assign_overflow_pages(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Split each shard's identical rows into overflow pages. Rows are numbered per input partition to avoid skew."""
    partition_col = unique_column_name(df, "task")
    row_index = (
        F.row_number().over(Window.partitionBy("shard", partition_col).orderBy("shard"))
        - 1
    )
    rows_per_page = F.greatest(F.floor(shard_bytes / text_bytes()), F.lit(1))
    page = F.format_string(
        "%s-%d-%d", "shard", partition_col, F.floor(row_index / rows_per_page)
    )
    return (
        df.withColumn(partition_col, F.spark_partition_id())
        .withColumn("shard", page)
        .drop(partition_col)
    )


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add a `shard` column to `docs`: an `s` followed by the bucket's prefix bits, such as `s0110`.

    A shard holds at most `shard_bytes` of UTF-8 text, unless it is a single oversized document. Rows with the same id
    and text cannot be split by hash, so groups over the limit go to overflow pages, such as `s0110-0-1`, as do
    oversized documents. Null text counts as zero bytes and null ids are hashed like any other value. Other columns
    pass through, but an existing `shard` column is overwritten. Empty input produces empty output.
    """
    levels = build_directory(docs, shard_bytes)
    hash_col = unique_column_name(docs, "hash")
    entry_cols = [unique_column_name(docs, f"entry_{level.bits}") for level in levels]
    joined = docs.withColumn(hash_col, _hash())
    for level, entry_col in zip(levels, entry_cols):
        slots = broadcast_if_small(level.slots).select(F.struct("*").alias(entry_col))
        joined = joined.join(
            slots,
            _slot(F.col(hash_col), level.bits) == F.col(entry_col)["slot"],
            "left",
        )

    bucket = F.coalesce(*entry_cols)
    prefix = F.left(F.lpad(F.bin(hash_col), _HASH_BITS, "0"), bucket["depth"])
    joined = joined.withColumn("shard", F.concat(F.lit("s"), prefix))
    if any(not level.slots.filter("overflows").isEmpty() for level in levels):
        overflow_rows = _assign_overflow_pages(
            joined.filter(bucket["overflows"]), shard_bytes
        )
        joined = joined.filter(~bucket["overflows"]).union(overflow_rows)
    return joined.drop(hash_col, *entry_cols)


def write_shards(
    docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to `shard=...` partitions under a new `path`, and return the written rows."""
    sharded = assign_shards(docs, shard_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
