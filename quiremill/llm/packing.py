"""Pack related documents into training sequences using lexical retrieval (based on Zhao et al., ACL 2024).

Each document's nearest BM25 neighbour is found among all documents in the same language, and the corpus is partitioned
into shards of a few megabytes that co-locate these neighbours. A task tokenizes a shard and builds its BM25 index. Each
sequence starts with a *seed* document and is filled with the seed's unused neighbours in the shard, most similar first.
A neighbour that doesn't fit is split, and its remainder seeds the next sequence, so only the last sequence of a shard
can be partially filled.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quiremill.llm import bm25
from quiremill.llm.batches import flatten_to_bytes
from quiremill.llm.documents import (
    DOC_KEY,
    join_decisions,
    broadcast_if_small,
    materialize_shared,
    text_hash,
)
from quiremill.llm.expressions import text_or_empty, deterministic_uniform
from quiremill.llm.neighbours import INDEX_SCHEMA, assign_shards, best_neighbours
from quiremill.llm.tokens import BatchTokenizer, pretokenize
from quiremill.session import use_small_batches

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2_048
END_ID = 1
SHARD_BYTES = 4 * 1024 * 1024

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "similarity double, token_ids binary"
)

_SHARDS_PER_TASK = 8
_SHARDS_PER_BLOCK = 4
_LANGUAGE_BUCKETS = 256
_BANDS_PER_DOUBLING = 32
_BAND_LAYOUT_SCHEMA = pa.schema(
    {
        "language": "int32",
        "band": "int64",
        "start": "double",
        "span": "double",
        "last": "int64",
    }
)
_DOCUMENT_OVERHEAD_BYTES = 64
_ID_BYTES = 4


def fill_sequences(
    sizes: list[int], score_fn: Callable[[int], np.ndarray], capacity: int
) -> Iterator[tuple]:
    """Yield the pieces of one shard's sequences in order, as (document, start, length, similarity to the seed)."""
    unused = np.ones(len(sizes), bool)
    unused_docs = (doc for doc in range(len(sizes)) if unused[doc])
    seed, start = next(unused_docs, None), 0
    while seed is not None:
        unused[seed] = False
        for start in range(start, sizes[seed], capacity):
            yield seed, start, min(capacity, sizes[seed] - start), math.nan
        free_tokens = capacity - (sizes[seed] - start)
        carryover = None
        if free_tokens:
            scores = score_fn(seed)
            neighbours = np.flatnonzero((scores > 0) & unused)
            for doc in chain(
                neighbours[np.argsort(-scores[neighbours], kind="stable")], unused_docs
            ):
                unused[doc], length = False, min(free_tokens, sizes[doc])
                yield doc, 0, length, scores[doc]
                free_tokens = free_tokens - length
                carryover = (doc, length) if length < sizes[doc] else None
                if not free_tokens:
                    break
        seed, start = carryover or (next(unused_docs, None), 0)


def _count_duplicates(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Count `rows` and `bytes` per key and `language`. `flood` flags hot keys, whose duplicates exceed one shard."""
    groups = docs.groupBy("doc_id", text_hash(), "language", "band")
    groups = groups.agg(
        F.count("*").alias("rows"),
        F.sum(F.octet_length(text_or_empty())).alias("bytes"),
    )
    total_bytes = F.col("bytes") + F.col("rows") * _DOCUMENT_OVERHEAD_BYTES
    return groups.withColumn("flood", (F.col("rows") > 1) & (total_bytes > shard_bytes))


def _with_salt(docs: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add the input partition id as a `salt` for hot keys, since hashing alone cannot separate identical rows."""
    keys = materialize_shared(hot_keys.select(DOC_KEY).distinct(), "floods")
    joined, hot_key_col = join_decisions(
        docs.withColumn("task", F.spark_partition_id()), keys
    )
    return joined.select(
        *docs.columns,
        F.when(F.col(hot_key_col).isNotNull(), F.col("task")).alias("salt"),
    )


def _layout_bands(band_totals: list[Row], block_bytes: int) -> tuple[pa.Table, int]:
    """Map each language's bands to contiguous ranges over whole blocks. Return the layout and the block count."""
    layout, n_blocks = [], 0
    for language, bands in groupby(sorted(band_totals), itemgetter("language")):
        sizes = {
            band["band"]: band["bytes"] + band["rows"] * _DOCUMENT_OVERHEAD_BYTES
            for band in bands
        }
        total_bytes = sum(sizes.values())
        start = n_blocks
        n_language_blocks = math.ceil(total_bytes / block_bytes)
        n_blocks += n_language_blocks
        for band, size in sizes.items():
            span = n_language_blocks * size / total_bytes
            layout.append(
                {
                    "language": language,
                    "band": band,
                    "start": start,
                    "span": span,
                    "last": n_blocks - 1,
                }
            )
            start += span
    return pa.Table.from_pylist(layout, _BAND_LAYOUT_SCHEMA), max(1, n_blocks)


def _plan_blocks(
    docs: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int, int, int, float]:
    """Assign documents to blocks. Return a DataFrame of `block`, `language`, `node`, `doc_id` and `text`; the block,
    shard and document counts; and the mean document size in bytes.

    Blocks only partition the search workload. A document is randomly assigned to one of the blocks for its language
    and length *band*, because the fastest way to score a term depends on text length. Bands are narrow so that
    near-duplicates tend to share a block.
    """
    language = F.pmod(
        F.xxhash64("lang" if "lang" in docs.columns else F.lit(0)),
        F.lit(_LANGUAGE_BUCKETS),
    ).cast("int")
    band = F.floor(_BANDS_PER_DOUBLING * F.log2(F.octet_length(text_or_empty()) + 1.0))
    docs = docs.select("doc_id", "text", language.alias("language"), band.alias("band"))
    groups = _count_duplicates(docs, shard_bytes)
    sums = [F.sum(name).alias(name) for name in ("rows", "bytes")]
    band_totals = (
        groups.groupBy("language", "band").agg(*sums, F.bool_or("flood")).collect()
    )
    n_docs, n_bytes = (
        sum(row[name] for row in band_totals) for name in ("rows", "bytes")
    )
    n_shards = max(
        1, math.ceil((n_bytes + n_docs * _DOCUMENT_OVERHEAD_BYTES) / shard_bytes)
    )
    layout, n_blocks = _layout_bands(band_totals, shard_bytes * _SHARDS_PER_BLOCK)

    key_cols = ["doc_id", "text", "language"]
    if any(has_hot_key for *_, has_hot_key in band_totals):
        docs = _with_salt(docs, groups.filter("flood"))
        key_cols = [*key_cols, "salt"]
    texts = docs.join(
        F.broadcast(docs.sparkSession.createDataFrame(layout)),
        ["language", "band"],
        "left",
    ).select(
        F.least(
            F.floor(F.col("start") + F.col("span") * deterministic_uniform(*key_cols)),
            "last",
        ).alias("block"),
        "language",
        F.xxhash64(*key_cols).alias("node"),
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return (
        texts.fillna(0, "block"),
        n_blocks,
        n_shards,
        n_docs,
        max(n_bytes, 1) / max(n_docs, 1),
    )


def _partition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.repartitionById(
        n_blocks, F.col("block").cast("int")
    ).sortWithinPartitions("block", "node")


def _partition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    # Adjacent shards share a language, so keeping them in one task reuses most of the tokenizer's word cache.
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        min(n_shards, cores), min(max_tasks, math.ceil(n_shards / _SHARDS_PER_TASK))
    )
    partitioned = df.repartitionById(
        n_tasks, F.expr(f"int(shard * {n_tasks} div {n_shards})")
    )
    return partitioned.sortWithinPartitions("shard", "doc_id", "text")


def _build_block_indexes(
    partitioned: DataFrame, max_bytes: int, mean_bytes: float
) -> DataFrame:
    """Build and materialize the BM25 index of each block, partitioned by language."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, idf_table in bm25.iter_blocks_with_idf(batches, "block", max_bytes):
            sizes = np.diff(flatten_to_bytes(block["text"])[1])
            index = bm25.BlockIndex.of(block["text"], sizes / mean_bytes, idf_table)
            list_values = [
                block["node"].to_numpy(),
                sizes + _DOCUMENT_OVERHEAD_BYTES,
                index.to_buffers(),
            ]
            columns = [
                block["block"][:1],
                block["language"][:1],
                *(pa.array([values]) for values in list_values),
            ]
            yield pa.record_batch(
                columns, [column.split()[0] for column in INDEX_SCHEMA.split(",")]
            )

    return materialize_shared(
        partitioned.mapInArrow(index_partition, INDEX_SCHEMA),
        "block-indexes",
        "language",
    )


def _shard_by_similarity(
    texts: DataFrame, indexes: DataFrame, n_shards: int, shard_bytes: int
) -> DataFrame:
    """Assign shards that co-locate nearest neighbours, returning each row's `shard`, `doc_id` and `text`."""
    shards = broadcast_if_small(assign_shards(best_neighbours(indexes), shard_bytes))
    # The join can miss: a hot key's salt, and therefore its node, changes if a re-read partitions the input differently.
    shard = F.least(
        F.coalesce("shard", F.pmod("node", F.lit(n_shards))), F.lit(n_shards - 1)
    )
    return texts.join(shards, "node", "left").select(
        shard.alias("shard"), "doc_id", "text"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Every token is in exactly one piece.

    A document is encoded as its token ids followed by `end_id`, `doc_tokens` in total. A piece holds `length` tokens
    from `start`, as little-endian 32-bit `token_ids`, at `offset` in its sequence. Its `similarity` is the BM25 score
    with the seed's full text as the query: null for the seed itself, and 0 for a document used as filler when no
    neighbours remain. Ties go to the smaller id. Sequence ids are unique but not consecutive.
    `tokenizer_path` is a `tokenizers` file and defaults to the byte-level tokenizer in TOKENIZER_DIR.

    A document shares a shard with its nearest neighbour, unless the documents linked to that neighbour exceed one
    shard. The neighbour search takes quadratic time in the number of documents per language.

    Null or empty text is encoded as just the end id, and long text spans multiple sequences. Each row is packed once,
    including duplicates and rows with null ids. Identical rows that would overflow a shard are spread across several
    shards by input partition. `lang` is optional, and null is treated as a separate language. Other columns are
    ignored, and empty input produces empty output.
    """
    if sequence_tokens < 1:
        raise ValueError(f"sequence_tokens must be at least 1, not {sequence_tokens}")
    use_small_batches(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    texts, n_blocks, n_shards, n_docs, mean_bytes = _plan_blocks(docs, shard_bytes)
    tokenizer_broadcast = sc.broadcast(tokenizer_json)
    max_bytes = 2 * _SHARDS_PER_BLOCK * shard_bytes
    counts = materialize_shared(
        bm25.term_counts(_partition_by_block(texts, n_blocks), "block", max_bytes),
        "term-counts",
    )
    idf = materialize_shared(
        bm25.compute_idf(counts, n_docs).filter("docs > 1 and idf > 0").drop("docs"),
        "term-weights",
    )
    if n_shards > 1:
        texts_with_idf = bm25.with_idf_rows(texts.drop("doc_id"), "block", counts, idf)
        indexes = _build_block_indexes(
            _partition_by_block(texts_with_idf, n_blocks), max_bytes, mean_bytes
        )
        texts = _shard_by_similarity(texts, indexes, n_shards, shard_bytes)
    else:
        texts = texts.select(F.lit(0).cast("long").alias("shard"), "doc_id", "text")

    def pack_shard(
        block: pa.RecordBatch,
        idf_table: bm25.IdfTable,
        tokenizer: BatchTokenizer,
        first_sequence_id: int,
    ) -> pa.RecordBatch:
        words = pretokenize(block["text"])
        ids, doc_offsets = tokenizer.encode(block["text"], words)
        ids, sizes = (
            np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False),
            np.diff(doc_offsets) + 1,
        )
        index = bm25.ShardIndex(
            words, np.diff(flatten_to_bytes(block["text"])[1]) / mean_bytes, idf_table
        )

        pieces = fill_sequences(sizes.tolist(), index.scores, sequence_tokens)
        doc, start, length, similarity = map(np.array, zip(*pieces))
        sequence, offset = np.divmod(np.cumsum(length) - length, sequence_tokens)
        token_bytes = [
            ids[pos : pos + count].tobytes()
            for pos, count in zip(doc_offsets[doc] + doc + start, length)
        ]
        columns = [
            block["doc_id"].take(doc),
            start,
            length,
            sizes[doc],
            first_sequence_id + sequence,
            offset,
        ]
        columns += [
            pa.array(similarity, pa.float64(), mask=np.isnan(similarity)),
            pa.array(token_bytes, pa.binary()),
        ]
        return pa.record_batch(
            columns, [column.split()[0] for column in PIECE_SCHEMA.split(",")]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, next_sequence_id = None, 0
        for block, idf_table in bm25.iter_blocks_with_idf(
            batches, "shard", 2 * shard_bytes
        ):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_broadcast.value)
            pieces = pack_shard(
                block,
                idf_table,
                tokenizer,
                max(next_sequence_id, block["shard"][0].as_py() << 32),
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces
            pa.default_memory_pool().release_unused()

    shared_terms = bm25.term_counts(
        _partition_by_shard(texts, n_shards), "shard", max_bytes
    ).filter("docs > 1")
    texts_with_idf = bm25.with_idf_rows(
        texts, "shard", materialize_shared(shared_terms, "shard-terms"), idf
    )
    return _partition_by_shard(texts_with_idf, n_shards).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `token_ids`.

    A short sequence is padded to `sequence_tokens`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_tokens - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length)
    )
    token_bytes = F.array_join(
        F.col("pieces.token_ids").cast("array<string>"), ""
    ).cast("binary")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(token_bytes, padding).alias("token_ids"),
    )
