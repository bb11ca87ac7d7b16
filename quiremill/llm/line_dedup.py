"""Removal of repeated runs of lines by content-defined chunking, built from SQL functions alone.

A rolling hash runs over the hashes of a document's lines, and a chunk ends wherever it is lower than just before
and just after. Such a border depends only on the few lines around it, so a passage is cut at the same places
wherever it stands. Two borders are never neighbours, so a chunk has at least two lines, and three on average.

A short passage may hold no such chunk, and the ends of a long one share theirs with other text. So each line with
a word also starts a chunk that ends with the next such line. These overlap, and cover every repeated passage whole.

Only hashes are counted over the whole corpus. The chunks whose hash repeats are then grouped by their bytes, so
a collision of hashes removes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiremill.llm.documents import (
    DOC_KEY,
    join_decisions,
    broadcast_if_small,
    materialize_shared,
    text_hash,
    with_text,
)
from quiremill.llm.expressions import has_word, let
from quiremill.operators.joins import lookup_join

WINDOW_LINES = 2


def _split_lines() -> Column:
    return F.split("text", "\n")


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _rolling_hashes(lines: Column, window_lines: int) -> Column:
    """For each line, a cyclic polynomial hash of the window of lines that ends with it."""

    def rolled(hashes: Column) -> Column:
        def window(at: Column) -> list[Column]:
            return [
                _rotate_left(F.coalesce(F.get(hashes, at - age), F.lit(0)), age)
                for age in range(window_lines)
            ]

        return F.transform(
            hashes, lambda _, at: reduce(lambda a, b: a.bitwiseXOR(b), window(at))
        )

    return let(F.transform(lines, lambda line: F.xxhash64(line)), rolled)


def _chunk_boundaries(rolling: Column) -> Column:
    """Zero, the line after each local minimum, and the number of lines. No line is left alone at either end."""

    def border(value: Column, at: Column) -> Column:
        is_minimum = (value < F.get(rolling, at - 1)) & (value < F.get(rolling, at + 1))
        return F.when(is_minimum & (at + 2 < F.size(rolling)), at + 1)

    return F.concat(
        F.array(F.lit(0)),
        F.array_compact(F.transform(rolling, border)),
        F.array(F.size(rolling)),
    )


def _chunk_hash() -> Column:
    return F.xxhash64("chunk")


def line_chunks(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Each chunk of two or more lines that holds a word: its document's key, `first_line`, `n_lines` and `chunk`."""

    def spans(places: Column, overlap: int) -> Column:
        def span(end: Column, at: Column) -> Column:
            return F.struct(
                places[at].alias("first_line"),
                (end + overlap - places[at]).alias("n_lines"),
            )

        return F.transform(F.slice(places, 2, F.size(places)), span)

    def chunks(lines: Column) -> Column:
        def chunk(span: Column) -> Column:
            return span.withField(
                "chunk",
                F.array_join(
                    F.slice(lines, span["first_line"] + 1, span["n_lines"]), "\n"
                ),
            )

        borders = let(_rolling_hashes(lines, window_lines), _chunk_boundaries)
        worded = F.array_compact(
            F.transform(lines, lambda line, at: F.when(has_word(line), at))
        )
        between = let(borders, lambda at: spans(at, overlap=0))
        pairs = let(worded, lambda at: spans(at, overlap=1))
        return F.transform(F.concat(between, pairs), chunk)

    # The hash is taken before the rows multiply, or a long text would be hashed once per chunk.
    cuts = docs.select("doc_id", text_hash(), "text").select(
        *DOC_KEY, F.inline(let(_split_lines(), chunks))
    )
    return cuts.filter((F.col("n_lines") > 1) & has_word(F.col("chunk")))


def find_repeated_chunks(
    docs: DataFrame, window_lines: int = WINDOW_LINES, keep_first: bool = True
) -> DataFrame:
    """The chunks to remove: their document's key, `first_line` (from 0) and `n_lines`."""
    chunks = line_chunks(docs, window_lines).withColumn("chunk_hash", _chunk_hash())
    hashes = materialize_shared(
        chunks.groupBy("chunk_hash").count().filter("count > 1").drop("count"),
        "repeated-hashes",
    )
    suspects = materialize_shared(
        chunks.join(broadcast_if_small(hashes), "chunk_hash", "left_semi"),
        "suspect-chunks",
    )

    place = F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY, "first_line")
    ends = suspects.groupBy("chunk_hash", "chunk").agg(
        F.min(place).alias("first"), F.max(place).alias("last")
    )
    copies = lookup_join(
        suspects, ends.filter("not first <=> last"), ["chunk_hash", "chunk"], "inner"
    )
    if keep_first:
        copies = copies.filter(~F.col("first").eqNullSafe(place))
    return copies.select(*DOC_KEY, "first_line", "n_lines")


def dedup_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES, keep_first: bool = True
) -> DataFrame:
    """Every row of `docs` without its repeated chunks, with `n_chars` updated and `n_removed_lines` added.

    With `keep_first`, the occurrence with the smallest id and line stays, so nothing vanishes from the corpus.
    Every repeated passage with two or more lines that hold a word goes, from the first of those to the last.
    Lines end at LF and are compared byte for byte. Chunks without a word stay, and so does a text of one line.

    A null text stays null, and a text that loses all its lines becomes empty; long texts are cut whole. Null ids
    rank last, and texts that share an id rank by their hash. Rows that are equal in id and text are one document
    and get the same result. Other columns pass through, except one named `n_removed_lines`. No rows give no rows.
    """
    numbers = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    removals = find_repeated_chunks(docs, window_lines, keep_first).groupBy(DOC_KEY)
    removals = removals.agg(
        F.array_distinct(F.flatten(F.collect_set(numbers))).alias("lines")
    )
    judged, decision = join_decisions(docs, materialize_shared(removals, "line-cuts"))
    removed = F.col(decision)["lines"]

    def without_removed(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda at: lines[at]), "\n")

    cleaned = with_text(
        judged,
        F.when(removed.isNull(), F.col("text")).otherwise(
            let(_split_lines(), without_removed)
        ),
    )
    return cleaned.withColumn(
        "n_removed_lines", F.coalesce(F.array_size(removed), F.lit(0))
    ).drop(decision)
