"""Document keys and helpers for joining operator decisions back to documents.

Decisions are computed on narrow tables of hashes and positions. Their rows identify a document by a composite key:
`doc_id` and a hash of the text. Rows with a null id, or an id shared with a different text, therefore still get
their own decision, while rows with the same id and text get the same one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quiremill.session import freeing_shuffles, materialize

DOC_KEY = ["doc_id", "text_hash"]

BROADCAST_BYTES = 32 * 1024 * 1024
_VALUE_BYTES = 32


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def materialize_shared(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize `df` to shared storage so it survives executor loss, and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label, *partition_by)


def can_broadcast(df: DataFrame) -> bool:
    """Estimate whether a materialized DataFrame of numbers, short strings and arrays is small enough to broadcast."""
    array_sizes = [
        F.size(field.name)
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    (n_values,) = df.agg(F.sum(sum(array_sizes, F.lit(len(df.columns))))).first()
    return (n_values or 0) * _VALUE_BYTES <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. Otherwise return it unchanged, so a join shuffles both sides."""
    return F.broadcast(df) if can_broadcast(df) else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_decisions(docs: DataFrame, decisions: DataFrame) -> tuple[DataFrame, str]:
    """Left join materialized `decisions` to `docs` as a struct column, and return the result and that column's name.

    `decisions` must have the `DOC_KEY` columns and at most one row per key. Unmatched documents get a null struct.
    """
    return _join_by_key(docs, broadcast_if_small(decisions), "left")


def join_large_decisions(
    docs: DataFrame, decisions: DataFrame
) -> tuple[DataFrame, str]:
    """Inner-join variant of `join_decisions`, for decisions that scale with text size and so are never broadcast.

    If the decision keys are small enough to broadcast, unmatched documents are filtered out before the shuffle.
    """
    keys = decisions.select(DOC_KEY)
    if can_broadcast(keys):
        docs, _ = _join_by_key(docs, F.broadcast(keys), "left_semi")
    return _join_by_key(docs, decisions.hint("merge"), "inner")


def _join_by_key(
    docs: DataFrame, decisions: DataFrame, how: str
) -> tuple[DataFrame, str]:
    decision_col = unique_column_name(docs, "decision")
    decision = F.col(decision_col)
    join_condition = F.col("doc_id").eqNullSafe(decision["doc_id"]) & (
        F.xxhash64("text") == decision["text_hash"]
    )
    return (
        docs.join(
            decisions.select(F.struct("*").alias(decision_col)), join_condition, how
        ),
        decision_col,
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    docs = docs.withColumn("text", text)
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
