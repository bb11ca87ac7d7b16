"""Skew-tolerant joins and size-checked broadcasts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Higher than Spark's auto-broadcast threshold, because the alternative is to shuffle documents or pages.
BROADCAST_BYTES = 256 * 1024 * 1024
_ROW_BYTES = 100


class SizeEstimate(NamedTuple):
    rows: int
    can_broadcast: bool


def estimate_size(df: DataFrame) -> SizeEstimate:
    """Count rows and estimate whether they can be broadcast. Assumes string columns plus a few numeric ones."""
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_count, total_bytes = df.agg(
        F.count("*"), F.sum(sum(string_sizes, F.lit(_ROW_BYTES)))
    ).first()
    return SizeEstimate(row_count, (total_bytes or 0) <= BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit; otherwise leave `df` to a shuffle join."""
    return F.broadcast(df) if estimate_size(df).can_broadcast else df


def filter_by_keys(
    df: DataFrame, keys: DataFrame, size: SizeEstimate | None = None
) -> DataFrame:
    """Semi-join `df` to the distinct `keys`, shuffling only if the keys are too large to broadcast."""
    if (size or estimate_size(keys)).can_broadcast:
        return df.join(F.broadcast(keys), keys.columns, "left_semi").select(*df.columns)
    return lookup_join(df, keys, keys.columns, "left_semi").select(*df.columns)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Perform a skew-tolerant many-to-one join. `lookup` must have at most one row per join key.

    Spark broadcasts `lookup` if it is under the session's threshold. Otherwise, adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An aggregation on the same key before or after the join prevents
    this. Adding the key's hash as a join key forces dedicated shuffles, so AQE can always split them.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_hash = F.xxhash64(*join_keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), [*join_keys, "_route"], how
    )
    return joined.drop("_route")
