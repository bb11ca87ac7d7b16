"""Bloom filter cascade for exact set membership as a single column expression (Larisch et al., IEEE S&P 2017).

The first level stores the member keys. The second stores the false positives of the first, the third stores the
members that pass the second, and so on until a level has no false positives. A key is a member if it passes
an odd number of levels. The result is exact for the *universe* of keys that the cascade was built over.

The first level is sized to yield about as many false positives as members, and later levels shrink geometrically.
A cascade therefore uses about 1.44 log2(universe / members) + 6 bits per member, however large the corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiremill.llm.documents import materialize_shared

# Each level is serialized with every task's plan. This limit fits ten million keys in a universe of a hundred billion.
MAX_LEVEL_BYTES = 32 * 1024 * 1024
_LATER_LEVEL_ERROR_RATE = 0.25
# Allow for slight skew from hash partitioning.
_PART_HEADROOM = 1.25


def _bit_position(key: Column, depth: int, probe: int, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(depth), F.lit(probe), key), F.lit(64 * n_words))


@dataclass(frozen=True)
class BloomLevel:
    depth: int
    probes: int
    words: tuple[int, ...]

    def might_contain(self, key: Column) -> Column:
        # Spark constant-folds this into one array literal, which is far cheaper than one literal per element.
        bitset = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")
        positions = [
            _bit_position(key, self.depth, probe, len(self.words))
            for probe in range(self.probes)
        ]
        return F.forall(
            F.array(*positions),
            lambda pos: F.bit_get(bitset[F.shiftright(pos, 6)], pos % 64) == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        is_member = F.when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.might_contain(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _level_dimensions(n_keys: float, error_rate: float) -> tuple[int, int]:
    """Return the number of hash probes per key and the number of 64-bit words for a level."""
    probes = max(1, round(-math.log2(error_rate)))
    return probes, math.ceil(n_keys * probes / math.log(2) / 64)


def _first_error_rate(n_keys: float, universe_size: int) -> float:
    return min(_LATER_LEVEL_ERROR_RATE, max(n_keys, 1) / max(universe_size, 1))


def parts_needed(n_keys: int, universe_size: int) -> int:
    """Return the number of hash partitions needed for `n_keys` keys so that every level fits in `MAX_LEVEL_BYTES`."""

    def fits_size_limit(keys: float) -> bool:
        _, n_words = _level_dimensions(keys, _first_error_rate(keys, universe_size))
        return 8 * n_words <= MAX_LEVEL_BYTES

    n_partitions = 1
    while not fits_size_limit(_PART_HEADROOM * n_keys / n_partitions):
        n_partitions += 1
    return n_partitions


def _build_level(
    keys: DataFrame, n_keys: int, depth: int, error_rate: float
) -> BloomLevel:
    probes, n_words = _level_dimensions(n_keys, error_rate)
    if 8 * n_words > MAX_LEVEL_BYTES:
        raise ValueError(
            f"{n_keys} keys need a filter of {8 * n_words} bytes; deal them into `parts_needed` lists"
        )
    pos = F.explode(
        F.array(
            *[
                _bit_position(F.col("key"), depth, probe, n_words)
                for probe in range(probes)
            ]
        )
    ).alias("at")
    words_df = (
        keys.select(pos)
        .groupBy(F.shiftright("at", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(at % 64))")))
    )
    words_by_index = dict(words_df.collect())
    return BloomLevel(
        depth, probes, tuple(words_by_index.get(i, 0) for i in range(n_words))
    )


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> BloomCascade:
    """Build a cascade from the distinct `key` values in `members`, exact for those and for all keys in `universe`.

    The universe may contain duplicates and member keys. It is scanned once, and only the keys that pass the first
    level are shuffled. `universe_size` is an estimate that only affects the cascade's size.
    """
    n_keys = members.count()
    if n_keys == 0:
        return BloomCascade(())
    levels = [
        _build_level(members, n_keys, 0, _first_error_rate(n_keys, universe_size))
    ]

    positives = universe.filter(levels[0].might_contain(F.col("key"))).select(
        "key", F.lit(False).alias("listed")
    )
    candidates = (
        positives.union(members.select("key", F.lit(True)))
        .groupBy("key")
        .agg(F.max("listed").alias("listed"))
    )
    while True:
        candidates = materialize_shared(candidates, "contested-keys")
        false_positives = candidates.filter(F.col("listed") == (len(levels) % 2 == 0))
        if (n_keys := false_positives.count()) == 0:
            return BloomCascade(tuple(levels))
        levels.append(
            _build_level(false_positives, n_keys, len(levels), _LATER_LEVEL_ERROR_RATE)
        )
        candidates = candidates.filter(levels[-1].might_contain(F.col("key")))
