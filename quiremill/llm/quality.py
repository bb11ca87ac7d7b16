"""Document quality rules recorded as a failure bitmask, using only SQL functions.

Scanning the text is the expensive step, so it happens once: `build_quality_table` computes each document's metrics,
evaluates every rule and stores one bit per rule alongside them. A *policy* is just a bitmask of enabled rules. Applying
another policy or measuring each rule's impact is bitwise arithmetic on the quality table and never rescans the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiremill.llm.documents import (
    DOC_KEY,
    join_decisions,
    materialize_shared,
    text_hash,
)
from quiremill.llm.expressions import has_word, let, text_or_empty, split_words

WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    name: str
    bit: int
    """Position in `failure_bits`. Stored quality tables depend on it, so a changed rule must use a new bit."""
    fails: Callable[[Column], Column]
    """Predicate on a document's metrics struct that is true if the document violates the rule."""


RULES = (
    Rule("too_short", 0, lambda m: m.n_words < 50),
    Rule("repeated_windows", 1, lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("many_symbols", 2, lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule("repeated_lines", 3, lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule(
        "odd_word_length",
        4,
        lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    ),
    Rule("shouting", 5, lambda m: 100 * m.n_capitals > 50 * m.word_chars),
    Rule("bullet_list", 6, lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines),
    Rule("trailing_off", 7, lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines),
    Rule("too_long", 8, lambda m: m.n_words > 100_000),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of enabled rules. A document is rejected if it fails any of them."""

    version: str
    mask: int

    @classmethod
    def of(cls, version: str, *names: str, rules: Sequence[Rule] = RULES) -> Policy:
        bits = {rule.name: rule.bit for rule in rules}
        return cls(version, sum({1 << bits[name] for name in names}))

    def plus(self, version: str, *names: str, rules: Sequence[Rule] = RULES) -> Policy:
        return Policy(version, self.mask | Policy.of(version, *names, rules=rules).mask)

    def rejects(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask) != 0


BASE = Policy.of("v1-base", "too_short", "repeated_windows")
STANDARD = BASE.plus(
    "v2-standard", "many_symbols", "repeated_lines", "odd_word_length", "shouting"
)
STRICT = STANDARD.plus("v3-strict", "bullet_list", "trailing_off", "too_long")
POLICIES = (BASE, STANDARD, STRICT)


def _window_at(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(WINDOW_WORDS)]


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share their key with an adjacent element."""

    def is_duplicate(element: Column, i: Column) -> Column:
        return key(element).isin(
            key(F.get(sorted_array, i - 1)), key(F.get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _repeated_starts(words: Column) -> Column:
    """Return the sorted start positions of the word windows (n-grams) that occur more than once.

    Each window is packed into one integer for fast sorting, with a hash in the upper 32 bits and the start position
    in the lower 32. Only windows with matching hashes are then compared by their words.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    packed_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*_window_at(words, start)), 32) + start,
    )
    candidates = let(
        F.sort_array(packed_keys),
        lambda keys: _filter_duplicate_keys(keys, lambda key: F.shiftright(key, 32)),
    )

    def to_window_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_window_at(words, start)).alias("window"),
            start.alias("start"),
        )

    windows = F.transform(
        F.transform(candidates, lambda key: key.bitwiseAND(2**32 - 1).cast("int")),
        to_window_struct,
    )
    return F.sort_array(
        let(
            F.sort_array(windows),
            lambda rows: _filter_duplicate_keys(rows, lambda row: row["window"]),
        )["start"]
    )


def _count_repeated_words(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        F.size(words) > WINDOW_WORDS, let(_repeated_starts(words), count_covered_words)
    ).otherwise(0)


def compute_metrics(text: Column) -> Column:
    """Return the struct of counts used by the rules. Lines are split on LF, and lines without a word are ignored."""

    def build_metrics(words: Column, lines: Column) -> Column:
        def count_lines(predicate: Callable[[Column], Column]) -> Column:
            return F.size(
                F.filter(lines, lambda line: predicate(F.btrim(line, F.lit(" \t\r"))))
            )

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_bullet_lines": count_lines(
                lambda line: F.left(line, F.lit(2)).isin("- ", "* ", "• ")
            ),
            "n_ellipsis_lines": count_lines(
                lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines = F.filter(F.split(text, "\n"), has_word)
    return let(
        split_words(text),
        lambda words: let(
            lines, lambda content_lines: build_metrics(words, content_lines)
        ),
    )


def build_quality_table(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Materialize `doc_id`, `text_hash`, the metrics and `failure_bits` for each row of `docs`, without a shuffle.

    Null text is treated as empty and so fails `too_short`. Text is never truncated. Null and duplicate ids are
    preserved, other columns are ignored, and empty input produces an empty table.
    """
    if len({rule.bit for rule in rules}) < len(rules) or not all(
        0 <= rule.bit < 63 for rule in rules
    ):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    # The explode generator stops the optimizer from inlining the metrics expression into every rule.
    metrics = docs.select(
        "doc_id",
        text_hash(),
        F.explode(F.array(compute_metrics(text_or_empty()))).alias("measured"),
    )
    bits = [
        F.when(rule.fails(F.col("measured")), 1 << rule.bit).otherwise(0)
        for rule in rules
    ]
    failure_bits = sum(bits, F.lit(0).cast("long")).alias("failure_bits")
    return materialize_shared(
        metrics.select(*DOC_KEY, "measured.*", failure_bits), "quality-ledger"
    )


def apply_policy(quality_table: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the `kept` flag and the `policy` version to the quality table."""
    return quality_table.withColumns(
        {"kept": ~policy.rejects(), "policy": F.lit(policy.version)}
    )


def compute_ablations(
    quality_table: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """For each policy and rule, compute the effect of toggling the rule: off if it is `enabled`, otherwise on.

    `flipped_docs` and `flipped_words` count what would be restored or dropped. Empty input produces empty output.
    """
    failure_counts = quality_table.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(rule.name).alias("rule"),
            F.lit(1 << rule.bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in rules
    ]
    bits = F.col("failure_bits")
    mask = F.col("mask")
    bit = F.col("bit")
    passes_policy = bits.bitwiseAND(mask) == 0
    is_flipped = passes_policy != (bits.bitwiseAND(mask.bitwiseXOR(bit)) == 0)

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        failure_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule", (mask.bitwiseAND(bit) != 0).alias("enabled"))
        .agg(
            sum_if(passes_policy, "docs").alias("kept_docs"),
            sum_if(bits.bitwiseAND(bit) != 0, "docs").alias("failing_docs"),
            sum_if(is_flipped, "docs").alias("flipped_docs"),
            sum_if(is_flipped, "words").alias("flipped_words"),
        )
    )


def filter_by_quality(
    docs: DataFrame, policy: Policy = STANDARD, quality_table: DataFrame | None = None
) -> DataFrame:
    """Return the rows of `docs` that pass the policy, with all columns. Pass `quality_table` to avoid rebuilding it.

    Each row is evaluated on its own text, regardless of its id. Duplicate rows are all kept or all dropped.
    """
    quality_table = (
        build_quality_table(docs) if quality_table is None else quality_table
    )
    joined, rejection_col = join_decisions(
        docs,
        materialize_shared(
            quality_table.filter(policy.rejects()).select(DOC_KEY).distinct(),
            "rejected",
        ),
    )
    return joined.filter(F.col(rejection_col).isNull()).drop(rejection_col)
