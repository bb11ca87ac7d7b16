"""URL blocklist and allowlist filtering using only SQL functions, without a join.

A rule is a host and a path, concatenated into one key such as `example.net/en/`. It matches that host and all its
subdomains, for paths that start with the rule's path. A URL can therefore only match a key made of one of its host
suffixes and one of its path prefixes. These candidate keys, across all pages, form the universe of a Bloom filter
cascade that tests exactly which of them are rules. A second cascade, over the rules, identifies the block rules.

Cascades are shipped with the tasks, so their size is bounded. Lists of more than about eight million rules are
hash-partitioned and applied one partition at a time, materializing the pages and their best match between passes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.llm.bloom_cascade import BloomCascade, build_cascade, parts_needed
from quiremill.llm.documents import materialize_shared, unique_column_name
from quiremill.llm.expressions import let, text_or_empty

VERDICTS = ("allow", "block")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> Column:
    """Parse a URL into a struct of `host` and `path`, both empty without `://`. Only A-Z in the host is lowercased."""
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path) tuples. Read long lists from files instead."""
    rows = F.array(*[F.struct(*[F.lit(field) for field in rule]) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.regexp_replace(text_or_empty("path"), r"\A(?=[^/])", "/")
    verdict_error = F.raise_error(
        F.format_string(
            "the rule for %s must allow or block, not %s", "host", "verdict"
        )
    )
    normalized = rules.filter(F.col("host") != "").select(
        F.concat(host, path).alias("key"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict") == "block")
        .otherwise(verdict_error)
        .alias("blocks"),
    )
    return materialize_shared(
        normalized.groupBy("key", "labels", "path_length").agg(
            F.max("blocks").alias("blocks")
        ),
        "url-rules",
    )


def _candidate_keys(
    url: Column, label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Return the candidate keys of a parsed URL, limited to the host label counts and path lengths used by rules."""
    hosts = F.array_distinct(
        F.array(
            *[
                F.substring_index(url["host"], ".", -count)
                for count in label_counts or [1]
            ]
        )
    )
    paths = F.array_distinct(
        F.array(
            *[F.substring(url["path"], 1, length) for length in path_lengths or [0]]
        )
    )

    def build_keys(prefixes: Column) -> Column:
        return F.flatten(
            F.transform(
                hosts,
                lambda host: F.transform(prefixes, lambda path: F.concat(host, path)),
            )
        )

    return let(paths, build_keys)


def _longest_match(
    keys: Column, rule_cascade: BloomCascade, block_cascade: BloomCascade
) -> Column:
    """Return a struct with the longest matching `key` and its `blocks` flag, or null if no rule matches.

    When two of these structs are compared, the greater one takes precedence.
    """

    def build_match(key: Column) -> Column:
        lengths = F.length(key).alias("length"), F.length(
            F.substring_index(key, "/", 1)
        ).alias("host_length")
        return F.struct(
            *lengths, key.alias("key"), block_cascade.contains(key).alias("blocks")
        )

    return F.array_max(
        F.transform(F.filter(keys, lambda key: rule_cascade.contains(key)), build_match)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the longest matching `rule` and a `verdict` to each page.

    `rules` has the columns `verdict`, `host` and `path`. If no rule matches, `rule` is null and the verdict is
    `default`. Ties on length go to the rule with the longer host, and block takes precedence if a rule is listed with
    both verdicts. A null rule path matches every path, a missing leading slash is added, and rules without a host
    are ignored.

    A null URL, or one without `://`, has an empty host and path. Rows are classified independently, so duplicate rows
    get identical results. Existing columns with the four output names are overwritten, and all others pass through.
    Empty input gives an empty result.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    rules = _deduplicate_rules(rules)
    rule_stats = rules.agg(
        F.collect_set("labels"), F.collect_set("path_length"), F.count("*")
    )
    label_counts, path_lengths, n_rules = rule_stats.first()
    url = split_url(text_or_empty("url"))
    keys = let(
        url, lambda parsed_url: _candidate_keys(parsed_url, label_counts, path_lengths)
    )
    universe = pages.select(F.explode(keys).alias("key"))
    universe_size = pages.count() * len(label_counts) * len(path_lengths)
    n_partitions = parts_needed(n_rules, universe_size)

    def match_partition(partition: int) -> Column:
        partition_rules = rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(n_partitions)) == partition
        )
        block_cascade = build_cascade(
            partition_rules.filter("blocks"), partition_rules, n_rules // n_partitions
        )
        return _longest_match(
            keys, build_cascade(partition_rules, universe, universe_size), block_cascade
        )

    match_col = unique_column_name(pages, "fit")
    matched = pages.withColumn(match_col, match_partition(0))
    best_match = F.col(match_col)
    for partition in range(1, n_partitions):
        matched = materialize_shared(matched, "fitted-pages").withColumn(
            match_col, F.greatest(best_match, match_partition(partition))
        )

    verdict = (
        F.when(best_match.isNull(), default)
        .when(best_match["blocks"], "block")
        .otherwise("allow")
    )
    classified = matched.withColumns(
        {
            "host": url["host"],
            "path": url["path"],
            "rule": best_match["key"],
            "verdict": verdict,
        }
    )
    return classified.drop(match_col)
