"""Cluster similar error messages into families using only their text.

Most errors of one type are identical once numbers, paths and other non-word tokens are masked. The rest contain
extra words, such as a file name with spaces or a stack trace. Each distinct pattern (normalized message) is
therefore linked to a more frequent pattern whose word bigrams it mostly contains. Only the most frequent pattern
for each of its bigrams is a candidate, which keeps the number of comparisons linear. A pattern with no more
frequent match starts a new family, however rare it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiremill.operators.components import connected_components
from quiremill.operators.joins import lookup_join
from quiremill.session import materialize

MIN_CONTAINMENT = 0.75

# A word, or an identifier such as ssl.SSLError, load_page or S3Error.
_NAME = r"[\p{L}\p{M}_]++(?:[0-9]{1,2}\p{Lu}\p{Ll}[\p{L}\p{M}_]*+)?"
_WORD = rf"{_NAME}(?:\.{_NAME})*+[:,.;!?]?(?!\S)"


def normalize_error(error: Column) -> Column:
    """Replace each run of non-word tokens with *. Tokens are delimited by whitespace, brackets and =."""
    tokens = F.regexp_replace(F.coalesce(error, F.lit("")), r"[()\[\]{}<>=]", " ")
    masked = F.regexp_replace(tokens, rf"(?:(?<!\S)(?!{_WORD})\S++\s*+)++", "* ")
    return F.trim(F.regexp_replace(masked, r"\s+", " "))


def _bigrams(pattern: Column) -> Column:
    """Return the distinct word bigrams, padding the first word. A padded * is uninformative and is dropped."""
    words = F.split(pattern, " ")
    previous_words = F.slice(F.array_prepend(words, ""), 1, F.size(words))
    bigrams = F.zip_with(
        previous_words, words, lambda left, right: F.concat_ws(" ", left, right)
    )
    return F.array_except(bigrams, F.array(F.lit(" *")))


def _containment_edges(patterns: DataFrame, min_containment: float) -> DataFrame:
    """Link each pattern to the more frequent candidate with the highest containment, if it meets the threshold."""
    postings = patterns.select("id", "rank", F.explode("phrases").alias("phrase"))
    top_patterns = postings.groupBy("phrase").agg(
        F.max_by("id", "rank").alias("leader")
    )
    candidates = (
        lookup_join(postings, top_patterns, "phrase")
        .filter(F.col("id") != F.col("leader"))
        .select("id", "leader")
        .distinct()
    )
    candidate_bigrams = patterns.select(
        F.col("id").alias("leader"), F.col("phrases").alias("their_phrases"), "rank"
    )
    pairs = lookup_join(
        candidates.join(patterns.select("id", "phrases"), "id"),
        candidate_bigrams,
        "leader",
    )
    containment = F.try_divide(
        F.size(F.array_intersect("phrases", "their_phrases")), F.size("their_phrases")
    )
    return (
        pairs.filter(containment >= min_containment)
        .groupBy(F.col("id").alias("a"))
        .agg(F.max_by("leader", F.struct(containment, "rank")).alias("b"))
    )


def assign_families(
    failures: DataFrame, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Replace the `error` column with `family_id` and `template`, the family's most frequent pattern."""
    normalized = failures.withColumn(
        "wording", normalize_error(F.col("error"))
    ).withColumn("id", F.md5("wording"))
    pattern_counts = (
        normalized.groupBy("id", "wording")
        .count()
        .withColumn("rank", F.struct("count", "id"))
    )
    patterns = materialize(
        pattern_counts.withColumn("phrases", _bigrams(F.col("wording"))), "wordings"
    )

    components = connected_components(
        _containment_edges(patterns, min_containment)
    ).withColumnRenamed("node", "id")
    members = patterns.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    representatives = members.groupBy("component").agg(
        F.max_by("id", "rank").alias("family_id"),
        F.max_by("wording", "rank").alias("template"),
    )
    families = lookup_join(
        members.select("id", "component"), representatives, "component"
    )
    return lookup_join(normalized, families, "id").select(
        *failures.drop("error").columns, "family_id", "template"
    )
