"""Summarize failures by cause and estimate the probability that a retry succeeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiremill.operators.joins import lookup_join
from quiremill.operators.ordered import (
    last_before,
    next_value,
    with_window_measures,
    time_slices,
)
from quiremill.operators.state import EVENT_ORDER, OUTCOME_KINDS, truncate_error

# Smoothing pseudo-count: at this many failures, a group's rate has the same weight as its parent group's rate.
_PRIOR_WEIGHT = 10
_FEATURES = ["cause", "previous_outcome"]


def extract_cause(error: Column | str) -> Column:
    """Return the error's first line, truncated as in the state table, with quoted text and numbers masked."""
    first_line = F.substring_index(truncate_error(error), "\n", 1)
    return F.regexp_replace(
        F.regexp_replace(first_line, "(?s)'.*'", "'?'"), "[0-9]+", "#"
    ).alias("cause")


def distinct_failures(events: DataFrame, description: Column | str) -> DataFrame:
    return (
        events.filter(F.col("kind") == "fail")
        .select("event_id", "s3_key", "event_time", description)
        .distinct()
    )


def count_failures(failures: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's failure and document counts, first and last seen times, and `share` of all failures."""
    group_stats = failures.groupBy(*group_cols).agg(
        F.count("*").alias("failures"),
        F.count_distinct("s3_key").alias("documents"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return group_stats.withColumn(
        "share", F.col("failures") / failures.select(F.count("*")).scalar()
    )


def labelled_failures(events: DataFrame) -> DataFrame:
    """Return each failure with its point-in-time features (`cause`, `previous_outcome`) and label.

    `label` is whether the document's next outcome, at `labelled_at`, was a success, or null if there is none.
    """
    outcomes = events.filter(F.col("kind").isin(*OUTCOME_KINDS))
    outcomes = outcomes.select(
        "event_id", "s3_key", "event_time", "kind", extract_cause("error")
    ).distinct()
    measures = {
        "previous": last_before(F.col("kind")),
        "next": next_value(F.struct("kind", "event_time")),
    }
    return (
        with_window_measures(
            outcomes,
            ["s3_key"],
            EVENT_ORDER,
            time_slices(events, EVENT_ORDER),
            **measures,
        )
        .filter(F.col("kind") == "fail")
        .select(
            "event_id",
            "s3_key",
            "event_time",
            "cause",
            F.coalesce("previous", F.lit("none")).alias("previous_outcome"),
            (F.col("next.kind") == "done").alias("label"),
            F.col("next.event_time").alias("labelled_at"),
        )
    )


def train_retry_model(examples: DataFrame) -> DataFrame:
    """Roll up retry and recovery counts: overall, by cause, and by cause and previous outcome (null means any)."""
    return examples.rollup(*_FEATURES).agg(
        F.count("*").alias("retried"), F.count_if("label").alias("recovered")
    )


def score_failures(failures: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `probability` that a retry succeeds.

    Each recovery rate is shrunk towards that of its parent rollup level, so a rare or unseen cause gets roughly
    the overall rate, and an empty model predicts 0.5.
    """
    counts = F.struct("recovered", "retried")
    depth = sum(F.col(name).isNotNull().cast("int") for name in _FEATURES)
    scored = failures.withColumn(
        "counts_0", model.filter(depth == 0).select(counts).scalar()
    )
    for level in range(1, len(_FEATURES) + 1):
        join_keys = _FEATURES[:level]
        scored = lookup_join(
            scored,
            model.filter(depth == level).select(
                *join_keys, counts.alias(f"counts_{level}")
            ),
            join_keys,
        )

    probability = F.lit(0.5)
    for level in range(len(_FEATURES) + 1):
        level_counts = F.col(f"counts_{level}")
        recovered = F.coalesce(level_counts["recovered"], F.lit(0))
        retried = F.coalesce(level_counts["retried"], F.lit(0))
        probability = (recovered + _PRIOR_WEIGHT * probability) / (
            retried + _PRIOR_WEIGHT
        )
    return scored.select(*failures.columns, probability.alias("probability"))
