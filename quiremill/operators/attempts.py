"""Sessionize the event log into processing attempts and measure their overlap and concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.functions.times import MICROS_PER_SECOND, micros_between, seconds_between
from quiremill.operators.ordered import (
    unbounded_frame,
    preceding_frame,
    next_value,
    cumulative_frame,
    with_window_measures,
    slice_and_deduplicate,
    sum_before,
    time_slices,
)
from quiremill.operators.state import EVENT_ORDER, EVENT_KINDS, OUTCOME_KINDS
from quiremill.session import materialize

_DOC_WORKER_KEY = ("s3_key", "worker_id")


def _assign_run_ids(
    df: DataFrame, partition_col: str, order_by: list[str]
) -> DataFrame:
    """Add `run` and `last_run` ids. A new run starts at a row with `opens` set or after a row with an outcome."""
    window = Window.partitionBy(partition_col, *_DOC_WORKER_KEY).orderBy(*order_by)
    run_id = F.count_if("opens").over(cumulative_frame(window)) + F.count(
        "outcome"
    ).over(preceding_frame(window))
    return df.withColumn("run", run_id).withColumn(
        "last_run", F.max("run").over(unbounded_frame(window))
    )


def _merge_aggregates() -> list[Column]:
    max_aggs = [
        F.max(name).alias(name)
        for name in ("start_event_id", "started_at", "ended_at", "outcome")
    ]
    return [*max_aggs, F.sum("pages").alias("pages")]


def sessionize_attempts(events: DataFrame) -> DataFrame:
    """Return one row per attempt, from a worker's start event on a document to its first done or fail event.

    The outcome is 'open' if another start or the end of the log comes first. To limit skew, events are first
    aggregated into runs within each time slice. Only the first and last run of a slice can cross its boundaries,
    so only those are merged across slices; interior runs stay partitioned by slice.
    """
    is_start = F.col("kind") == "start"
    updates = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        *_DOC_WORKER_KEY, *EVENT_ORDER, "kind", "n"
    )
    sliced_events = slice_and_deduplicate(updates, _DOC_WORKER_KEY, EVENT_ORDER).select(
        *_DOC_WORKER_KEY,
        "slice",
        "event_id",
        is_start.alias("opens"),
        F.when(is_start, F.col("event_id")).alias("start_event_id"),
        F.when(is_start, F.col("event_time")).alias("started_at"),
        F.col("event_time").alias("ended_at"),
        F.when(F.col("kind").isin(*OUTCOME_KINDS), F.col("kind") == "done").alias(
            "outcome"
        ),
        F.when(F.col("kind") == "page", F.coalesce("n", F.lit(1)))
        .otherwise(0)
        .alias("pages"),
    )
    is_interior = (F.col("run") > 0) & (F.col("run") < F.col("last_run"))
    slice_runs = (
        _assign_run_ids(sliced_events, "slice", ["ended_at", "event_id"])
        .groupBy(*_DOC_WORKER_KEY, "slice", "run", "last_run")
        .agg(*_merge_aggregates())
        .withColumns(
            {
                "inner_slice": F.when(is_interior, F.col("slice")),
                "opens": F.col("run") > 0,
            }
        )
        .withColumnRenamed("run", "slice_run")
    )
    return (
        _assign_run_ids(slice_runs, "inner_slice", ["slice", "slice_run"])
        .groupBy(*_DOC_WORKER_KEY, "inner_slice", "run")
        .agg(*_merge_aggregates())
        .filter(F.col("start_event_id").isNotNull())
        .select(
            "start_event_id",
            *_DOC_WORKER_KEY,
            "started_at",
            "ended_at",
            F.when(F.col("outcome"), "done")
            .when(~F.col("outcome"), "fail")
            .otherwise("open")
            .alias("outcome"),
            "pages",
            seconds_between("started_at", "ended_at").alias("seconds"),
        )
    )


def duration_micros() -> Column:
    """Return an attempt's duration in integer microseconds, so sums are exact regardless of order."""
    return micros_between("started_at", "ended_at")


def _interval_endpoint(time_col: str, start_count: int, end_count: int) -> Column:
    return F.struct(
        F.col(time_col).alias("time"),
        F.lit(start_count).alias("begins"),
        F.lit(end_count).alias("ends"),
    )


def count_overlapping_attempts(attempts: DataFrame) -> DataFrame:
    """For each attempt, count the overlapping attempts by other workers on the same document as `rivals`.

    Two running counts avoid a self-join: the overlap count is the number of attempts started before this one
    ends, minus the number finished by the time it starts. A worker's attempts on a document are sequential, so
    every overlap is with another worker.
    """
    has_duration = F.col("started_at") < F.col("ended_at")
    endpoints = F.when(
        has_duration,
        F.array(
            _interval_endpoint("started_at", 1, 0), _interval_endpoint("ended_at", 0, 1)
        ),
    ).otherwise(F.array(_interval_endpoint("started_at", 1, 1)))
    # Adjacent intervals don't overlap, so break timestamp ties as: ends, zero-length attempts, then starts.
    points = attempts.select("start_event_id", *_DOC_WORKER_KEY, F.inline(endpoints))
    points = materialize(
        points.withColumn("rank", F.col("begins") - F.col("ends")), "attempt-ends"
    )
    order_by = ["time", "rank", "start_event_id"]
    measures = {"begun": sum_before(F.col("begins")), "over": sum_before(F.col("ends"))}
    running_counts = with_window_measures(
        points, ["s3_key"], order_by, time_slices(points, order_by), **measures
    )
    other_starts = F.col("begun") - (1 - F.col("begins"))
    overlap_count = F.sum(
        F.col("ends") * other_starts - F.col("begins") * F.col("over")
    )
    return running_counts.groupBy("start_event_id", *_DOC_WORKER_KEY).agg(
        overlap_count.alias("rivals")
    )


def worker_load(attempts: DataFrame, slots: int) -> DataFrame:
    """Return each worker's attempt count, peak concurrency, busy time and time with concurrency above `slots`."""
    deltas = (
        attempts.select(
            "worker_id",
            F.inline(
                F.array(
                    _interval_endpoint("started_at", 1, 0),
                    _interval_endpoint("ended_at", 0, 1),
                )
            ),
        )
        .groupBy("worker_id", "time")
        .agg(
            F.sum("begins").alias("begins"),
            F.sum(F.col("begins") - F.col("ends")).alias("step"),
        )
    )
    deltas = materialize(deltas, "load-steps")
    measures = {"before": sum_before(F.col("step")), "until": next_value(F.col("time"))}
    intervals = with_window_measures(
        deltas, ["worker_id"], ["time"], time_slices(deltas, ["time"]), **measures
    )
    concurrency = F.col("before") + F.col("step")

    def sum_seconds_above(threshold: int) -> Column:
        return (
            F.sum(
                F.when(
                    concurrency > threshold, micros_between("time", "until")
                ).otherwise(0)
            )
            / MICROS_PER_SECOND
        )

    return intervals.groupBy("worker_id").agg(
        F.sum("begins").alias("attempts"),
        F.max(concurrency).alias("peak"),
        sum_seconds_above(0).alias("busy_seconds"),
        sum_seconds_above(slots).alias("overloaded_seconds"),
    )
