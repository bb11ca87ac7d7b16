"""Document status history: validity periods, point-in-time lookups and daily counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.functions.times import utc_day
from quiremill.operators.joins import lookup_join
from quiremill.operators.ordered import (
    last_before,
    next_value,
    cumulative_frame,
    with_window_measures,
    sum_before,
    time_slices,
)
from quiremill.operators.state import EVENT_ORDER, OUTCOME_KINDS, STATUSES, next_status
from quiremill.session import materialize


def _status_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("kind").isin("start", *OUTCOME_KINDS)).select(
        "s3_key", *EVENT_ORDER, "kind"
    )


def _outcome() -> Column:
    return F.when(F.col("kind").isin(*OUTCOME_KINDS), F.col("kind"))


def _with_previous_state(
    df: DataFrame, order_by: Sequence[str], slices: Column
) -> DataFrame:
    """Add the document's `last_outcome` and `last_kind` before each row."""
    measures = {
        "last_outcome": last_before(_outcome()),
        "last_kind": last_before(F.col("kind")),
    }
    return with_window_measures(df, ["s3_key"], order_by, slices, **measures)


def status_periods(events: DataFrame) -> DataFrame:
    """Build each document's SCD Type 2 status history with `version`, `status`, `valid_from` and `valid_to`."""
    old_status = next_status(
        F.lit(None), F.col("last_outcome"), F.col("last_kind") == "start"
    )
    new_status = next_status(old_status, _outcome(), F.col("kind") == "start")
    slices = time_slices(events, EVENT_ORDER)
    changes = (
        _with_previous_state(_status_events(events).distinct(), EVENT_ORDER, slices)
        .filter(~old_status.eqNullSafe(new_status))
        .select("s3_key", *EVENT_ORDER, new_status.alias("status"))
    )
    changes = materialize(changes, "status-changes")
    measures = {
        "earlier": sum_before(F.lit(1)),
        "valid_to": next_value(F.col("event_time")),
    }
    return with_window_measures(
        changes, ["s3_key"], EVENT_ORDER, slices, **measures
    ).select(
        "s3_key",
        (F.col("earlier") + 1).alias("version"),
        "status",
        F.col("event_time").alias("valid_from"),
        "valid_to",
    )


def status_as_of(
    queries: DataFrame, time_col: str, state: DataFrame, events: DataFrame
) -> DataFrame:
    """Add `status_then`: the stored status of each row's `s3_key` after applying events strictly before `time_col`.

    This as-of join is implemented as a union and a window, so a query row never matches more than one event.
    Query rows have a null `event_id`, which sorts them before events with the same timestamp.
    """
    query_events = queries.withColumns(
        {"event_time": F.col(time_col), "turn": F.xxhash64(*queries.columns)}
    )
    timeline = materialize(
        query_events.unionByName(
            _status_events(events).distinct(), allowMissingColumns=True
        ),
        "timeline",
    )
    order_by = [*EVENT_ORDER, "turn"]
    enriched = _with_previous_state(
        timeline, order_by, time_slices(timeline, order_by)
    ).filter(F.col("kind").isNull())
    enriched = lookup_join(enriched, state.select("s3_key", "status"), "s3_key")
    status = next_status(
        F.col("status"), F.col("last_outcome"), F.col("last_kind") == "start"
    )
    return enriched.select(*queries.columns, status.alias("status_then"))


def daily_status_counts(state: DataFrame, events: DataFrame) -> DataFrame:
    """Count documents by end-of-day status for every day in the event log's date range.

    A document contributes a status transition only on days when it has events. The windows run over daily
    aggregates, so each partition has at most one row per day.
    """
    sort_key = F.struct(*EVENT_ORDER)
    document_window = Window.partitionBy("s3_key").orderBy("day")
    last_outcome = F.last("outcome", ignorenulls=True).over(
        cumulative_frame(document_window)
    )
    transitions = (
        _status_events(events)
        .groupBy("s3_key", utc_day("event_time").alias("day"))
        .agg(
            F.max_by("kind", F.when(_outcome().isNotNull(), sort_key)).alias("outcome"),
            F.max_by("kind", sort_key).alias("last_kind"),
        )
        .join(state.select("s3_key", "status"), "s3_key", "left")
        .withColumn(
            "after",
            next_status(F.col("status"), last_outcome, F.col("last_kind") == "start"),
        )
        .select(
            "day",
            F.coalesce(F.lag("after").over(document_window), "status").alias("before"),
            "after",
        )
    )
    initial_statuses = state.select(F.col("status").alias("after"))
    date_range = events.agg(
        F.sequence(utc_day(F.min("event_time")), utc_day(F.max("event_time"))).alias(
            "days"
        )
    )
    calendar = date_range.select(F.explode("days").alias("day"))

    # Initial statuses have a null day, so they sort first and are included in every running total.
    net_changes = (
        transitions.unionByName(initial_statuses, allowMissingColumns=True)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *[
                (
                    F.count_if(F.col("after") == s) - F.count_if(F.col("before") == s)
                ).alias(s)
                for s in STATUSES
            ]
        )
    )
    running_window = cumulative_frame(Window.orderBy("day"))
    totals = net_changes.select(
        "day",
        *[
            F.sum(status).over(running_window).alias(f"n_{status}")
            for status in STATUSES
        ],
    )
    return totals.filter(F.col("day").isNotNull())
