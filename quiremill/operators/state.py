"""Derive document state by aggregating the log of start, page, done and fail events.

Events apply per document in (event_time, event_id) order:

* start: ignored if the document is done; otherwise sets 'processing' and initializes null counters to 0;
* page: increments `pages_processed`, which is never reset and so can exceed `total_pages`;
* done: sets 'done' and `total_pages`;
* fail: sets 'failed', even after done, increments `attempts` and records the error.

Events are not replayed sequentially. State is computed from a few per-document aggregates (sums, minima and
maxima) that can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.functions.times import format_iso_time
from quiremill.operators.ordered import preceding_frame, slice_and_deduplicate
from quiremill.settings import MAX_ERROR_CHARS

EVENT_ORDER = ("event_time", "event_id")
EVENT_KINDS = ("start", "page", "done", "fail")
OUTCOME_KINDS = ("done", "fail")
STATUSES = ("processing", "done", "failed")
STATE_FIELDS = ("status", "attempts", "pages_processed", "total_pages", "last_error")

# This library logs events as a single worker. Its event ids start above the range used by other workers.
INGEST_WORKER_ID = 0
_FIRST_INGEST_EVENT_ID = 2**62
_EVENT_IDS_PER_RUN = 2**38

_AGGREGATE_MERGE_FUNCTIONS = {
    "pages": F.sum,
    "failures": F.sum,
    "last_page_time": F.max,
    "first_start": F.min,
    "first_done": F.min,
    "first_fail": F.min,
    "last_start": F.max,
    "last_done": F.max,
    "last_fail": F.max,
}


def is_done(status: Column | str = "status") -> Column:
    """Return whether the status is exactly 'done', using null-safe equality."""
    return F.equal_null(status, F.lit("done"))


def unfinished(keys: DataFrame, state: DataFrame) -> DataFrame:
    """Filter `keys`, which has one row per `s3_key`, to documents that are not done."""
    return keys.join(
        state.filter(F.col("status") == "done").select("s3_key"), "s3_key", "left_anti"
    )


def get_unfinished_with_state(keys: DataFrame, state: DataFrame) -> DataFrame:
    """Return the `unfinished` rows joined with their stored state, which is all null for new documents."""
    return keys.join(state, "s3_key", "left").filter(~is_done())


def next_status(
    previous_status: Column, last_outcome: Column, start_is_last: Column
) -> Column:
    """Return the status after a batch of events, given its last done or fail and whether a start follows it."""
    outcome_status = (
        F.when(last_outcome == "done", "done")
        .when(last_outcome == "fail", "failed")
        .otherwise(previous_status)
    )
    return F.when(start_is_last & ~is_done(outcome_status), "processing").otherwise(
        outcome_status
    )


def truncate_error(error: Column | str) -> Column:
    return F.substring(F.coalesce(error, F.lit("")), 1, MAX_ERROR_CHARS)


def select_state_updates(events: DataFrame) -> DataFrame:
    """Select the event kinds and columns that affect state, without deduplicating."""
    error = truncate_error("error").alias("error")
    return events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        "s3_key", *EVENT_ORDER, "kind", "n", "total_pages", error
    )


def build_update_aggregates() -> list[Column]:
    """Build the aggregate expressions that summarize deduplicated events."""
    start, page, done, fail = (F.col("kind") == kind for kind in EVENT_KINDS)
    sort_key = F.struct(*EVENT_ORDER).alias("at")
    values = {
        "pages": F.when(page, F.coalesce("n", F.lit(1))),
        "failures": F.when(fail, 1),
        "last_page_time": F.when(page, F.col("event_time")),
        "first_start": F.when(start, sort_key),
        "first_done": F.when(done, sort_key),
        "first_fail": F.when(fail, sort_key),
        "last_start": F.when(start, sort_key),
        "last_done": F.when(done, F.struct(sort_key, "total_pages")),
        "last_fail": F.when(fail, F.struct(sort_key, "error")),
    }
    return [
        agg_func(values[name]).alias(name)
        for name, agg_func in _AGGREGATE_MERGE_FUNCTIONS.items()
    ]


def merge_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge each document's partial aggregates, which must cover disjoint sets of events."""
    return aggregates.groupBy("s3_key").agg(
        *[
            agg_func(name).alias(name)
            for name, agg_func in _AGGREGATE_MERGE_FUNCTIONS.items()
        ]
    )


def _is_after(later: Column, earlier: Column) -> Column:
    """Return whether `later` is non-null and `earlier` either precedes it or is null."""
    return F.coalesce(later > earlier, later.isNotNull())


def _last_outcome() -> Column:
    last_done = F.col("last_done.at")
    last_fail = F.col("last_fail.at")
    return F.when(_is_after(last_done, last_fail), "done").when(
        last_fail.isNotNull(), "fail"
    )


def _start_is_last() -> Column:
    return _is_after(F.col("last_start"), F.greatest("last_done.at", "last_fail.at"))


def _starts_before_done() -> Column:
    return F.coalesce(
        F.col("first_start") < F.col("first_done"), F.col("first_start").isNotNull()
    )


def tallies(events: DataFrame) -> DataFrame:
    """Compute per-document aggregates and `restarted`: whether any start occurred while the last outcome was a fail.

    Only `restarted` depends on event order. It is computed within each time slice and then across slices.
    """
    slice_window = Window.partitionBy("slice", "s3_key").orderBy(*EVENT_ORDER)
    document_window = Window.partitionBy("s3_key").orderBy("slice")
    outcome = F.when(F.col("kind").isin(*OUTCOME_KINDS), F.col("kind"))
    is_start = F.col("kind") == "start"
    previous_outcome = F.col("previous")

    slice_aggregates = (
        slice_and_deduplicate(select_state_updates(events), ["s3_key"], EVENT_ORDER)
        .withColumn(
            "previous",
            F.last(outcome, ignorenulls=True).over(preceding_frame(slice_window)),
        )
        .groupBy("slice", "s3_key")
        .agg(
            *build_update_aggregates(),
            F.bool_or(is_start & previous_outcome.eqNullSafe("fail")).alias(
                "restarted"
            ),
            F.bool_or(is_start & previous_outcome.isNull()).alias("opens_with_start"),
        )
    )
    return (
        slice_aggregates.withColumn(
            "previous",
            F.last(_last_outcome(), ignorenulls=True).over(
                preceding_frame(document_window)
            ),
        )
        .groupBy("s3_key")
        .agg(
            *[
                agg_func(name).alias(name)
                for name, agg_func in _AGGREGATE_MERGE_FUNCTIONS.items()
            ],
            F.bool_or(
                F.col("restarted")
                | (F.col("opens_with_start") & previous_outcome.eqNullSafe("fail"))
            ).alias("restarted"),
        )
    )


def restarted_from_aggregates() -> Column:
    """Infer `restarted` for a document with no stored state, or return null if the event log is required.

    The flag only matters when neither a page event nor a start before the first done has initialized the page
    counter. Even then, the aggregates are usually enough to determine it.
    """
    counter_is_set = F.col("pages").isNotNull() | _starts_before_done()
    start_after_fail = F.coalesce(
        F.col("last_start") > F.col("first_fail"), F.lit(False)
    )
    ends_with_restart = _start_is_last() & (_last_outcome() == "fail")
    return F.when(counter_is_set | ~start_after_fail, False).when(
        ends_with_restart, True
    )


def _apply_aggregates(stored_state: Column) -> list[Column]:
    """Return the updated state columns and `updated_at`, the time of the last event that was not ignored."""
    outcome = _last_outcome()
    status = next_status(stored_state["status"], outcome, _start_is_last())
    has_started = F.col("restarted") | (
        _starts_before_done() & ~is_done(stored_state["status"])
    )

    def increment_counter(name: str, delta_col: str) -> Column:
        incremented = F.coalesce(stored_state[name], F.lit(0)) + F.coalesce(
            delta_col, F.lit(0)
        )
        return (
            F.when(has_started | F.col(delta_col).isNotNull(), incremented)
            .otherwise(stored_state[name])
            .alias(name)
        )

    total_pages = F.when(
        F.col("last_done").isNull(), stored_state["total_pages"]
    ).otherwise(F.col("last_done.total_pages"))
    last_start_time = F.when(~is_done(status), F.col("last_start.event_time"))
    updated_at = F.greatest(
        "last_page_time",
        "last_done.at.event_time",
        "last_fail.at.event_time",
        last_start_time,
    )
    return [
        status.alias("status"),
        increment_counter("attempts", "failures"),
        increment_counter("pages_processed", "pages"),
        total_pages.alias("total_pages"),
        F.coalesce("last_fail.error", stored_state["last_error"]).alias("last_error"),
        updated_at.alias("updated_at"),
    ]


def build_state_from_aggregates(
    aggregates: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Build state rows from event aggregates for documents with no prior state."""
    null_state = F.lit(None).cast(
        "struct<status: string, attempts: bigint, pages_processed: bigint, total_pages: bigint, last_error: string>"
    )
    return aggregates.select(
        "s3_key", *_apply_aggregates(null_state), *extra_cols
    ).withColumnRenamed("updated_at", "last_updated")


def build_state_from_events(events: DataFrame) -> DataFrame:
    """Build each document's state from its events alone."""
    return build_state_from_aggregates(tallies(events))


def _merge_aggregates_into_state(state: DataFrame, aggregates: DataFrame) -> DataFrame:
    stored_state = state.select(
        "s3_key", F.struct(*STATE_FIELDS, "last_updated").alias("stored")
    )
    return stored_state.join(aggregates, "s3_key", "full").select(
        "s3_key", "stored", *_apply_aggregates(F.col("stored"))
    )


def merge_statuses(state: DataFrame, events: DataFrame) -> DataFrame:
    """Compute only `status` and `total_pages` of `merge`, which need no sorting, page events or deduplication."""
    aggregates = (
        select_state_updates(events.filter(F.col("kind") != "page"))
        .groupBy("s3_key")
        .agg(*build_update_aggregates())
    )
    return _merge_aggregates_into_state(
        state, aggregates.withColumn("restarted", F.lit(False))
    ).select("s3_key", "status", "total_pages")


def merge(state: DataFrame, events: DataFrame) -> DataFrame:
    """Return the state table with events applied and a `change` column: 'inserted', 'updated' or 'unchanged'."""
    merged = _merge_aggregates_into_state(state, tallies(events))
    is_updated = F.col("updated_at").isNotNull()
    return merged.select(
        "s3_key",
        *STATE_FIELDS,
        F.when(is_updated, format_iso_time("updated_at"))
        .otherwise(F.col("stored.last_updated"))
        .alias("last_updated"),
        F.when(F.col("stored").isNull(), "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
        .alias("change"),
    )


def claims(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Build state rows that mark requested documents as processing as of `requested_at`, skipping done ones."""
    return get_unfinished_with_state(requests, state).select(
        "s3_key",
        F.lit("processing").alias("status"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("pages_processed", F.lit(0)).alias("pages_processed"),
        "total_pages",
        "last_error",
        format_iso_time("requested_at").alias("last_updated"),
    )


def build_state_from_outcomes(documents: DataFrame) -> DataFrame:
    """Build state rows for processed documents from their stored state, `verdict`, `error`, `pages` and `occurrences`.

    A success counts once regardless of duplicate requests, but each request for a failing document is an attempt.
    """
    is_ok = F.col("verdict") == "ok"
    return documents.select(
        "s3_key",
        F.when(is_ok, "done").otherwise("failed").alias("status"),
        (
            F.coalesce("attempts", F.lit(0))
            + F.when(is_ok, 0).otherwise(F.col("occurrences"))
        ).alias("attempts"),
        (
            F.coalesce("pages_processed", F.lit(0))
            + F.when(is_ok, F.col("pages")).otherwise(0)
        ).alias("pages_processed"),
        F.when(is_ok, F.col("pages"))
        .otherwise(F.col("total_pages"))
        .alias("total_pages"),
        F.when(is_ok, F.col("last_error"))
        .otherwise(truncate_error("error"))
        .alias("last_error"),
        format_iso_time(F.current_timestamp()).alias("last_updated"),
    )


def build_attempt_events(
    attempts: DataFrame, run_number: int, num_partitions: int
) -> DataFrame:
    """Build events from `verdict`, `error`, `pages` and `began_at` that aggregate to `build_state_from_outcomes`.

    A success emits a start, one page event covering all its pages (if any), and a done. A failure emits a start and
    a fail with the same timestamp and adjacent ids, so attempts on the same key never interleave.
    """
    is_ok = F.col("verdict") == "ok"
    kind = F.col("kind")
    now = F.current_timestamp()
    row_in_partition = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    sorted_attempts = attempts.coalesce(num_partitions).sortWithinPartitions("s3_key")
    numbered_attempts = sorted_attempts.withColumn(
        "attempt", row_in_partition * num_partitions + F.spark_partition_id()
    )
    event_kinds = F.array(
        F.lit("start"),
        F.when(F.col("pages") > 0, "page"),
        F.when(is_ok, "done").otherwise("fail"),
    )
    return (
        numbered_attempts.select("*", F.posexplode(event_kinds).alias("step", "kind"))
        .dropna(subset="kind")
        .select(
            (
                _FIRST_INGEST_EVENT_ID
                + run_number * _EVENT_IDS_PER_RUN
                + 3 * F.col("attempt")
                + F.col("step")
            ).alias("event_id"),
            "s3_key",
            "kind",
            F.when(kind == "page", F.col("pages")).alias("n"),
            F.when(kind == "done", F.col("pages")).alias("total_pages"),
            F.when(kind == "fail", F.col("error")).alias("error"),
            F.lit(INGEST_WORKER_ID).cast("long").alias("worker_id"),
            F.when(is_ok & (kind == "start"), F.least("began_at", now))
            .otherwise(now)
            .alias("event_time"),
            now.alias("logged_at"),
        )
    )
