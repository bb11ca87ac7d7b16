"""Streaming jobs over the state update log: current state, live metrics and stalled worker alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quiremill.functions.times import period_number, period_start, add_seconds
from quiremill.operators import state
from quiremill.operators.joins import lookup_join
from quiremill.session import materialize, run_concurrently
from quiremill.settings import DEFAULTS, Settings
from quiremill.streaming.copies import deduplicate
from quiremill.streaming.runner import StreamJob
from quiremill.workspace import Workspace

_LIVE_STATE_SCHEMA = (
    "s3_key string, status string, attempts bigint, pages_processed bigint, total_pages bigint, "
    "last_error string, last_updated timestamp"
)
_LIVE_METRICS_SCHEMA = "window_start timestamp, starts bigint, pages bigint, files_processed bigint, failures bigint, error_rate double"
_INACTIVITY_SCHEMA = "s3_key string, worker_id bigint, period bigint, event_id bigint, deadline timestamp, raised boolean"
_PERIOD_KEY_COLUMNS = ["s3_key", "worker_id", "period"]

WINDOW_SECONDS = 300


def _read_update_stream(job: StreamJob) -> DataFrame:
    return job.table("state_events", "logged_at")


def stream_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each document's current state from the update stream, handling late and duplicate updates.

    The table also stores order-independent aggregates per document, and each micro-batch is merged into them.
    The aggregates can't always distinguish an unset page counter from 0, so until a document has a page update,
    its few other updates are stored as well. This avoids ever rereading the log.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    job = StreamJob(workspace, "state")
    updates = deduplicate(
        state.select_state_updates(_read_update_stream(job)), ["event_id"]
    )

    def aggregate_updates(events: DataFrame) -> DataFrame:
        return events.groupBy("s3_key").agg(*state.build_update_aggregates())

    agg_schema = aggregate_updates(updates).schema
    table = workspace.keyed_table(
        "live_state",
        StructType.fromDDL(_LIVE_STATE_SCHEMA).add("tallies", agg_schema),
        ["s3_key"],
    )
    pageless_table = workspace.keyed_table(
        "pageless_updates", updates.schema, ["event_id"]
    )

    def upsert_state(events: DataFrame, batch: str) -> None:
        events = materialize(events, "updates")
        keys = events.select("s3_key").distinct()
        stored_aggs = (
            table.read_for(keys).join(keys, "s3_key", "left_semi").select("tallies.*")
        )
        keys_with_pages = (
            stored_aggs.dropna(subset="pages")
            .select("s3_key")
            .union(events.filter("kind = 'page'").select("s3_key"))
        )

        def merge_batch() -> tuple[DataFrame, bool]:
            merged = state.merge_aggregates(
                stored_aggs.unionByName(aggregate_updates(events))
            )
            merged = materialize(
                merged.withColumn("restarted", state.restarted_from_aggregates()),
                "tallies",
            )
            return merged, merged.filter(F.col("restarted").isNull()).isEmpty()

        (updated, all_resolved), _ = run_concurrently(
            spark,
            merge_batch,
            lambda: pageless_table.upsert(
                lookup_join(events, keys_with_pages.distinct(), "s3_key", "left_anti"),
                batch,
            ),
        )
        if not all_resolved:
            unresolved_keys = updated.filter(F.col("restarted").isNull()).select(
                "s3_key"
            )
            stored_updates = materialize(
                lookup_join(
                    pageless_table.read(), unresolved_keys, "s3_key", "left_semi"
                ),
                "kept-updates",
            )
            resolved = state.tallies(stored_updates).select(
                "s3_key", F.col("restarted").alias("answer")
            )
            updated = updated.join(resolved, "s3_key", "left").withColumn(
                "restarted", F.coalesce("restarted", "answer")
            )
        table.upsert(
            state.build_state_from_aggregates(
                updated, F.struct(*agg_schema.names).alias("tallies")
            ),
            batch,
        )

    job.run_into(updates, table, upsert_state)
    return table.read().drop("tallies")


def compute_window_metrics(events: DataFrame) -> DataFrame:
    """Deduplicate events and compute starts, pages, outcomes and error rate per five-minute event-time window."""
    kind = F.col("kind")
    successes = F.count_if(kind == "done")
    failures = F.count_if(kind == "fail")
    return (
        deduplicate(events.select("event_id", "kind", "n", "event_time"), ["event_id"])
        .groupBy(period_start("event_time", WINDOW_SECONDS).alias("window_start"))
        .agg(
            F.count_if(kind == "start").alias("starts"),
            F.sum(F.when(kind == "page", F.coalesce("n", F.lit(1))).otherwise(0)).alias(
                "pages"
            ),
            successes.alias("files_processed"),
            failures.alias("failures"),
            F.try_divide(failures, failures + successes).alias("error_rate"),
        )
    )


def stream_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a dashboard table of throughput and error metrics. Late events update their event-time window."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    table = workspace.keyed_table(
        "live_metrics", _LIVE_METRICS_SCHEMA, ["window_start"]
    )
    job = StreamJob(workspace, "metrics")
    job.run_into(compute_window_metrics(_read_update_stream(job)), table, table.upsert)
    return table.read()


def compute_activity_periods(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return the last event per document, worker and timeout-length period, and whether inactivity follows it.

    Only a period's last event can begin a stall, and only the next period's first event can rule that stall out.
    Each event is therefore a candidate for both roles, selected with min and max so that late and duplicate
    events need no special handling. An extra row with a null key holds `clock`, the maximum event time.
    """
    period = period_number("event_time", timeout_seconds)
    role = F.col("role")
    candidates = events.withColumn(
        "role", F.explode(F.array(F.lit("last"), F.lit("next"), F.lit("clock")))
    )
    periods = (
        candidates.filter((role == "clock") | F.col("kind").isin(*state.EVENT_KINDS))
        .groupBy(
            F.when(role != "clock", F.col("s3_key")).alias("s3_key"),
            F.when(role != "clock", F.col("worker_id")).alias("worker_id"),
            F.when(role == "last", period)
            .when(role == "next", period - 1)
            .alias("period"),
        )
        .agg(
            F.max(
                F.when(role == "last", F.struct("event_time", "event_id", "kind"))
            ).alias("last"),
            F.min(F.when(role == "next", F.col("event_time"))).alias("next_time"),
            F.max(F.when(role == "clock", F.col("event_time"))).alias("clock"),
        )
    )
    deadline = add_seconds("last.event_time", timeout_seconds)
    is_inactive = F.col("last.kind").isin("start", "page") & F.coalesce(
        F.col("next_time") > deadline, F.lit(True)
    )
    return periods.select(
        *_PERIOD_KEY_COLUMNS,
        "last.event_id",
        deadline.alias("deadline"),
        is_inactive.alias("silent"),
        "clock",
    )


def compute_inactivity_changes(
    periods: DataFrame, stored_alerts: DataFrame
) -> DataFrame:
    """Return the inactivity alerts to insert, raise or delete, given the updated activity periods."""
    max_event_time = periods.select(F.max("clock")).scalar()
    updated_periods = periods.filter(F.col("silent").isNotNull()).select(
        *_PERIOD_KEY_COLUMNS, F.struct("event_id", "deadline", "silent").alias("fresh")
    )
    joined = stored_alerts.join(updated_periods, _PERIOD_KEY_COLUMNS, "full")
    needs_update = (
        F.col("fresh.silent")
        | ~F.col("raised")
        | (F.col("raised") & F.col("fresh").isNotNull())
    )
    deadline = F.coalesce("fresh.deadline", "deadline")
    return joined.filter(needs_update).select(
        *_PERIOD_KEY_COLUMNS,
        F.coalesce("fresh.event_id", "event_id").alias("event_id"),
        deadline.alias("deadline"),
        (deadline < max_event_time).alias("raised"),
        F.col("fresh.silent").eqNullSafe(False).alias("deleted"),
    )


def stream_stalled_work(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Raise an alert when a worker is inactive on a document for longer than the queue's visibility timeout.

    An alert stays pending until the log's maximum event time passes its deadline, and is then marked `raised`.
    A late event that fills the gap retracts the alert. Returns the raised alerts.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    table = workspace.keyed_table(
        "stall_alerts", _INACTIVITY_SCHEMA, _PERIOD_KEY_COLUMNS
    )
    job = StreamJob(workspace, "stalls")

    def upsert_alerts(updated_periods: DataFrame, batch: str) -> None:
        updated_periods = materialize(updated_periods, "activity")
        candidate_alerts = (
            table.read()
            .filter("not raised")
            .union(table.read_for(updated_periods).filter("raised"))
        )
        table.upsert(
            compute_inactivity_changes(updated_periods, candidate_alerts), batch
        )

    job.run_into(
        compute_activity_periods(_read_update_stream(job), settings.visibility_seconds),
        table,
        upsert_alerts,
    )
    return (
        table.read()
        .filter("raised")
        .select("event_id", "s3_key", "worker_id", "deadline")
    )
