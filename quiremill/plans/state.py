"""Jobs that build, update and migrate document state and report on its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.times import parse_iso_time
from quiremill.operators import history, state
from quiremill.operators.joins import lookup_join
from quiremill.operators.messages import decode_deliveries, explode_keys
from quiremill.session import materialize
from quiremill.sinks.tables import Table
from quiremill.sources import state_items
from quiremill.sources.tables import read_table
from quiremill.workspace import Workspace, read_logged_updates


def fold_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each document's state from scratch by replaying its start, page, done and fail events."""
    return state.build_state_from_events(
        read_logged_updates(spark, data_dir, output_dir)
    )


def _merged_events_table(workspace: Workspace) -> Table:
    return workspace.table("merged_events", "event_id bigint")


def get_unmerged_updates(workspace: Workspace) -> DataFrame:
    """Return the worker updates not yet merged into the state table, regardless of arrival order."""
    events = workspace.input("state_events")
    id_table = _merged_events_table(workspace)
    run_id = workspace.unfinished_run()
    # An interrupted merge may have recorded its event IDs without applying the events.
    applied_ids = id_table.read(
        without_batch=run_id if run_id and not workspace.state.has(run_id) else None
    )
    return lookup_join(events, applied_ids, "event_id", "left_anti")


def merge_state_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending updates into the state table and return the new snapshot.

    Applied event IDs are recorded, so each update is applied exactly once even if it arrives late. `change` indicates
    whether this run 'inserted' or 'updated' a document or left it 'unchanged'.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    id_table = _merged_events_table(workspace)
    snapshots = Table(spark, workspace.state.path)

    def merge() -> DataFrame:
        events = get_unmerged_updates(workspace)
        with workspace.run("merge") as run_id:
            is_resumed = id_table.has(run_id)
            event_ids = id_table.append(events.select("event_id").distinct(), run_id)
            events = (
                lookup_join(events, event_ids, "event_id", "left_semi")
                if is_resumed
                else events
            )
            return snapshots.replace(
                state.merge(workspace.state.read(), events), run_id
            )

    if workspace.unfinished_run():
        merged = merge()
        merged = merged if get_unmerged_updates(workspace).isEmpty() else merge()
    else:
        merged = merge()
    return merged.withColumn("last_updated", parse_iso_time(F.col("last_updated")))


def claim_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark every requested document as processing unless it is done, inserting missing state rows.

    Returns the updated state table with a `claimed` flag for the documents that were marked.
    """
    state_table = Workspace(spark, data_dir, output_dir).state
    requested_keys = explode_keys(
        decode_deliveries(read_table(spark, data_dir, "queue_messages"))
    )
    requests = requested_keys.groupBy("s3_key").agg(
        F.max("received_at").alias("requested_at")
    )
    claims = materialize(state.claims(requests, state_table.read()), "claims")
    state_table.upsert(claims)
    claimed = claims.select("s3_key", F.lit(True).alias("claimed"))
    return state_table.read().join(claimed, "s3_key", "left").fillna(False, ["claimed"])


def migrate_state_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the state as a key-value store's typed JSON items, then import and validate them as a typed table."""
    workspace = Workspace(spark, data_dir, output_dir)
    export_table = workspace.table(
        "state_items", state_items.ITEM_SCHEMA, format="json"
    )
    export_table.replace(state_items.to_items(workspace.input("file_state")))
    return workspace.table("imported_state").replace(
        state_items.from_items(export_table.read())
    )


def state_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's status history with the validity interval of each status."""
    return history.status_periods(read_logged_updates(spark, data_dir, output_dir))


def state_at_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's status as of each delivery, flagged `needless` if it was already done or processing."""
    deliveries = decode_deliveries(read_table(spark, data_dir, "queue_messages"))
    requests = deliveries.select(
        "receipt_handle",
        F.explode(F.array_distinct("keys")).alias("s3_key"),
        "received_at",
    )
    snapshot = read_table(spark, data_dir, "file_state")
    events = read_logged_updates(spark, data_dir, output_dir)
    is_redundant = F.coalesce(
        F.col("status_then").isin("done", "processing"), F.lit(False)
    )
    return history.status_as_of(requests, "received_at", snapshot, events).withColumn(
        "needless", is_redundant
    )


def daily_status_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the processing, done and failed documents at the end of each day."""
    return history.daily_status_counts(
        read_table(spark, data_dir, "file_state"),
        read_logged_updates(spark, data_dir, output_dir),
    )
