"""Jobs that compute queue processing outcomes (results, retries and dead letters) without storing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.operators import routing
from quiremill.operators.messages import decode_deliveries, requests_per_key
from quiremill.operators.pdfs import inspect_pdfs
from quiremill.operators.state import unfinished
from quiremill.session import materialize
from quiremill.settings import DEFAULTS, Settings
from quiremill.sources.objects import Wanted, propagate_fetch_errors
from quiremill.workspace import Workspace


def _compute_document_outcomes(keys: DataFrame, workspace: Workspace) -> DataFrame:
    """Add the `verdict` and `pages` to each key that isn't done. Only verdicts are shuffled, never content."""
    fetch_requests = Wanted.of(unfinished(keys, workspace.state.read()))
    verdicts = propagate_fetch_errors(
        inspect_pdfs(workspace.objects.fetch(fetch_requests), workspace.cut)
    )
    return fetch_requests.rows.join(verdicts, "s3_key")


def _load_deliveries_and_outcomes(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    deliveries = materialize(
        decode_deliveries(workspace.input("queue_messages")), "deliveries"
    )
    return deliveries, _compute_document_outcomes(
        requests_per_key(deliveries), workspace
    )


def key_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each request's outcome: 'success' with a page count, 'skipped' if done, or 'failed' with a reason."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    results = routing.key_results(*_load_deliveries_and_outcomes(workspace))
    return results.select(
        "receipt_handle", "pos", "s3_key", "status", "reason", "pages"
    )


def route_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each failed request with its `route`: 'dlq' once the receive limit is reached, otherwise 'retry'."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    failed = routing.get_failed_occurrences(*_load_deliveries_and_outcomes(workspace))
    route = routing.failure_route(settings.max_receives)
    return failed.select(
        "receipt_handle", "pos", "s3_key", "receive_count", route.alias("route")
    )


def message_disposition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each delivery's disposition (acknowledge, retry or dead-letter) and its request counts by outcome.

    A delivery is acknowledged only if none of its keys failed, which ensures that failed keys are retried.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    dispositions = routing.assign_dispositions_with_counts(
        *_load_deliveries_and_outcomes(workspace), settings.max_receives
    )
    route_counts = [
        F.when(F.col("disposition") == route, F.col("n_failed"))
        .otherwise(0)
        .alias(f"n_{route}")
        for route in ("retry", "dlq")
    ]
    return dispositions.select(
        "receipt_handle",
        "message_id",
        "n_ok",
        "n_skipped",
        *route_counts,
        "disposition",
    )


def retry_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the messages whose latest delivery requires a retry, and return their redelivery times."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    deliveries, outcomes = _load_deliveries_and_outcomes(workspace)
    latest_deliveries = routing.one_per_message(deliveries.drop("body"), F.max_by)
    dispositions = routing.assign_dispositions(
        latest_deliveries, outcomes, settings.max_receives
    )
    scheduled_retries = routing.schedule_retries(
        dispositions, deliveries, settings.retry_delay_seconds
    )
    return workspace.table("retry_schedule").replace(scheduled_retries).drop("body")


def dlq_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one dead letter listing the failed keys for each message that still fails at the receive limit.

    Returns the dead letters for all such messages, including those written by previous runs.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    dispositions = routing.assign_dispositions(
        *_load_deliveries_and_outcomes(workspace), settings.max_receives
    )
    dead_letters = materialize(routing.dead_letters(dispositions), "dead-letters")
    workspace.dead_letters.append_new(dead_letters, "message_id")
    written = workspace.dead_letters.read().join(
        dead_letters, "message_id", "left_semi"
    )
    parsed = written.withColumn(
        "letter", F.from_json("body", "failed_keys array<string>, reason string")
    )
    return parsed.select(
        "message_id", "dead_at", "letter.failed_keys", "letter.reason", "body"
    )


def drain_retries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Process each message from its first delivery, retrying until it is acknowledged or dead-lettered.

    Writes the dead letters and returns each message's attempt count, final outcome and completion time. Failed
    keys are refetched from a live bucket; for a static object table, the first results are reused.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    first_deliveries = routing.one_per_message(
        workspace.input("queue_messages"), F.min_by
    )
    pending = materialize(
        decode_deliveries(first_deliveries).drop("body"), "first-deliveries"
    )
    outcomes = None

    def get_outcomes(keys: DataFrame) -> DataFrame:
        nonlocal outcomes
        if outcomes is None or workspace.objects.can_change:
            outcomes = materialize(
                _compute_document_outcomes(keys, workspace), "outcomes"
            )
        return outcomes

    finished = routing.process_with_retries(pending, get_outcomes, settings)
    workspace.dead_letters.append_new(routing.dead_letters(finished), "message_id")
    return finished.select(
        "message_id",
        "rounds",
        F.col("receive_count").alias("final_receive_count"),
        F.col("disposition").alias("outcome"),
        F.col("received_at").alias("finished_at"),
    )
