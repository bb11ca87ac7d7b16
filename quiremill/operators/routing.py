"""Determine the status of each requested key and route each delivery to ack, retry or the dead-letter queue (DLQ)."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiremill.functions.strict_json import json_object
from quiremill.functions.times import add_seconds
from quiremill.operators.joins import lookup_join
from quiremill.operators.messages import REQUEST_ORDER, explode_keys, requested_keys
from quiremill.session import materialize
from quiremill.settings import Settings

FAILURE_REASON = "worker_processing_failed"

_DELIVERY_COLUMNS = (
    "receipt_handle",
    "message_id",
    "received_at",
    "receive_count",
    "malformed",
)


def _is_failure() -> Column:
    return F.col("verdict") != "ok"


def failure_route(max_receives: int) -> Column:
    """Route a failure to 'dlq' once its receive count reaches `max_receives`, and to 'retry' otherwise."""
    return F.when(F.col("receive_count") >= max_receives, "dlq").otherwise("retry")


def key_results(
    deliveries: DataFrame, outcomes: DataFrame, keep_malformed: bool = False
) -> DataFrame:
    """Return each key occurrence with its `status`, `reason` and, on success, `pages`.

    `outcomes` has the `first` occurrence, `verdict` and `pages` of each processed key; all other keys were already
    done. A valid document succeeds at its first occurrence and is skipped at the others. An invalid one fails at
    every occurrence, because skipping would acknowledge a message whose work was never completed.
    """
    position = F.struct(*REQUEST_ORDER)
    processed = outcomes.select("s3_key", "first", "verdict", "pages")
    occurrences = explode_keys(deliveries, keep_malformed)
    is_success = ~_is_failure() & (position == F.col("first"))
    status = (
        F.when(_is_failure(), "failed")
        .when(is_success, "success")
        .when(F.col("s3_key").isNotNull(), "skipped")
    )
    return lookup_join(occurrences, processed, "s3_key").select(
        *occurrences.columns,
        status.alias("status"),
        F.when(_is_failure(), F.col("verdict"))
        .when(status == "skipped", "already_done")
        .alias("reason"),
        F.when(is_success, F.col("pages")).alias("pages"),
    )


def get_failed_occurrences(deliveries: DataFrame, outcomes: DataFrame) -> DataFrame:
    return lookup_join(
        explode_keys(deliveries),
        outcomes.filter(_is_failure()).select("s3_key"),
        "s3_key",
        "left_semi",
    )


def _collect_failed_keys(is_failed: Column) -> Column:
    """Collect a delivery's failed keys in message body order. The list is bounded by the size of the body."""
    return F.sort_array(F.collect_list(F.when(is_failed, F.struct("pos", "s3_key"))))[
        "s3_key"
    ].alias("failed_keys")


def _with_disposition(deliveries: DataFrame, max_receives: int) -> DataFrame:
    is_failed = F.col("malformed") | (F.size("failed_keys") > 0)
    return deliveries.withColumn(
        "disposition", F.when(is_failed, failure_route(max_receives)).otherwise("ack")
    )


def assign_dispositions(
    deliveries: DataFrame, outcomes: DataFrame, max_receives: int
) -> DataFrame:
    """Return each delivery with its `failed_keys` and `disposition` ('ack' only if well-formed with no failed keys)."""
    failures = outcomes.filter(_is_failure()).select("s3_key", "verdict")
    occurrences = lookup_join(
        explode_keys(deliveries, keep_malformed=True), failures, "s3_key"
    )
    return _with_disposition(
        occurrences.groupBy(*_DELIVERY_COLUMNS).agg(
            _collect_failed_keys(_is_failure())
        ),
        max_receives,
    )


def assign_dispositions_with_counts(
    deliveries: DataFrame, outcomes: DataFrame, max_receives: int
) -> DataFrame:
    """Like `assign_dispositions`, but also add `n_ok`, `n_skipped`, `n_failed` and the total `pages` of successful keys."""
    status = F.col("status")
    delivery_counts = (
        key_results(deliveries, outcomes, keep_malformed=True)
        .groupBy(*_DELIVERY_COLUMNS)
        .agg(
            F.count_if(status == "success").alias("n_ok"),
            F.count_if(status == "skipped").alias("n_skipped"),
            F.count_if(status == "failed").alias("n_failed"),
            F.coalesce(F.sum("pages"), F.lit(0)).alias("pages"),
            _collect_failed_keys(status == "failed"),
        )
    )
    return _with_disposition(delivery_counts, max_receives)


def one_per_message(
    deliveries: DataFrame, agg_func: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each message's earliest (`F.min_by`) or latest (`F.max_by`) delivery."""
    record = F.struct(*[name for name in deliveries.columns if name != "message_id"])
    selected = agg_func(record, F.struct("received_at", "receipt_handle")).alias(
        "chosen"
    )
    return (
        deliveries.groupBy("message_id").agg(selected).select("message_id", "chosen.*")
    )


def schedule_retries(
    dispositions: DataFrame, deliveries: DataFrame, delay_seconds: int
) -> DataFrame:
    """Return the deliveries to retry, each with its body, next visibility time and next receive count."""
    return (
        dispositions.filter(F.col("disposition") == "retry")
        .join(deliveries.select("receipt_handle", "body"), "receipt_handle")
        .select(
            "message_id",
            "receipt_handle",
            add_seconds("received_at", delay_seconds).alias("next_visible_at"),
            (F.col("receive_count") + 1).alias("next_receive_count"),
            "failed_keys",
            "body",
        )
    )


def dead_letter_body(failed_keys: Column, reason: str = FAILURE_REASON) -> Column:
    return json_object(failed_keys=failed_keys, reason=F.lit(reason)).alias("body")


def work_message_body(keys: Column) -> Column:
    return json_object(s3_keys=keys).alias("body")


def dead_letters(dispositions: DataFrame) -> DataFrame:
    """Build one record per dead-lettered message, from its first delivery routed to the DLQ."""
    dlq_deliveries = dispositions.filter(F.col("disposition") == "dlq")
    first_deliveries = one_per_message(
        dlq_deliveries.select(
            "message_id", "received_at", "receipt_handle", "failed_keys"
        ),
        F.min_by,
    )
    return first_deliveries.select(
        "message_id",
        F.lit("documents").alias("source_queue"),
        dead_letter_body(F.col("failed_keys")),
        F.col("received_at").alias("dead_at"),
    )


def process_with_retries(
    pending: DataFrame,
    process_keys: Callable[[DataFrame], DataFrame],
    settings: Settings,
) -> DataFrame:
    """Process one decoded delivery per message, retrying until each is acknowledged or dead-lettered.

    `process_keys` returns the outcomes for the given keys. Only failed keys are retried, so successful documents
    are never reprocessed. Each retry increments the receive count, so `settings.max_receives` bounds the loop.
    """
    completed = []
    while True:
        dispositions = assign_dispositions(
            pending, process_keys(requested_keys(pending)), settings.max_receives
        )
        dispositions = materialize(
            dispositions.withColumn("rounds", F.lit(len(completed) + 1)), "judged"
        )
        completed.append(dispositions.filter(F.col("disposition") != "retry"))
        pending = dispositions.filter(F.col("disposition") == "retry").select(
            "receipt_handle",
            "message_id",
            add_seconds("received_at", settings.retry_delay_seconds).alias(
                "received_at"
            ),
            (F.col("receive_count") + 1).alias("receive_count"),
            "malformed",
            F.col("failed_keys").alias("keys"),
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, completed)
