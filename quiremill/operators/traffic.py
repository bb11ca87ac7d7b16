"""Work queue metrics: redeliveries, wait times, hot keys and upload job progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    utc_day,
)
from quiremill.operators.joins import lookup_join
from quiremill.operators.listings import sum_done_pages
from quiremill.operators.messages import (
    deduplicate_deliveries,
    receive_count,
    sent_millis,
)
from quiremill.operators.ordered import unbounded_frame, cumulative_frame
from quiremill.operators.routing import one_per_message
from quiremill.operators.state import is_done
from quiremill.session import materialize
from quiremill.settings import Settings

HOT_KEY_SHARE_DENOMINATOR = 1_000
_SKETCH_MAX_KEYS = 10_000
_SKETCH_MERGE_GROUPS = 64
_WAIT_BLOCK_BITS = 20


def summarize_redeliveries(messages: DataFrame, settings: Settings) -> DataFrame:
    """Summarize deliveries per message, including violations of the retry delay and the receive limit.

    Deliveries are bucketed into periods the length of the retry delay. All but the first in a period are early,
    so only one row per period needs sorting, no matter how often a message is redelivered.
    """
    delay_seconds = settings.retry_delay_seconds
    period_stats = (
        deduplicate_deliveries(messages, "message_id", "received_at", receive_count())
        .groupBy(
            "message_id", period_number("received_at", delay_seconds).alias("period")
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
            F.max("receive_count").alias("receive_count"),
        )
    )
    gap_micros = micros_between(
        F.lag("last").over(Window.partitionBy("message_id").orderBy("period")), "first"
    )
    early_count = F.col("deliveries") - F.when(
        gap_micros < delay_seconds * MICROS_PER_SECOND, 0
    ).otherwise(1)
    return (
        period_stats.withColumn("early", early_count)
        .groupBy("message_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first").alias("first_received_at"),
            F.max("last").alias("last_received_at"),
            F.max("receive_count").alias("max_receive_count"),
            F.sum("early").alias("early_redeliveries"),
            F.greatest(F.max("receive_count") - F.sum("deliveries"), F.lit(0)).alias(
                "unseen_deliveries"
            ),
            (F.max("receive_count") > settings.max_receives).alias("over_limit"),
        )
    )


def summarize_wait_times(messages: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum time to first delivery per day and sender.

    Wait times are counted by value and ranked in blocks of about 17 minutes, so no task sorts a sender's messages.
    """
    group_cols = ["day", "sender_id"]
    sender = F.coalesce("attributes.sender_id", F.lit("")).alias("sender_id")
    deliveries = messages.select(
        "message_id",
        "received_at",
        "receipt_handle",
        sender,
        sent_millis().alias("sent"),
    )
    wait_millis = F.greatest(F.unix_millis("received_at") - F.col("sent"), F.lit(0))
    wait_counts = (
        one_per_message(deliveries, F.min_by)
        .filter(F.col("sent").isNotNull())
        .groupBy(
            utc_day("received_at").alias("day"), "sender_id", wait_millis.alias("wait")
        )
        .count()
        .withColumn("block", F.shiftright("wait", _WAIT_BLOCK_BITS))
    )
    group_window = Window.partitionBy(*group_cols).orderBy("block")
    block_counts = wait_counts.groupBy(*group_cols, "block").agg(
        F.sum("count").alias("size")
    )
    block_counts = block_counts.select(
        *group_cols,
        "block",
        (F.sum("size").over(cumulative_frame(group_window)) - F.col("size")).alias(
            "before_block"
        ),
        F.sum("size").over(unbounded_frame(group_window)).alias("total"),
    )
    block_window = cumulative_frame(
        Window.partitionBy(*group_cols, "block").orderBy("wait")
    )
    ranked = wait_counts.withColumn("in_block", F.sum("count").over(block_window)).join(
        block_counts, [*group_cols, "block"]
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (F.col("before_block") + F.col("in_block")) * 100 >= F.col(
            "total"
        ) * percent
        return F.min(F.when(reaches_rank, F.col("wait"))).alias(f"p{percent}_ms")

    return ranked.groupBy(*group_cols).agg(
        F.sum("count").alias("messages"),
        percentile(50),
        percentile(95),
        F.max("wait").alias("max_ms"),
    )


def find_hot_keys(occurrences: DataFrame) -> DataFrame:
    """Find keys with at least 0.1% of all occurrences, using a bounded-size frequent-items sketch.

    The sketch overestimates by at most about a fifth of that threshold and never underestimates, so no hot key
    is missed. Sketches are shuffled instead of keys and are merged in two stages.
    """
    merge_groups = occurrences.withColumn(
        "merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS
    ).groupBy("merger")
    partial_sketches = merge_groups.agg(
        F.expr(f"approx_top_k_accumulate(s3_key, {_SKETCH_MAX_KEYS})").alias("sketch"),
        F.count("*").alias("total"),
    )
    # Group by a constant so that empty input, which has no sketch to combine, produces no rows.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_SKETCH_MAX_KEYS})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {_SKETCH_MAX_KEYS})")
    ).alias("s3_key", "occurrences")
    return merged_sketch.select(estimates, "total").filter(
        F.col("occurrences") * HOT_KEY_SHARE_DENOMINATOR >= F.col("total")
    )


def summarize_job_progress(jobs: DataFrame, state: DataFrame) -> DataFrame:
    """Count messages, distinct documents by status, and pages of done documents per upload job."""
    jobs = materialize(jobs, "upload-jobs")
    message_counts = jobs.groupBy("job_id").agg(
        F.count_distinct("message_id").alias("messages")
    )
    job_documents = jobs.select("job_id", F.explode("keys").alias("s3_key")).distinct()
    done_count = F.count_if(is_done())
    failed_count = F.count_if(F.col("status") == "failed")
    document_counts = (
        lookup_join(
            job_documents, state.select("s3_key", "status", "total_pages"), "s3_key"
        )
        .groupBy("job_id")
        .agg(
            F.count("*").alias("documents"),
            done_count.alias("n_done"),
            failed_count.alias("n_failed"),
            (F.count("*") - done_count - failed_count).alias("n_pending"),
            sum_done_pages(),
        )
    )
    return message_counts.join(document_counts, "job_id")
