"""Throughput and latency metrics from deliveries, state updates and processing attempts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.functions.keys import top_folder
from quiremill.functions.times import MICROS_PER_SECOND, period_start, utc_day
from quiremill.operators.attempts import sessionize_attempts, duration_micros
from quiremill.operators.messages import deduplicate_deliveries
from quiremill.operators.ordered import cumulative_frame

HISTOGRAM_BOUNDS = ("0.5", "1", "2.5", "5", "10", "30", "60", "+Inf")

_SECONDS_PER_HOUR = 3_600
_QUANTILE_ACCURACY = 2_000
_SKETCH_BITS = 14
_NEGLIGIBLE_SECONDS = 0.00001


def _filter_done(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("outcome") == "done")


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))


def quantiles(
    value: Column | str, percentiles: Sequence[int], suffix: str = ""
) -> list[Column]:
    """Return approximate percentile aggregates that share one sketch, with a rank error of at most 0.05 percent."""
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}{suffix}")
        for index, percentile in enumerate(percentiles)
    ]


def hourly_metrics(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate deliveries, outcomes, processing time and a running total of files for each hour with activity."""
    is_upload = F.col("error").startswith("upload failed").alias("is_upload")
    deliveries = deduplicate_deliveries(messages, F.col("received_at").alias("time"))
    updates = events.select(
        "event_id", F.col("event_time").alias("time"), "kind", is_upload
    ).distinct()
    successes = _filter_done(sessionize_attempts(events)).select(
        F.col("ended_at").alias("time"), duration_micros().alias("micros")
    )
    hourly = (
        deliveries.unionByName(updates, allowMissingColumns=True)
        .unionByName(successes, allowMissingColumns=True)
        .groupBy(period_start("time", _SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count("receipt_handle").alias("messages_consumed"),
            F.count_if(F.col("kind") == "done").alias("files_processed"),
            F.count_if(F.col("kind") == "fail").alias("failures"),
            F.count_if((F.col("kind") == "fail") & F.col("is_upload")).alias(
                "upload_failures"
            ),
            (F.coalesce(F.sum("micros"), F.lit(0)) / MICROS_PER_SECOND).alias(
                "processing_seconds"
            ),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per hour.
    cumulative_window = cumulative_frame(Window.orderBy("hour_start"))
    return hourly.withColumn(
        "files_processed_total", F.sum("files_processed").over(cumulative_window)
    )


def daily_histogram(attempts: DataFrame) -> DataFrame:
    """Build a daily cumulative latency histogram of successful attempts, with a count and total time per bucket."""

    def aggregate_bucket(upper_bound: str) -> Column:
        in_bucket = F.col("seconds") <= float(upper_bound)
        return F.struct(
            F.lit(upper_bound).alias("upper_bound"),
            F.count_if(in_bucket).alias("attempts"),
            (_sum_if(in_bucket, duration_micros()) / MICROS_PER_SECOND).alias(
                "total_seconds"
            ),
        )

    buckets = F.array(*map(aggregate_bucket, HISTOGRAM_BOUNDS)).alias("buckets")
    return (
        _filter_done(attempts)
        .groupBy(utc_day("ended_at").alias("day"))
        .agg(buckets)
        .select("day", F.inline("buckets"))
    )


def estimate_distinct_documents(events: DataFrame) -> DataFrame:
    """Estimate the daily and trailing seven-day distinct document counts for each day with events.

    The log is scanned once to build a HyperLogLog sketch per day. Seven-day counts union the daily sketches.
    """
    daily_sketches = events.groupBy(utc_day("event_time").alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("s3_key"), _SKETCH_BITS).alias("sketch")
    )
    exploded = daily_sketches.select(
        "day", "sketch", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("age")
    )
    return (
        exploded.groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
                "documents"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("documents_7d"),
        )
        .filter(F.col("documents").isNotNull())
    )


def wasted_pages(attempts: DataFrame) -> DataFrame:
    """Count useful pages (from each document's first success) and wasted pages by cause, per top-level folder."""
    outcome, pages = F.col("outcome"), F.col("pages")
    first_success_pages = F.min_by(
        "pages", F.when(outcome == "done", F.struct("ended_at", "start_event_id"))
    )
    useful_pages = F.coalesce(first_success_pages, F.lit(0))
    document_totals = attempts.groupBy("s3_key").agg(
        useful_pages.alias("useful_pages"),
        (_sum_if(outcome == "done", pages) - useful_pages).alias("repeated_pages"),
        _sum_if(outcome == "fail", pages).alias("failed_pages"),
        _sum_if(outcome == "open", pages).alias("abandoned_pages"),
    )
    folder_totals = document_totals.groupBy(
        top_folder(F.col("s3_key")).alias("folder")
    ).agg(*[F.sum(name).alias(name) for name in document_totals.columns[1:]])
    total_wasted = (
        F.col("repeated_pages") + F.col("failed_pages") + F.col("abandoned_pages")
    )
    return folder_totals.withColumn(
        "wasted_share", F.try_divide(total_wasted, total_wasted + F.col("useful_pages"))
    )


def fit_duration_regression(attempts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of duration on page count, with `rmse`, to each worker's successful attempts.

    Attempts are pre-aggregated to a count, mean and variance per page count. These statistics are sufficient for
    the fit and allow residuals to be summed directly, avoiding catastrophic cancellation on a near-perfect fit.
    """
    duration_stats = (
        _filter_done(attempts)
        .groupBy("worker_id", "pages")
        .agg(
            F.count("*").alias("n"),
            F.avg("seconds").alias("mean"),
            F.var_pop("seconds").alias("variance"),
        )
    )
    worker_window = Window.partitionBy("worker_id")
    n = F.col("n")

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value).over(worker_window) / F.sum(n).over(worker_window)

    pages = F.col("pages").cast("double")
    mean = F.col("mean")
    with_means = duration_stats.withColumns(
        {"mean_pages": weighted_mean(pages), "mean_seconds": weighted_mean(mean)}
    )
    dx = pages - F.col("mean_pages")
    dy = mean - F.col("mean_seconds")
    slope = F.when(
        F.count("*").over(worker_window) > 1,
        F.try_divide(weighted_mean(dx * dy), weighted_mean(dx * dx)),
    )
    rmse = F.sqrt(
        F.sum(n * (F.col("variance") + (dy - F.col("slope") * dx) ** 2)) / F.sum(n)
    )
    return (
        with_means.withColumn("slope", slope)
        .groupBy("worker_id")
        .agg(
            F.sum(n).alias("attempts"),
            F.max(F.col("mean_seconds") - F.col("slope") * F.col("mean_pages")).alias(
                "base_seconds"
            ),
            F.max("slope").alias("seconds_per_page"),
            F.when(rmse < _NEGLIGIBLE_SECONDS, 0.0).otherwise(rmse).alias("rmse"),
        )
    )
