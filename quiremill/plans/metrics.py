"""Worker performance reports: attempts, throughput, latency, load and wasted work.

When given the output directory of an ingestion run, the reports also include that run's activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.keys import top_folder
from quiremill.functions.payloads import byte_length
from quiremill.functions.times import utc_day
from quiremill.operators import attempts, metrics
from quiremill.settings import DEFAULTS, Settings
from quiremill.sources.tables import read_table
from quiremill.workspace import Workspace, read_logged_updates


def processing_attempts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the update log into attempts, each with its worker, outcome, page count and duration."""
    return attempts.sessionize_attempts(
        read_logged_updates(spark, data_dir, output_dir)
    )


def overlapping_attempts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return attempts that overlap another worker's attempt on the same document, which causes duplicate pages."""
    return attempts.count_overlapping_attempts(
        processing_attempts(spark, data_dir, output_dir)
    ).filter(F.col("rivals") > 0)


def worker_concurrency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each worker's concurrent document count, busy time and time spent over its concurrency limit."""
    return attempts.worker_load(
        processing_attempts(spark, data_dir, output_dir), settings.worker_slots
    )


def wasted_page_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count page splits wasted by duplicate work, failures and worker crashes, per top-level folder."""
    return metrics.wasted_pages(processing_attempts(spark, data_dir, output_dir))


def fit_processing_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each worker's fixed and per-page cost in seconds, for setting timeouts and detecting slow workers."""
    return metrics.fit_duration_regression(
        processing_attempts(spark, data_dir, output_dir)
    )


def run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hourly metrics: messages consumed, files processed, failures, upload failures and processing time."""
    workspace = Workspace(spark, data_dir, output_dir)
    hourly_metrics = metrics.hourly_metrics(
        workspace.input("queue_messages"),
        read_logged_updates(spark, data_dir, output_dir),
    )
    return workspace.table("hourly_metrics").replace(hourly_metrics)


def duration_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a daily cumulative histogram of processing times for latency dashboards."""
    return metrics.daily_histogram(processing_attempts(spark, data_dir, output_dir))


def approx_latency_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate p50, p95 and p99 processing time in seconds, per day and outcome."""
    finished = processing_attempts(spark, data_dir, output_dir).filter(
        F.col("outcome") != "open"
    )
    return finished.groupBy(utc_day("ended_at").alias("day"), "outcome").agg(
        F.count("*").alias("attempts"), *metrics.quantiles("seconds", [50, 95, 99])
    )


def approx_distinct_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct documents processed per day and over a trailing seven-day window."""
    return metrics.estimate_distinct_documents(
        read_logged_updates(spark, data_dir, output_dir)
    )


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of stored page size per lane, for tuning chunk limits and lanes."""
    stored_pages = read_table(spark, data_dir, "chunk_pages")
    page_sizes = stored_pages.select(
        top_folder(F.col("doc_id")).alias("lane"),
        byte_length("page_bytes").alias("size"),
    )
    return page_sizes.groupBy("lane").agg(
        F.count("*").alias("pages"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        *metrics.quantiles("size", [50, 90, 99], suffix="_bytes"),
    )
