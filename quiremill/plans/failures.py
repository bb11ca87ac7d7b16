"""Jobs that analyze and model failures in the update log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.times import SECONDS_PER_DAY, add_seconds
from quiremill.operators import failures
from quiremill.operators.error_families import assign_families
from quiremill.session import materialize
from quiremill.workspace import Workspace, read_logged_updates

RECENT_DAYS = 7


def _recent_cutoff(events: DataFrame) -> Column:
    return events.select(
        add_seconds(F.max("event_time"), -RECENT_DAYS * SECONDS_PER_DAY)
    ).scalar()


def failure_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count failures and affected documents by cause (the error message with keys and numbers removed)."""
    events = read_logged_updates(spark, data_dir, output_dir)
    return failures.count_failures(
        failures.distinct_failures(events, failures.extract_cause("error")), "cause"
    )


def cluster_error_texts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster similar error messages into families to detect new failure types without a list of known errors.

    Writes each failure's family assignment. Returns one row per family with its template, counts and timestamps.
    `is_new` is true if the family first appeared in the last seven days of the log.
    """
    events = read_logged_updates(spark, data_dir, output_dir)
    assignments = assign_families(failures.distinct_failures(events, "error"))
    assignments = (
        Workspace(spark, data_dir, output_dir)
        .table("failure_families")
        .replace(assignments)
    )
    families = failures.count_failures(assignments, "family_id", "template")
    return families.withColumn("is_new", F.col("first_seen") >= _recent_cutoff(events))


def predict_retry_success(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict retry success so that documents unlikely to recover can be sent to the dead-letter queue early.

    The model is trained on labels available seven days before the end of the log and saved for later scoring.
    Returns each failure since that cutoff with its retry success `probability` and, where known, its `label`.
    """
    events = read_logged_updates(spark, data_dir, output_dir)
    examples = failures.labelled_failures(events).withColumn(
        "cutoff", _recent_cutoff(events)
    )
    examples = materialize(examples, "labelled-failures")
    model = failures.train_retry_model(
        examples.filter(F.col("labelled_at") < F.col("cutoff"))
    )
    model = Workspace(spark, data_dir, output_dir).table("retry_model").replace(model)
    scored = failures.score_failures(
        examples.filter(F.col("event_time") >= F.col("cutoff")), model
    )
    return scored.select("event_id", "s3_key", "label", "probability")
