"""Jobs that process the bucket inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.functions.keys import deterministic_id
from quiremill.functions.times import utc_day
from quiremill.operators import listings, state
from quiremill.plans.state import get_unmerged_updates
from quiremill.session import materialize, run_concurrently
from quiremill.settings import DEFAULTS, Settings
from quiremill.sources import inventory
from quiremill.sources.lines import read_numbered_lines
from quiremill.sources.tables import read_table
from quiremill.workspace import Workspace


def import_inventory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `inventory_lines` table from the CSV files under `data_dir`.

    A file's listing date is the last YYYY-MM-DD in its path, falling back to its modification date.
    """
    path_date = F.regexp_extract(
        "file_name", r".*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1
    ).try_cast("date")
    listed_on = F.coalesce(path_date, utc_day("modified_at")).alias("listed_on")
    return read_numbered_lines(spark, data_dir, "*.{csv,csv.gz}").select(
        "file_name", "line_no", listed_on, "line"
    )


def read_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV listings into a table of distinct objects, partitioned by listing date.

    Invalid lines are quarantined with their file and line number. `copies` counts the lines that list an object.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    lines = workspace.input("inventory_lines")
    objects = (
        inventory.entries(lines)
        .groupBy("listed_on", "bucket", "object_key")
        .agg(F.count("*").alias("copies"))
    )
    written, _ = run_concurrently(
        spark,
        lambda: workspace.table("inventory").replace(
            objects, partition_by=["listed_on"]
        ),
        lambda: workspace.table("quarantine/inventory_lines").replace(
            inventory.get_invalid_lines(lines)
        ),
    )
    return written


def enqueue_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write work messages for the unfinished objects in the latest listing, batching keys up to the queue's limits.

    Keys too long to fit in a message are quarantined. Returns each message's position, key range and size.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    lines = workspace.input("inventory_lines")
    keys = materialize(
        state.unfinished(
            inventory.get_listed_keys(lines, settings), workspace.state.read()
        ),
        "unfinished",
    )
    fits_in_message = listings.fits_in_message(settings)
    messages, *_ = run_concurrently(
        spark,
        lambda: materialize(
            listings.work_messages(keys.filter(fits_in_message), settings),
            "work-messages",
        ),
        lambda: workspace.table("quarantine/oversize_keys").replace(
            keys.filter(~fits_in_message)
        ),
        lambda: workspace.table("quarantine/inventory_lines").replace(
            inventory.get_invalid_lines(lines)
        ),
    )
    dated_messages = messages.withColumn(
        "listed_on", lines.select(F.max("listed_on")).scalar()
    )
    workspace.work_outbox.append_new(
        dated_messages.withColumn("message_id", deterministic_id("listed_on", "body")),
        "message_id",
    )
    return messages.drop("body")


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects added or removed between consecutive listings, to drive incremental backfills."""
    lines = read_table(spark, data_dir, "inventory_lines")
    return listings.changes(inventory.entries(lines), lines)


def inventory_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report processing coverage of the input bucket's latest listing for each folder, at every depth."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    keys = inventory.get_listed_keys(workspace.input("inventory_lines"), settings)
    current_state = state.merge_statuses(
        workspace.state.read(), get_unmerged_updates(workspace)
    )
    return listings.folder_coverage(keys, current_state)
