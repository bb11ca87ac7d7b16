"""Jobs that import, update and reconcile the page manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.operators.audits import compare_with_manifest
from quiremill.session import materialize
from quiremill.settings import DEFAULTS, Settings
from quiremill.sources import manifest
from quiremill.sources.lines import read_numbered_lines
from quiremill.sources.tables import read_table
from quiremill.workspace import Workspace


def import_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `manifest_lines` table from the files under `data_dir`."""
    return read_numbered_lines(spark, data_dir, "*").drop("modified_at")


def read_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse non-blank manifest lines into typed entries and quarantine invalid lines with their raw text."""
    parsed = manifest.parse_lines(read_table(spark, data_dir, "manifest_lines"))
    parsed = materialize(
        parsed.withColumn("line", F.when(~F.col("valid"), F.col("line"))),
        "manifest-entries",
    )
    invalid_lines = parsed.filter(~F.col("valid")).select(
        "file_name", "line_no", "line"
    )
    Workspace(spark, data_dir, output_dir).table("quarantine/manifest_lines").replace(
        invalid_lines
    )
    return parsed.drop("line")


def append_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append a line for each stored page that is missing from the manifest.

    The workspace's manifest is initialized from the input lines. New lines are written to new files to avoid a
    read-modify-write cycle. Returns each listed page with its entry count and earliest timestamp.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings)
    manifest_table = workspace.table("manifest", "line string", format="text")
    if not manifest_table.latest():
        manifest_table.append(
            workspace.input("manifest_lines").sortWithinPartitions(
                "file_name", "line_no"
            ),
            batch="given",
        )
    manifest_table.append(
        manifest.build_missing_lines(manifest_table.read(), workspace.chunks.pages())
    )
    return (
        manifest.parse_lines(manifest_table.read())
        .filter("valid")
        .groupBy("s3_key", "page")
        .agg(F.count("*").alias("entries"), F.min("ts").alias("first_ts"))
    )


def reconcile_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each document's manifest entries with its stored pages and report pages missing from either side."""
    workspace = Workspace(spark, data_dir, output_dir, settings)
    manifest_pages = manifest.listed_pages(workspace.input("manifest_lines"))
    return compare_with_manifest(manifest_pages, workspace.chunks.pages())
