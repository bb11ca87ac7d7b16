"""Read text files as numbered lines, the format used for inventories and manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.operators.ordered import with_window_measures, sum_before
from quiremill.session import materialize


def read_numbered_lines(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively read matching files as rows of `file_name`, `line_no` (1-based), `line` and `modified_at`.

    LF is the only line separator. Large files are read in splits, and each split is numbered by a separate task.
    """
    text = spark.read.text(
        str(directory), lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    lines = text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("turn"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    numbered = with_window_measures(
        materialize(lines, "lines"),
        ["file_name"],
        ["split", "turn"],
        F.col("split"),
        before=sum_before(F.lit(1)),
    )
    return numbered.select(
        "file_name", (F.col("before") + 1).alias("line_no"), "line", "modified_at"
    )
