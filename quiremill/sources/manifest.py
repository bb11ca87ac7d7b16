"""Page manifests: JSON Lines records with `s3_key`, `page` (1-based) and `ts`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiremill.functions.strict_json import (
    as_non_empty_string,
    as_integer_text,
    as_string,
    is_blank,
    json_object,
    with_json_fields,
)
from quiremill.functions.times import format_iso_time, parse_iso_time

ENTRY_FIELDS = ("s3_key", "page", "ts")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank `line` into typed fields and a `valid` flag. The fields are null for invalid lines."""
    parsed = with_json_fields(
        lines.filter(~is_blank(F.col("line"))), "line", ENTRY_FIELDS
    )
    typed_fields = F.struct(
        as_non_empty_string(F.col("json.s3_key")),
        as_integer_text(F.col("json.page")).try_cast("long"),
        parse_iso_time(as_string(F.col("json.ts"))),
    )
    entries = parsed.select(
        *lines.columns, F.inline(F.array(typed_fields)).alias(*ENTRY_FIELDS)
    )
    is_valid = (
        F.col("s3_key").isNotNull()
        & F.col("page").isNotNull()
        & (F.col("page") >= 1)
        & F.col("ts").isNotNull()
    )
    return entries.select(
        *lines.columns,
        is_valid.alias("valid"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in ENTRY_FIELDS],
    )


def listed_pages(lines: DataFrame) -> DataFrame:
    """Return valid entries as `doc_id` and `page_number` (0-based, as in chunks), including duplicates."""
    valid_entries = parse_lines(lines).filter("valid")
    return valid_entries.select(
        F.col("s3_key").alias("doc_id"), (F.col("page") - 1).alias("page_number")
    )


def build_missing_lines(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Build a manifest `line` for each stored page with no valid entry, timestamped with its earliest write."""
    join_keys = ["doc_id", "page_number"]
    stored = (
        pages.filter(F.col("page_number") >= 0)
        .groupBy(*join_keys)
        .agg(F.min("written_at").alias("ts"))
    )
    line = json_object(
        s3_key=F.col("doc_id"), page=F.col("page_number") + 1, ts=format_iso_time("ts")
    )
    return stored.join(listed_pages(lines).distinct(), join_keys, "left_anti").select(
        line.alias("line")
    )
