"""Bucket listing operators: change detection, processing coverage and batching keys into work messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.functions.keys import folder_prefixes, top_folder
from quiremill.functions.payloads import byte_length
from quiremill.operators.joins import lookup_join
from quiremill.operators.packing import StayWithinLimits, pack_bins
from quiremill.operators.routing import work_message_body
from quiremill.operators.state import STATUSES, is_done
from quiremill.session import materialize
from quiremill.settings import Settings

# Each key's size includes a comma, so subtract one for the last key, which has none.
_ENVELOPE_BYTES = len('{"s3_keys":[]}') - len(",")


def changes(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the objects 'added' or 'removed' in each listing relative to the previous one.

    Each entry emits a marker for its own listing and for the next, so one aggregation diffs all consecutive listings.
    """
    # An unpartitioned window is safe here because there is only one row per listing.
    date_window = Window.orderBy("listed_on")
    listing_dates = (
        listings.select("listed_on")
        .distinct()
        .select(
            "listed_on",
            F.when(F.row_number().over(date_window) > 1, F.col("listed_on")).alias(
                "own"
            ),
            F.lead("listed_on").over(date_window).alias("next"),
        )
    )
    presence_markers = F.stack(
        F.lit(2), "own", F.lit(True), "next", F.lit(False)
    ).alias("listed_on", "present")
    return (
        lookup_join(entries, materialize(listing_dates, "listings"), "listed_on")
        .select("bucket", "object_key", presence_markers)
        .filter(F.col("listed_on").isNotNull())
        .groupBy("listed_on", "bucket", "object_key")
        .agg(
            F.when(F.min("present"), "added")
            .when(~F.max("present"), "removed")
            .alias("change")
        )
        .filter(F.col("change").isNotNull())
    )


def sum_done_pages() -> Column:
    """Sum `total_pages` over done documents, returning 0 instead of null."""
    return F.coalesce(F.sum(F.when(is_done(), F.col("total_pages"))), F.lit(0)).alias(
        "pages"
    )


def folder_coverage(keys: DataFrame, state: DataFrame) -> DataFrame:
    """Count objects by status and sum the pages of done documents for every folder prefix at every depth."""
    status_counts = {
        status: F.count_if(F.col("status") == status) for status in STATUSES
    }
    return (
        keys.join(state, "s3_key", "left")
        .select(
            "status",
            "total_pages",
            F.posexplode(folder_prefixes(F.col("s3_key"))).alias("depth", "prefix"),
        )
        .groupBy("prefix", "depth")
        .agg(
            F.count("*").alias("objects"),
            *[
                status_counts[status].alias(f"n_{status}")
                for status in ("done", "failed", "processing")
            ],
            (F.count("*") - sum(status_counts.values())).alias("n_other"),
            sum_done_pages(),
        )
    )


def _key_bytes() -> Column:
    """Return the bytes a key adds to a message body: its JSON-encoded string plus a comma."""
    return byte_length(F.to_json(F.array("s3_key"))) - len("[]") + len(",")


def fits_in_message(settings: Settings) -> Column:
    return _key_bytes() + _ENVELOPE_BYTES <= settings.max_body_bytes


def work_messages(keys: DataFrame, settings: Settings) -> DataFrame:
    """Batch distinct keys into messages per top-level folder, in key order and within the queue's limits."""
    sized_keys = keys.select(
        "s3_key",
        top_folder(F.col("s3_key")).alias("lane"),
        _key_bytes().alias("key_bytes"),
    )
    packing_rule = StayWithinLimits(
        settings.max_body_bytes - _ENVELOPE_BYTES, settings.max_message_keys
    )
    messages = (
        pack_bins(sized_keys, ["s3_key"], "key_bytes", packing_rule)
        .groupBy("lane", F.col("bin_no").alias("message_no"))
        .agg(
            F.count("*").alias("n_keys"),
            F.min("s3_key").alias("first_key"),
            F.max("s3_key").alias("last_key"),
            work_message_body(F.sort_array(F.collect_list("s3_key"))),
        )
    )
    return messages.withColumn("body_bytes", byte_length("body"))
