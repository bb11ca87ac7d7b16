"""Parse and validate raw queue deliveries and extract the requested document keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiremill.functions.keys import parse_uri, source_uri
from quiremill.functions.payloads import byte_length
from quiremill.functions.strict_json import (
    as_non_empty_string,
    as_integer_text,
    as_string,
    as_string_array,
    exceeds_parser_limits,
    first_truthy,
    is_blank,
    with_json_fields,
)
from quiremill.settings import Settings

# Message body fields that can contain document keys, in order of precedence.
KEY_FIELDS = ("s3_keys", "s3_key", "key", "s3Uri", "s3_uri")
URI_FIELDS = ("s3Uri", "s3_uri")

# Processing order of requests for the same document.
REQUEST_ORDER = ("received_at", "message_id", "receipt_handle", "pos")


def _parse_digits(text: Column, max_digits: int) -> Column:
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def _reported_receive_count() -> Column:
    return _parse_digits(F.col("attributes.approximate_receive_count"), 9)


def receive_count() -> Column:
    """Return the message's receive count, defaulting to 1 if the attribute is missing or invalid."""
    return (
        F.coalesce(_reported_receive_count(), F.lit(1))
        .cast("int")
        .alias("receive_count")
    )


def sent_millis() -> Column:
    """Return the sent timestamp in epoch milliseconds, or null if the attribute is missing or invalid."""
    return _parse_digits(F.col("attributes.sent_timestamp"), 13)


def deduplicate_deliveries(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by `receipt_handle`. Rows sharing a handle are identical, so they are combined map-side."""
    return messages.select("receipt_handle", *columns).distinct()


def with_keys(
    df: DataFrame, fields: Sequence[str] = KEY_FIELDS, also: Sequence[str] = ()
) -> DataFrame:
    """Add the `keys` parsed from each `body`, and a `malformed` flag if none can be extracted.

    For a JSON object, keys come from the first truthy field in `fields`, which must be a string or an array of
    strings. Non-blank text that isn't JSON is treated as a single key. JSON that exceeds the parser limits is
    flagged as malformed so that it is quarantined. Fields in `also` are parsed into the `json` column as well.
    """
    parsed = with_json_fields(df, "body", [*fields, *also])
    parsed = parsed.withColumn(
        "_named", first_truthy(*[F.col("json")[name] for name in fields])
    )
    is_plain_text = (
        ~F.col("is_json")
        & ~is_blank(F.col("body"))
        & ~exceeds_parser_limits(F.col("body"))
    )
    raw_keys = F.when(is_plain_text, F.array("body")).otherwise(
        as_string_array(F.col("_named"))
    )
    extracted = parsed.select("*", F.explode(F.array(raw_keys)).alias("keys"))
    is_malformed = F.coalesce(F.exists("keys", F.isnull), F.lit(True))
    keys = F.when(is_malformed, F.array()).otherwise(F.col("keys"))
    return extracted.withColumns({"keys": keys, "malformed": is_malformed}).drop(
        "_named"
    )


def decode_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate deliveries and add `receive_count`, `keys` and `malformed`."""
    deliveries = deduplicate_deliveries(
        messages, "message_id", "body", "received_at", receive_count()
    )
    return with_keys(deliveries).drop("is_json", "json")


def explode_keys(deliveries: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Explode `keys` into `pos` and `s3_key`. With `keep_malformed`, malformed deliveries get nulls for both."""
    explode_fn = F.posexplode_outer if keep_malformed else F.posexplode
    return deliveries.select("*", explode_fn("keys").alias("pos", "s3_key")).drop(
        "keys", "body"
    )


def requested_keys(deliveries: DataFrame) -> DataFrame:
    return explode_keys(deliveries).select("s3_key").distinct()


def requests_per_key(deliveries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per key with its `first` request, its number of `occurrences` and any `extra_aggs`."""
    first_request = F.min(F.struct(*REQUEST_ORDER)).alias("first")
    return (
        explode_keys(deliveries)
        .groupBy("s3_key")
        .agg(first_request, F.count("*").alias("occurrences"), *extra_aggs)
    )


def validate_messages(messages: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate deliveries and add `body_bytes` and `problems`, the list of failed format and limit checks."""
    decoded = with_keys(messages.distinct())
    body_bytes = F.coalesce(byte_length("body"), F.lit(0))
    checks = {
        "malformed": F.col("malformed"),
        "broken_json": F.col("body").startswith("{") & ~F.col("is_json"),
        "oversize": body_bytes > settings.max_body_bytes,
        "too_many_keys": F.size("keys") > settings.max_message_keys,
        "repeated_key": F.size(F.array_distinct("keys")) < F.size("keys"),
        "bad_count": F.col("attributes.approximate_receive_count").isNotNull()
        & _reported_receive_count().isNull(),
    }
    problems = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    return decoded.select(
        *messages.columns, body_bytes.alias("body_bytes"), problems.alias("problems")
    )


def extract_object_uris(messages: DataFrame) -> DataFrame:
    """Return the `uri`, bucket, object key and canonical URI for each delivery that references an object by URI."""
    parsed = with_json_fields(
        messages.select("receipt_handle", "body"), "body", URI_FIELDS
    )
    uri = F.coalesce(*[as_non_empty_string(F.col("json")[name]) for name in URI_FIELDS])
    uri_deliveries = deduplicate_deliveries(
        parsed.filter(uri.isNotNull()), uri.alias("uri")
    )
    parts = parse_uri(F.col("uri"))
    return uri_deliveries.select(
        "*",
        parts["bucket"].alias("bucket"),
        parts["object_key"].alias("object_key"),
        source_uri(parts["bucket"], parts["object_key"]).alias("source_uri"),
    )


def upload_jobs(messages: DataFrame) -> DataFrame:
    """Return `job_id`, `message_id` and `keys` for upload job messages. Job ids 7 and "7" are treated as equal."""
    decoded = with_keys(
        messages.select("message_id", "body").distinct(), also=["job_id"]
    )
    job_id = F.coalesce(
        as_non_empty_string(F.col("json.job_id")), as_integer_text(F.col("json.job_id"))
    )
    return decoded.filter(~F.col("malformed") & job_id.isNotNull()).select(
        job_id.alias("job_id"), "message_id", "keys"
    )


def with_chunk_key(messages: DataFrame) -> DataFrame:
    """Add the `chunk_key` parsed from the `body` of each downstream queue message, or null if there is none."""
    parsed = with_json_fields(messages, "body", ["s3_key"])
    return parsed.select(
        *messages.columns, as_string(F.col("json.s3_key")).alias("chunk_key")
    )
