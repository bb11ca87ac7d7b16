"""Object key and URI expressions. Keys are opaque strings and are never trimmed, case-folded or percent-decoded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_s3_scheme(uri: Column) -> Column:
    """Remove a single leading s3:// prefix."""
    return F.when(uri.startswith("s3://"), F.substr(uri, F.lit(6))).otherwise(uri)


def parse_uri(uri: Column) -> Column:
    """Split s3://bucket/key or bucket/key into a struct of `bucket` and `object_key` ('' if there is none)."""
    parts = F.split(strip_s3_scheme(uri), "/", 2)
    return F.struct(
        F.get(parts, 0).alias("bucket"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("object_key"),
    )


def source_uri(bucket: Column | str, key: Column) -> Column:
    """Build the canonical URI of an object. The bucket may be given as a name or as s3://name."""
    return F.concat(F.lit("s3://"), strip_s3_scheme(F.lit(bucket)), F.lit("/"), key)


def top_folder(key: Column) -> Column:
    """Return the prefix before the first slash, or '' if the key has no slash."""
    return F.when(key.contains("/"), F.substring_index(key, "/", 1)).otherwise("")


def folder_prefixes(key: Column) -> Column:
    """Return '' followed by every prefix of the key that ends in a slash, shortest first."""
    depths = F.sequence(F.lit(0), F.regexp_count(key, F.lit("/")))
    return F.transform(
        depths,
        lambda depth: F.when(depth == 0, "").otherwise(
            F.concat(
                F.call_function("substring_index", key, F.lit("/"), depth), F.lit("/")
            )
        ),
    )


def stem(key: Column) -> Column:
    """Return the key's basename with one trailing .pdf extension removed (case-insensitive)."""
    return F.regexp_replace(F.substring_index(key, "/", -1), r"(?i)\.pdf\z", "")


def text_key(key: Column) -> Column:
    """Return the object key for a document's extracted text."""
    return F.concat(F.lit("text/"), stem(key), F.lit(".txt"))


def meta_key(key: Column) -> Column:
    """Return the object key for a document's metadata record."""
    return F.concat(F.lit("meta/"), stem(key), F.lit(".json"))


def deterministic_id(*cols: Column | str) -> Column:
    """Hash the columns into an idempotency key, so that a rerun can identify records it has already sent."""
    serialized = F.to_json(
        F.struct(*cols),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return F.substring(F.sha2(serialized, 256), 1, 32)
