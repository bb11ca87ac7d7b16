"""Parsing for bucket inventories: dated `bucket,key` CSV listings, read as numbered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quiremill.functions.keys import strip_s3_scheme
from quiremill.functions.strict_json import is_blank
from quiremill.settings import Settings

HEADER = "bucket,key"
RECORD_SCHEMA = "bucket string, object_key string"

_BYTE_ORDER_MARK = "\ufeff"
_FIELD = r'("(?:[^"]++|"")*+"|[^",\r]*+)'


def parse_csv(record: Column, schema: str) -> Column:
    """Parse an RFC 4180 record into a struct. All fields are '' if it is malformed or has the wrong field count.

    Spark's CSV reader would repair stray and unclosed quotes, producing keys that are not in the inventory.
    """
    fields = StructType.fromDDL(schema)
    pattern = r"\A" + ",".join([_FIELD] * len(fields)) + r"\z"
    needs_regex = record.contains('"') | record.contains("\r")
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))

    def extract_field(position: int) -> Column:
        unquoted = F.regexp_replace(
            F.regexp_extract(record, pattern, position), r'(?s)\A"(.*)"\z', "$1"
        )
        return (
            F.when(needs_regex, F.replace(unquoted, F.lit('""'), F.lit('"')))
            .when(
                comma_count == len(fields) - 1,
                F.split_part(record, F.lit(","), F.lit(position)),
            )
            .otherwise("")
        )

    return F.struct(
        *[extract_field(position) for position in range(1, len(fields) + 1)]
    ).cast(fields)


def _parse_records(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    bom_length = line.startswith(_BYTE_ORDER_MARK).cast("int")
    cr_length = line.endswith("\r").cast("int")
    stripped = F.substring(
        line, 1 + bom_length, F.length(line) - bom_length - cr_length
    )
    record = F.col("record")
    data_lines = lines.select("*", F.explode(F.array(stripped)).alias("record")).filter(
        ~is_blank(record) & (record != HEADER)
    )
    records = data_lines.select(
        "*", F.inline(F.array(parse_csv(record, RECORD_SCHEMA)))
    )
    return records.withColumn(
        "valid", (F.col("bucket") != "") & (F.col("object_key") != "")
    )


def entries(lines: DataFrame) -> DataFrame:
    """Return `listed_on`, `bucket` and `object_key` for every valid line, including duplicates."""
    valid_records = _parse_records(lines).filter("valid")
    return valid_records.select(
        "listed_on", strip_s3_scheme(F.col("bucket")).alias("bucket"), "object_key"
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that don't parse into two non-empty fields, ignoring blank lines and headers."""
    return _parse_records(lines).filter(~F.col("valid")).select(*lines.columns)


def get_latest_listing(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("listed_on") == lines.select(F.max("listed_on")).scalar())


def get_listed_keys(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct keys in the latest listing that match the input bucket and key prefix, as `s3_key`."""
    in_scope = (F.col("bucket") == strip_s3_scheme(F.lit(settings.bucket))) & F.col(
        "object_key"
    ).startswith(settings.key_prefix)
    return (
        entries(get_latest_listing(lines))
        .filter(in_scope)
        .select(F.col("object_key").alias("s3_key"))
        .distinct()
    )
