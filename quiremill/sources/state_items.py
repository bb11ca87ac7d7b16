"""Document state in the DynamoDB-style typed JSON of a key-value store export, such as {"attempts":{"N":"2"}}."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiremill.functions.times import parse_iso_time
from quiremill.operators.state import STATUSES, is_done

# Each field's type tag: S for a string, N for a number encoded as a string.
FIELD_TAGS = {
    "s3_key": "S",
    "status": "S",
    "attempts": "N",
    "pages_processed": "N",
    "total_pages": "N",
    "last_error": "S",
    "last_updated": "S",
}
ITEM_SCHEMA = ", ".join(
    f"{name} struct<{tag}: string>" for name, tag in FIELD_TAGS.items()
)


def to_items(state: DataFrame) -> DataFrame:
    """Convert state rows to items. Null fields become null structs, which are omitted from the JSON."""
    return state.select(
        *[
            F.when(
                F.col(name).isNotNull(), F.struct(F.col(name).cast("string").alias(tag))
            ).alias(name)
            for name, tag in FIELD_TAGS.items()
        ]
    )


def from_items(items: DataFrame) -> DataFrame:
    """Parse items into typed rows. `valid` requires a known status, a timestamp and, if done, a page count."""
    types = {"S": "string", "N": "long"}
    typed = items.select(
        *[
            F.col(name)[tag].try_cast(types[tag]).alias(name)
            for name, tag in FIELD_TAGS.items()
        ]
    )
    is_valid = (
        F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
        & F.col("last_updated").isNotNull()
        & (~is_done() | F.col("total_pages").isNotNull())
    )
    return typed.withColumn(
        "last_updated", parse_iso_time(F.col("last_updated"))
    ).withColumn("valid", is_valid)
