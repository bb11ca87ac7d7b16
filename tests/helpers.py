"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from quiremill.sinks.tables import Table
from quiremill.sources.tables import SCHEMAS, table_path

START = dt.datetime(2025, 3, 10, tzinfo=dt.UTC)

_ATTRIBUTES_SCHEMA = "struct<approximate_receive_count: string, sent_timestamp: string, sender_id: string>"
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "attributes": pa.struct(
        dict.fromkeys(
            ["approximate_receive_count", "sent_timestamp", "sender_id"], pa.string()
        )
    ),
}


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def md5(data: bytes | str) -> str:
    return hashlib.md5(data.encode() if isinstance(data, str) else data).hexdigest()


def make_arrow_table(name: str, records: list[tuple]) -> pa.Table:
    columns = [
        column.split()
        for column in SCHEMAS[name]
        .replace(_ATTRIBUTES_SCHEMA, "attributes")
        .split(", ")
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given tables to `data_dir` and return its path. All other tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def rows(result: DataFrame | list[dict]) -> list[dict]:
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def column(result: DataFrame | list[dict], name: str) -> list:
    return sorted(row[name] for row in rows(result))


def read_output_rows(spark, output_dir, name: str) -> list[dict]:
    """Read an output table's rows as a downstream reader would see them."""
    return rows(Table(spark, f"{output_dir}/{name}").read())


def group_by_key(records: list[dict], key) -> dict:
    groups = defaultdict(list)
    for record in records:
        groups[key(record) if callable(key) else record[key]].append(record)
    return dict(groups)


def get_lane(key: str) -> str:
    return key.split("/")[0] if "/" in key else ""


def values(spark, inputs: list, column_fn, data_type: str = "string") -> list:
    """Apply a column function to each input and return the results."""
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return df.select(column_fn(df["value"])).toArrow().column(0).to_pylist()


def make_delivery(
    handle: str,
    keys: list[str],
    seconds: float = 0,
    receive_count: int = 1,
    message_id: str | None = None,
) -> tuple:
    attributes = {"approximate_receive_count": str(receive_count)}
    return (
        handle,
        message_id or f"m-{handle}",
        json.dumps({"s3_keys": keys}),
        attributes,
        at(seconds),
    )


def update(
    event_id: int,
    kind: str,
    seconds: float,
    key: str = "a",
    worker_id: int = 1,
    error: str = "",
) -> tuple:
    return event_id, key, kind, None, None, error, worker_id, at(seconds), at(event_id)


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def assert_dataframes_equal(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both results have the same columns and rows. Column order matters; row order does not."""

    def to_utc(value):
        return value.astimezone(dt.UTC) if isinstance(value, dt.datetime) else value

    def normalize_and_sort(records: list[dict]) -> list[list[tuple]]:
        normalized = [
            [(name, to_utc(value)) for name, value in row.items()] for row in records
        ]
        return sorted(
            normalized,
            key=lambda row: repr(
                [value for _, value in row if not isinstance(value, float)]
            ),
        )

    actual = normalize_and_sort(rows(actual))
    expected = normalize_and_sort(rows(expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == [
            (
                name,
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                ),
            )
            for name, value in expected_row
        ]
    assert len(actual) == len(expected)
