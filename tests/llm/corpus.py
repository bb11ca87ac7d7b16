"""Small synthetic test corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import make_arrow_table, rows

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = [
    "decision",
    "text_hash",
    "hash",
    "count",
    "place",
    "cell",
    "fitted",
    "start",
    "slot",
    "lines",
    "key",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 3_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}é" for _ in range(num_words))


def lines(seed: int, num_lines: int) -> list[str]:
    return [generate_text(seed * 10_000 + i, 8) for i in range(num_lines)]


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows with null, empty, blank, long and oddly spaced texts, null IDs, and duplicate IDs and rows."""
    duplicate_row_text = "\n".join(lines(901, 12))
    shared_text = "\n".join(lines(902, 12))
    return [
        (9_000, None),
        (9_001, ""),
        (9_002, " \n\t\x0b\x0c\r\n "),
        (9_003, "One"),
        (
            9_004,
            "ÉCOLE\xa0Two\u2003WORDS\x1f\0 😀\r\n<|endoftext|>  it's \n\n  the end \n",
        ),
        (9_005, generate_text(903, 30_000)),
        (9_006, "ha " * 700),
        (9_007, duplicate_row_text),
        (9_007, duplicate_row_text),
        (9_008, generate_text(904, 80)),
        (9_008, shared_text),
        (None, shared_text),
        (None, generate_text(905, 80)),
        (-5, "-" * 1_000),
    ]


def make_documents_df(
    spark, documents: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, coalesced to three partitions. Some languages and sources are null."""
    records = [
        (
            doc_id,
            text,
            ["en", "fr", None][len(text or "") % 3],
            ["web", None][(doc_id or 0) % 2],
            len(text or ""),
        )
        for doc_id, text in documents
    ]
    df = spark.createDataFrame(make_arrow_table("documents", records)).coalesce(3)
    return (
        df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


def table(spark, schema: dict[str, pa.DataType], records: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in records], pa.schema(schema)
        )
    )


def to_multiset(result: DataFrame | list[dict], *columns: str) -> Counter:
    """Count the value tuples in the given columns, for order-independent comparison."""
    return Counter(tuple(row[name] for name in columns) for row in rows(result))


def assert_conflicting_columns_preserved(result: list[dict]) -> None:
    assert result and all(
        row[name] == "mine" for row in result for name in CONFLICTING_COLUMNS
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
