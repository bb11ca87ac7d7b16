"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row no matter how often `body` references it.

    The optimizer may inline a named column at every reference, even inside a lambda that runs once per element.
    It never inlines a lambda's argument.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    # Literal replacements and a single-character split are several times faster than a regular expression.
    for whitespace in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def has_word(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\x0b\x0c\r")) != ""


def replace_spans(
    content: Column, spans: Column, replacement: bytes = b"", unit: int = 1
) -> Column:
    """Replace each span of the binary `content` with `replacement`.

    `spans` must be sorted, disjoint [start, end) ranges, with offsets in units of `unit` bytes.
    """

    def join_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            length = F.coalesce(unit * (end - start), F.length(data))
            return F.substring(data, unit * start + 1, length).cast("string")

        # `array_join` only accepts strings, and casting preserves the underlying bytes.
        gaps = F.zip_with(F.array_prepend(spans["end"], 0), spans["start"], extract_gap)
        return F.call_function(
            "array_join", gaps, F.lit(replacement).cast("string")
        ).cast("binary")

    return let(content, join_gaps)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
