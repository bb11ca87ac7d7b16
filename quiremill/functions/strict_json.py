"""Strict (RFC 8259), type-preserving JSON parsing that runs entirely in the JVM.

`from_json` alone is too permissive for message bodies: it ignores trailing content after the first value, and it
doesn't distinguish the number 0 from the string "0". Two preprocessing steps address this:

* every string is prefixed with a one-letter tag, so a parsed value has the tag if and only if it was a string;
* the text is wrapped in a two-element array, followed by its own digest as a sentinel,
  which the parser reaches only if the text is exactly one value.

`with_json_fields` produces these tagged values, and the `as_*` functions decode them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAG = "s"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
# Limits of Spark's JSON parser. The depth excludes the two nesting levels that `_parse_pair` adds.
_MAX_DEPTH = 998
_MAX_NUMBER_CHARS = 1_000
_MAX_NAME_CHARS = 50_000


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty, or contains only spaces, tabs, CR and LF."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def exceeds_parser_limits(text: Column) -> Column:
    """Check whether the text may be JSON that exceeds the parser's depth, number length or field name length limit."""
    structure = F.regexp_replace(text, r'(?s)"(?:[^"\\]++|\\.)*+("?)', '"$1')
    n_open, n_close = (
        F.regexp_count(structure, F.lit(brackets)) for brackets in (r"[\[{]", r"[\]}]")
    )
    maybe_json = (n_open == n_close) & structure.rlike(
        r'\A(?:[-+\[\]{}:,.0-9eE \t\r\n]++|""|true|false|null)*+\z'
    )
    has_long_string = F.exists(
        F.regexp_extract_all(text, F.lit(_STRING_TOKEN)),
        lambda s: F.length(s) >= _MAX_NAME_CHARS,
    )
    has_long_number = structure.rlike(
        f"(?<![-+.0-9eE])[-+.0-9eE]{{{_MAX_NUMBER_CHARS}}}"
    )
    may_exceed_limits = (n_open > _MAX_DEPTH) | has_long_number | has_long_string
    return (F.octet_length(text) > _MAX_DEPTH) & maybe_json & may_exceed_limits


def _struct_schema(field_names: Sequence[str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{name}`: string" for name in [*field_names, "_seal"])
        + ">"
    )


def _parse_pair(first: Column, second: Column, element_type: str) -> Column:
    """Parse two JSON texts into the array `pair`. The corrupt record field `flawed` is set on a parse error."""
    wrapped = F.concat(F.lit('{"pair":['), first, F.lit(","), second, F.lit("]}"))
    return F.from_json(
        wrapped, f"pair array<{element_type}>, flawed string", _STRICT_JSON_OPTIONS
    )


def with_json_fields(
    df: DataFrame, json_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Add `is_json` (whether the text is exactly one valid JSON value) and `json`, a struct of tagged top-level fields.

    Field names are case-sensitive, and duplicate keys resolve to the last value. Missing and null fields are
    returned as null, and all fields are null if the text isn't a JSON object.
    """
    text = F.col(json_col)
    sentinel = F.md5(text)
    tagged = F.regexp_replace(text, _STRING_TOKEN, f'"{_TAG}$1')
    object_schema = _struct_schema([_TAG + name for name in field_names])
    parsed_object = _parse_pair(
        tagged, F.concat(F.lit('{"_seal":"'), sentinel, F.lit('"}')), object_schema
    )
    parsed_non_object = _parse_pair(
        tagged, F.concat(F.lit('"'), sentinel, F.lit('"')), "string"
    )
    starts_with_brace = text.rlike(r"\A[ \t\r\n]*+\{")
    parsed = F.struct(
        F.when(starts_with_brace, parsed_object),
        F.when(~starts_with_brace, parsed_non_object),
        sentinel,
    )
    # Use a generator so the text is parsed only once, however many downstream filters reference its fields.
    parsed_df = df.select(
        "*", F.inline(F.array(parsed)).alias("_object", "_other", "_seal")
    )

    is_valid_object = F.col("_object.flawed").isNull() & (
        F.get("_object.pair", 1)["_seal"] == F.col("_seal")
    )
    is_valid_non_object = F.col("_other.flawed").isNull() & (
        F.get("_other.pair", 1) == F.col("_seal")
    )
    fields = F.get("_object.pair", 0).cast(_struct_schema(field_names))
    return parsed_df.select(
        *df.columns,
        F.coalesce(is_valid_object, is_valid_non_object, F.lit(False)).alias("is_json"),
        F.when(is_valid_object, fields).alias("json"),
    )


def as_string(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other value."""
    return F.when(value.startswith(_TAG), F.substr(value, F.lit(2)))


def as_non_empty_string(value: Column) -> Column:
    """Return the contents of a non-empty JSON string, or null for any other value."""
    return F.when(value != _TAG, as_string(value))


def as_integer_text(value: Column) -> Column:
    """Return a JSON integer of any size as a decimal string, or null for any other value."""
    return F.when(value.rlike(r"\A-?[0-9]++\z"), value)


def as_string_array(value: Column) -> Column:
    """Decode a JSON array, mapping non-string elements to null. Wrap a single string in an array; else return null."""
    return F.when(value.startswith(_TAG), F.array(as_string(value))).when(
        value.startswith("["),
        F.transform(F.from_json(value, "array<string>"), as_string),
    )


def first_truthy(*values: Column) -> Column:
    """Return the first value that isn't null, false, zero, "", [] or {}."""
    falsy_values = ("false", "0", "0.0", "-0.0", _TAG, "[]", "{}")
    return F.coalesce(*[F.when(~value.isin(*falsy_values), value) for value in values])


def json_object(**fields: Column) -> Column:
    """Serialize fields as a compact JSON object, omitting nulls and leaving non-ASCII characters unescaped."""
    return F.to_json(
        F.struct(*[value.alias(name) for name, value in fields.items()]),
        {"ignoreNullFields": "true"},
    )
