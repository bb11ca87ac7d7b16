"""Tests for column functions and message decoding. Message bodies are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from quiremill.functions import keys, times
from quiremill.functions.strict_json import as_string, with_json_fields
from quiremill.operators.messages import with_keys
from quiremill.sources.inventory import RECORD_SCHEMA, parse_csv
from tests.helpers import rows, values

VALID_BODY_CASES = {
    '{"s3_keys":["a","b"]}': ["a", "b"],
    '{"s3_key":"c"}': ["c"],
    '{"s3_keys":[],"key":"d"}': ["d"],
    '{"s3_keys":null,"s3Uri":"e"}': ["e"],
    '{"s3_keys":"one"}': ["one"],
    '{"s3_keys":["k"],"s3_key":"z"}': ["k"],
    '{"s3_key":"","key":"","s3_uri":"u"}': ["u"],
    '{"s3_key":0,"key":"g"}': ["g"],
    '{"s3_key":-0.0e5,"key":"g"}': ["g"],
    '{"s3_key":"0","key":"g"}': ["0"],
    '{"s3_key":"[]","key":"g"}': ["[]"],
    '{"s3_key":"[\\"a\\"]"}': ['["a"]'],
    '{"s3_keys":["m","m",""]}': ["m", "m", ""],
    '{"s3_key":"p","s3_key":"q"}': ["q"],
    '{"s3_key":"p","s3_key":null,"key":"r"}': ["r"],
    '{"\\u006bey":"caf\\u00e9 \\ud83d\\udcce $1"}': ["café 📎 $1"],
    ' {"key":"sp ace"} ': ["sp ace"],
    "raw.pdf": ["raw.pdf"],
    "2025/raw.pdf": ["2025/raw.pdf"],
    "{bad": ["{bad"],
    "[" * 1_100: ["[" * 1_100],
    '{"key":"a"}]': ['{"key":"a"}]'],
    '1],"pair":[1': ['1],"pair":[1'],
    '{"key":"a"},{"key":"b"}': ['{"key":"a"},{"key":"b"}'],
    '"' + '\\"' * 100_000: ['"' + '\\"' * 100_000],
}
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    '["x"]',
    '"str"',
    "12",
    "null",
    '{"zzz":1}',
    '{"a":{"key":"n"}}',
    '{"s3_keys":[]}',
]
MALFORMED_BODIES += [
    '{"failed_keys":["a"]}',
    '{"s3_keys":["a",null]}',
    '{"s3_key":1e400,"key":"a"}',
    '{"KEY":"a"}',
]
# Valid JSON that exceeds the parser's limits.
MALFORMED_BODIES += [
    f'{{"key":"a",{rest}}}'
    for rest in ('"n":' + "[" * 1_100 + "]" * 1_100, '"n":' + "1" * 1_100)
]
MALFORMED_BODIES += ['{"key":"a","' + "n" * 60_000 + '":1}']


def assert_function_results(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, values(spark, list(cases), function, data_type))) == cases


def utc_datetime(*fields: int) -> dt.datetime:
    return dt.datetime(*fields, tzinfo=dt.UTC)


def test_with_keys_extracts_keys_and_flags_malformed_bodies(spark):
    expected = VALID_BODY_CASES | dict.fromkeys(MALFORMED_BODIES, [])
    decoded = rows(
        with_keys(spark.createDataFrame([(body,) for body in expected], "body string"))
    )
    assert {row["body"]: row["keys"] for row in decoded} == expected
    assert {row["body"] for row in decoded if row["malformed"]} == set(MALFORMED_BODIES)


def test_strict_json_matches_stdlib_on_fuzzed_input(spark):
    rng, texts = random.Random(3), set()
    seeds = [
        '{"key": "a\\"b", "n": [1.5e3, true, {"key": null}], "key": "\\u00e9"}',
        '[0, "x"]',
        '{"key": -10}',
        '"s"',
    ]
    while len(texts) < 5_000:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            inserted = rng.choice([*"{}[],:\"\\' \t\f01e.-+/ks", ""])
            text = text[:position] + inserted + text[position + rng.randint(0, 2) :]
        texts.add(text)

    def parse_with_stdlib(text: str) -> tuple:
        try:
            value = json.loads(text)
        except ValueError:
            return False, None
        key = value.get("key") if isinstance(value, dict) else None
        return True, key if isinstance(key, str) else None

    parsed_df = with_json_fields(
        spark.createDataFrame([(text,) for text in texts], ["text"]), "text", ["key"]
    )
    actual = parsed_df.select(
        "text", "is_json", as_string(parsed_df["json.key"])
    ).collect()
    assert {text: (is_json, key) for text, is_json, key in actual} == {
        text: parse_with_stdlib(text) for text in texts
    }


def test_parse_uri_splits_bucket_and_key(spark):
    cases = {
        "s3://b/k/x.pdf": ("b", "k/x.pdf"),
        "b/k": ("b", "k"),
        "b": ("b", ""),
        "s3://b": ("b", ""),
    }
    cases |= {
        "s3://b/": ("b", ""),
        "": ("", ""),
        "S3://b/k": ("S3:", "/b/k"),
        "s3://s3://k": ("s3:", "/k"),
    }
    assert_function_results(
        spark,
        keys.parse_uri,
        {
            uri: dict(bucket=bucket, object_key=key)
            for uri, (bucket, key) in cases.items()
        },
    )


@pytest.mark.parametrize("bucket", ["b", "s3://b"])
def test_source_uri_does_not_duplicate_scheme(spark, bucket):
    assert_function_results(
        spark, lambda key: keys.source_uri(bucket, key), {"k": "s3://b/k"}
    )


def test_extracts_top_folder_prefixes_and_stem(spark):
    assert_function_results(spark, keys.top_folder, {"a/b/c": "a", "a": "", "/a": ""})
    assert_function_results(
        spark,
        keys.folder_prefixes,
        {"a": [""], "a/b/": ["", "a/", "a/b/"], "//a": ["", "/", "//"]},
    )
    assert_function_results(
        spark,
        keys.stem,
        {
            "x/a.PdF": "a",
            "a.pdf.pdf": "a.pdf",
            "a.pdf\n": "a.pdf\n",
            "x/": "",
            "apdf": "apdf",
        },
    )


def test_iso_timestamps_parse_strictly_and_round_trip(spark):
    valid = {
        "2025-03-09T02:30:00Z": utc_datetime(2025, 3, 9, 2, 30),
        "1969-12-31T23:59:59.000001Z": utc_datetime(1969, 12, 31, 23, 59, 59, 1),
    }
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-03-09T02:30:60Z",
        "2025-03-09 02:30:00Z",
        "2025-03-09T02:30:00",
        "",
        None,
    ]
    assert_function_results(spark, times.parse_iso_time, valid | dict.fromkeys(invalid))
    assert_function_results(
        spark,
        times.format_iso_time,
        {time: text for text, time in valid.items()} | {None: None},
        "timestamp",
    )


def test_weeks_start_on_monday_in_utc(spark):
    cases = {
        utc_datetime(2025, 3, 10): dt.date(2025, 3, 10),
        utc_datetime(2025, 3, 9, 23, 59, 59, 999_999): dt.date(2025, 3, 3),
    }
    assert_function_results(spark, times.utc_week, cases, "timestamp")


def test_parse_pdf_date(spark):
    valid = {
        "D:20250305062638Z": utc_datetime(2025, 3, 5, 6, 26, 38),
        "D:20250305062638+02'00'": utc_datetime(2025, 3, 5, 4, 26, 38),
        "D:20250305232638-03'30": utc_datetime(2025, 3, 6, 2, 56, 38),
        "D:202503": utc_datetime(2025, 3, 1),
        "D:2025": utc_datetime(2025, 1, 1),
    }
    invalid = [
        "D:20251305",
        "D:20250",
        "20250305",
        "D:20250305062638+25'00'",
        "D:0000",
        "March",
        "",
        None,
    ]
    assert_function_results(spark, times.parse_pdf_date, valid | dict.fromkeys(invalid))


def test_parse_csv_handles_valid_and_malformed_lines(spark):
    valid = {
        "b,k": ("b", "k"),
        '"b","k,""x"""': ("b", 'k,"x"'),
        " b, k\\": (" b", " k\\"),
        '"""",k': ('"', "k"),
    }
    malformed = ["b", "b,k,x", 'b,"k', 'b,k"', 'b,"k"x', '"b,k"', "b,k\rx"]
    cases = valid | dict.fromkeys(malformed, ("", ""))
    expected = {
        line: dict(bucket=bucket, object_key=key)
        for line, (bucket, key) in cases.items()
    }
    assert_function_results(
        spark, lambda line: parse_csv(line, RECORD_SCHEMA), expected
    )
