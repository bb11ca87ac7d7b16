from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quiremill.llm import bloom_cascade, queries
from quiremill.llm.bloom_cascade import build_cascade
from quiremill.llm.url_filter import classify_urls, create_rule_table
from tests.helpers import assert_dataframes_equal, column
from tests.llm.corpus import to_multiset, get_executed_plan, table

RULE_COLUMNS = dict.fromkeys(["verdict", "host", "path"], pa.string())


def make_pages_df(spark, urls: list[str | None]):
    return table(spark, {"url": pa.string()}, [(url,) for url in urls])


def test_sample_pages_match_reference_without_join(spark, given_dir, stated):
    classified_df = queries.url_verdicts(spark, given_dir)
    assert_dataframes_equal(classified_df, stated("url_verdicts"))
    assert not any(
        term in get_executed_plan(classified_df)
        for term in ("Join", "Exchange", "Python", "html")
    )


def test_classify_urls_handles_edge_cases(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/a", "", "", None, "allow"),
        ("://NET/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "HTTP://É.Example.NET/en/\nx#/de/",
            "É.example.net",
            "/en/\nx",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        *[
            (
                "a://example.com/de/b://org/fr/",
                "example.com",
                "/de/b://org/fr/",
                "example.com/de/",
                "block",
            )
        ]
        * 2,
        (
            "x://" + "a." * 50_000 + "org/fr/",
            "a." * 50_000 + "org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
    ]
    pages_df = make_pages_df(spark, [case[0] for case in cases]).withColumns(
        {"rule": F.lit(1), "key": F.lit("mine")}
    )
    classified_df = classify_urls(pages_df, create_rule_table(spark, queries.URL_RULES))
    assert to_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "key"
    ) == Counter((*case, "mine") for case in cases)


@pytest.mark.parametrize("level_bytes", [bloom_cascade.MAX_LEVEL_BYTES, 350])
def test_large_rule_set_matches_brute_force_reference(spark, monkeypatch, level_bytes):
    monkeypatch.setattr(bloom_cascade, "MAX_LEVEL_BYTES", level_bytes)
    rng = random.Random(1)

    def generate_host_and_path(min_length: int) -> tuple[str, str]:
        labels, path_chars = (
            rng.choices("abcdefg", k=rng.randint(min_length, 4)) for _ in range(2)
        )
        return ".".join(labels), "/" + "".join(path_chars[1:])

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(600)
    ]
    url_parts = [generate_host_and_path(1) for _ in range(2_000)]
    expected = Counter()
    for host, path in url_parts:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_match = max(
            matches,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected[
            (
                (host, path, best_match[1] + best_match[2], best_match[0])
                if best_match
                else (host, path, None, "block")
            )
        ] += 1
    pages_df = make_pages_df(
        spark, [f"http://{host}{path}" for host, path in url_parts]
    )
    classified_df = classify_urls(
        pages_df,
        table(spark, RULE_COLUMNS, [*rules, ("block", None, "/")]),
        default="block",
    )
    assert to_multiset(classified_df, "host", "path", "rule", "verdict") == expected
    assert classified_df.columns == [
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    ] and "Join" not in get_executed_plan(classified_df)
    assert any("fitted-pages" in file for file in classified_df.inputFiles()) == (
        level_bytes == 350
    )


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(20_000).selectExpr("id", "string(id) as key")
    cascade = build_cascade(universe_df.filter("id < 100"), universe_df, 20_000)
    assert (
        len(cascade.levels) > 2
        and universe_df.filter(cascade.levels[0].might_contain(F.col("key"))).count()
        > 100
    )
    assert column(universe_df.filter(cascade.contains(F.col("key"))), "id") == list(
        range(100)
    )


def test_empty_rule_set_allows_all_and_unknown_verdict_raises(spark):
    pages_df = make_pages_df(spark, ["http://a/"])
    assert to_multiset(
        classify_urls(pages_df, create_rule_table(spark, [])), "rule", "verdict"
    ) == {(None, "allow"): 1}
    with pytest.raises(Exception, match="must allow or block"):
        classify_urls(pages_df, create_rule_table(spark, [("deny", "a", "/")]))
