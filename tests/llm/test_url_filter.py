"""Tests for URL rules and the Bloom filter cascade against naive string matching."""

import re
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from dockwise.errors import DockwiseError
from dockwise.llm import bloom
from dockwise.llm.queries import URL_RULES, url_verdicts
from dockwise.llm.url_filter import classify_urls, create_rule_table
from tests.builders import values
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns

CASES = {
    None: ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://EXAMPLE.com/en/A?b#c": ("example.com", "/en/A", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
    "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
    "://net/fr/\n"
    + "x" * 100_000: ("net", "/fr/\n" + "x" * 100_000, "net/fr/", "block"),
}


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    df = with_conflicting_columns(
        make_pages_df(spark, [*CASES, *CASES]), "host", "rule", "verdict"
    )
    result_df = classify_urls(df, create_rule_table(spark, URL_RULES))
    actual = values(result_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == [*CASES.values()] * 2
    assert set(CONFLICTING_COLUMNS) < set(result_df.columns)


def test_large_rule_set_matches_brute_force(spark):
    rng = Random(1)
    hosts = [
        ".".join(labels) for n in (1, 2, 3, 4) for labels in product("abcde", repeat=n)
    ]
    paths = ["", "/", "/x", "/xy", "/x/", "/x/y/", "/z"]
    rules = [tuple(map(rng.choice, (["allow", "block"], hosts, paths))) for _ in hosts]
    urls = [tuple(map(rng.choice, (hosts, paths))) for _ in range(2000)]

    def classify_brute_force(host: str, path: str) -> tuple:
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else ("unlisted", None)

    invalid = [
        ("block", None, "/"),
        ("block", "", "/"),
        (None, "a", "/"),
        ("block", "a", ".b/"),
    ]
    df = make_pages_df(spark, [f"ftp://{host}{path}" for host, path in urls])
    result_df = classify_urls(
        df, create_rule_table(spark, rules + invalid), default="unlisted"
    )
    actual = values(result_df, "page_id", "verdict", "rule")
    assert [row[1:] for row in actual] == [classify_brute_force(*url) for url in urls]


def test_cascade_eliminates_first_level_false_positives(spark):
    keys_df = spark.range(30_000).selectExpr("string(id) AS key")
    cascade = bloom.BloomFilterCascade.of(
        keys_df.where("key % 10 = 0"), keys_df.union(keys_df)
    )
    assert len(cascade.levels) >= 3
    assert keys_df.where(cascade.levels[0].might_hold(col("key"))).count() > 3000
    matched_df = keys_df.where(cascade.holds(col("key")))
    assert values(matched_df, "int(key)") == list(range(0, 30_000, 10))


def test_rejects_key_set_too_large_for_query_plan(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 10)
    keys_df = spark.range(1000).selectExpr("string(id) AS key")
    with pytest.raises(DockwiseError, match="too many"):
        bloom.BloomFilterCascade.of(keys_df, keys_df)


def test_empty_tables(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), create_rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
    unmatched_df = classify_urls(
        make_pages_df(spark, ["http://a.net/es/"]), create_rule_table(spark, [])
    )
    assert values(unmatched_df, "rule", "verdict") == [(None, "allow")]


def test_plans_contain_no_joins_or_python_udfs(spark, sample_dir, plans_of):
    _, plans = plans_of(url_verdicts, spark, sample_dir)
    assert not re.search("Join|Python|Pandas|Arrow|html", "".join(plans))
    assert "Exchange" not in plans[-1] and "from_json" not in plans[-1]
