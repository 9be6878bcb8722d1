"""Tests for URL rules, blocklists and Bloom filter prefiltering."""

import pytest
from pyspark.sql import functions as F

from rankloom.llm.bloom import BlockedBloomFilter
from rankloom.llm.urls import RULE_SCHEMA, evaluate_url_rules
from rankloom.session import create_local_df
from tests.llm.corpus import (
    sort_nulls_first,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("a.example.org", "/e", "allow"),
    ("any.test", None, "block"),
    ("both.test", "x", "allow"),
    ("both.test", "/x", "block"),
    (None, "/", "block"),
    ("net", "/", None),
]
LISTED_URLS = [
    "https://bad.test/page?b=2&a=1",
    "http://example.org/fine",
    "no scheme",
    None,
]
# The credentials below are dummy values.
CASES = [
    (None, "", "", None, "allow", False),
    ("", "", "", None, "allow", False),
    ("example.org/es/", "", "", None, "allow", False),
    ("http://example.org", "example.org", "", None, "allow", False),
    ("http://example.org?q=/es/", "example.org", "", None, "allow", False),
    (
        "x://EXAMPLE.Org/es/1#/y",
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
        False,
    ),
    (
        "http://É.example.org/en/12",
        "É.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
        False,
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow", False),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow", False),
    (
        "http://a.example.org/es/",
        "a.example.org",
        "/es/",
        "a.example.org/e",
        "allow",
        False,
    ),
    ("http://example.org:81/es/", "example.org:81", "/es/", None, "allow", False),
    ("http://a.net/to://b.org/\nx", "a.net", "/to://b.org/\nx", None, "allow", False),
    ("http://any.test", "any.test", "", "any.test", "block", False),
    ("http://both.test/x", "both.test", "/x", "both.test/x", "block", False),
    ("http://example.org/fine", "example.org", "/fine", "org/", "allow", True),
    ("http://bad.test/page?a=1", "bad.test", "/page", None, "allow", False),
    (
        "http://me:pw@WWW.bad.test.:80/page/?a=1&utm_source=x&b=2#top",
        *("me:pw@www.bad.test.:80", "/page/", None, "block", True),
    ),
    (f"http://{'a.' * 9999}org/", f"{'a.' * 9999}org", "/", "org/", "allow", False),
]


@pytest.mark.parametrize("max_filter_bytes", [8, 1 << 20])
def test_url_decisions_match_expected_regardless_of_bloom_filter_saturation(
    spark, as_if_large, max_filter_bytes
):
    cases = [*enumerate(CASES), (5, CASES[5]), (None, CASES[6])]
    pages = create_local_df(
        spark,
        [(page_id, case[0]) for page_id, case in cases],
        "page_id long, url string",
    )
    blocklist = [
        *LISTED_URLS,
        *LISTED_URLS,
        *(f"http://other.test/{i}" for i in range(200)),
    ]
    result = evaluate_url_rules(
        with_conflicting_columns(pages),
        create_local_df(spark, RULES, RULE_SCHEMA),
        create_local_df(spark, zip(blocklist), "url string"),
        max_filter_bytes=max_filter_bytes,
    )
    assert collect_sorted_rows(result) == sort_nulls_first(
        (page_id, *case[1:]) for page_id, case in cases
    )


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    pages = create_local_df(spark, [(1, "http://a.org/")], "page_id long, url string")
    rules = create_local_df(spark, [("org", "/", "maybe")], RULE_SCHEMA)
    assert collect_sorted_rows(evaluate_url_rules(pages, rules.limit(0))) == [
        (1, "a.org", "/", None, "allow", False)
    ]
    assert evaluate_url_rules(pages.limit(0), rules.limit(0)).isEmpty()
    with pytest.raises(Exception, match="allow or block, not maybe"):
        evaluate_url_rules(pages, rules)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000).selectExpr("string(id)"), 20_000)
    probes = spark.range(60_000).selectExpr(
        "id < 20000 AS is_key", "array(string(id)) AS keys"
    )
    filtered_df = bloom.sift(probes, "keys")
    hit_rates = dict(filtered_df.groupBy("is_key").agg(F.avg(F.size("keys"))).collect())
    assert hit_rates[True] == 1 and hit_rates[False] < 0.01
    assert "_blocks" not in get_physical_plan(
        filtered_df
    ) and "Python" not in get_physical_plan(filtered_df)


def test_bloom_filter_size_is_capped_by_max_bytes(spark):
    assert BlockedBloomFilter.of(spark.range(1), 10**12, max_bytes=800).n_blocks == 100
