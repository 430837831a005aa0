"""Tests for URL canonicalization, domain rules and blocklist filtering. All URLs and credentials are synthetic."""

import pytest

from ledgermill.llm.url_filter import Rule, drop_blocked, classify_urls
from ledgermill.llm.urls import canonical_url, reversed_host_key
from tests.llm.support import frame
from tests.support import collect_sorted_rows

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/")]
RULES += [Rule("allow", "a.net"), Rule("block", "net", "/ab")]


def make_urls_df(spark, urls):
    return frame(spark, [(url,) for url in urls], "url string")


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://user:secret@WWW.Example.COM.:443/a/./b/../%7Ec//?utm_source=x&z=1&b=2#top": "example.com/a/~c?b=2&z=1",
        "http://example.com": "example.com/",
        "http://example.com:8080/../A+%2F%zz%?reference=1": "example.com:8080/A+%2F%zz%?reference=1",
        "http:///path": None,
        "example.com/a": None,
        None: None,
    }
    assert (
        dict(
            make_urls_df(spark, expected).select("url", canonical_url("url")).collect()
        )
        == expected
    )
    key = (
        make_urls_df(spark, ["http://blog.example.com:81/a/?b"])
        .select(reversed_host_key("url"))
        .first()[0]
    )
    assert key == "com,example,blog:81)/a?b"


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = {
        "http://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://example.org/listed": ("example.org", "/listed", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://a.net/abc": ("a.net", "/abc", "net/ab", "block"),
        "https://www.spam.example/x/#a": ("www.spam.example", "/x/", None, "block"),
        "http://spam.example/X": ("spam.example", "/X", None, "allow"),
        "x://İ.org:80/u://v\n": ("İ.org:80", "/u://v\n", None, "allow"),
        "http://b/" + "a" * 100_000: ("b", "/" + "a" * 100_000, None, "allow"),
        "spam.example/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_urls_df(
        spark,
        [
            "http://spam.example/x",
            "http://spam.example/x",
            "http://example.org/listed",
            "",
            None,
        ],
    )
    rows = classify_urls(
        make_urls_df(spark, [*expected, *expected]), blocklist_df, RULES
    ).collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.page.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


@pytest.mark.parametrize("max_blocks", [1, 2**10])
def test_exact_join_removes_false_positives(cluster_like, max_blocks):
    pages_df = cluster_like.range(6000).selectExpr(
        "id", "concat('http://example.com/', least(id, 4002)) AS url"
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id % 3 = 0"), max_blocks=max_blocks
    )
    blocked_ids = collect_sorted_rows(
        classified_df.filter("verdict = 'block'").select("page.id")
    )
    assert blocked_ids == [(n,) for n in range(6000) if n % 3 == 0 or n > 4002]


def test_handles_empty_blocklist_and_empty_input(spark):
    pages_df = make_urls_df(spark, ["http://example.com/"])
    empty_df = make_urls_df(spark, [])
    assert drop_blocked(pages_df, empty_df).collect() == pages_df.collect()
    assert classify_urls(empty_df, pages_df, RULES).count() == 0
