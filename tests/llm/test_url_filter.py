"""Tests for URL filtering. All URLs and pages in this module are synthetic."""

from __future__ import annotations

import re

from shardshift.llm import queries
from shardshift.llm.url_filter import filter_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, create_df, read_records


def judge(spark, pages, rules=queries.URL_RULES, redirects=None):
    pages = with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", pages)
    )
    rules = create_df(spark, "host string, path string, verdict string", rules)
    return filter_urls(
        pages,
        rules,
        redirects and create_df(spark, "source string, target string", redirects),
    )


def expected_rule_match(page_id, url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, default=(0, None, "allow"))[1:],
        None,
    )


def canonical_link_html(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_longest_rule_match_and_edge_case_urls(spark):
    urls = [
        "https://example.com/en/1",
        "https://WWW.Example.COM/en/1",
        "http://a.www.example.com/en/",
        "http://myexample.com/en/",
        "http://example.com/EN/",
        "http://example.com",
        "http://example.com?x=/en/",
        "http://a.net/es/#top",
        "http://a.net/de/?to=http://b.net/es/",
        "http://a.net:80/es/",
        "http://ÉX.net/fr/",
        "http://net/fr/\nx",
        "example.com/en/",
        "://",
        "",
        None,
        f"http://{'a.' * 50_000}net/fr/{'x' * 100_000}",
    ]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    assert_rows(
        judge(spark, [(*page, None) for page in pages]),
        [expected_rule_match(*page) for page in pages],
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (
            1,
            "http://a.org/copy",
            "x" * 1_000_000 + canonical_link_html("https://bad.net/es/1"),
        ),
        (
            2,
            "http://a.org/dir/old",
            "<META content='0; URL=../copy#top' http-equiv=Refresh>",
        ),
        (3, "http://good.com/", canonical_link_html("//BAD.net/es/1")),
        (4, "http://b.org", canonical_link_html("http://good.com")),
        (5, "http://short.org/x", ""),
        (
            6,
            "http://bad.net/fr/2",
            '<base href="http://c.org/b/"><link href="p?a=1&amp;b=2" rel="Canonical">',
        ),
        (7, "https://c.org/b/p?a=1&b=2", None),
        (8, "https://c.org/b/p", None),
        (
            9,
            "http://d.org/",
            f"<!-- {canonical_link_html('http://bad.net/es/1')} --><script>{canonical_link_html('//bad.net/es/')}",
        ),
        (
            10,
            "http://e.org/",
            '<a href="http://bad.net/es/1">x</a><link rel=next href="http://bad.net/es/canonical">',
        ),
        (
            11,
            "http://f.org/",
            canonical_link_html("http://g.org/")
            + canonical_link_html("http://[broken")
            + canonical_link_html("mailto:x"),
        ),
        (12, None, canonical_link_html("http://bad.net/es/1")),
    ]
    redirects = [
        ("http://short.org/x", "http://hop.org/"),
        ("http://hop.org/", "http://a.org/dir/old"),
        (None, "x"),
    ]
    expected = [
        *((page_id, "block", "bad.net/es/1") for page_id in (1, 2, 4, 5)),
        (6, "block", None),
        (7, "block", "bad.net/fr/2"),
        *((page_id, "allow", None) for page_id in (3, 8, 9, 10, 11, 12)),
    ]
    assert_rows(
        judge(spark, pages, redirects=redirects).select(
            "page_id", "verdict", "blocked_alias"
        ),
        expected,
    )


def test_ties_resolve_to_allow_and_invalid_rules_are_ignored(spark):
    rules = [
        ("a.org", "/", "block"),
        ("A.org", "/", "allow"),
        ("b.org", None, "block"),
        (None, "/", "block"),
    ]
    pages = [
        (1, "http://a.org/", None),
        (2, "http://b.org", None),
        (3, "http://c.org/", None),
    ]
    verdicts_df = judge(spark, pages, [*rules, ("c.org", "/", None)]).select(
        "page_id", "rule", "verdict"
    )
    assert_rows(
        verdicts_df, [(1, "a.org/", "allow"), (2, "b.org", "block"), (3, None, "allow")]
    )


def test_empty_tables(spark):
    assert_rows(judge(spark, [], rules=[]), [])


def test_query_on_pages_without_alias_links(spark, sample_dir):
    expected = [
        expected_rule_match(page["page_id"], page["url"])
        for page in read_records(sample_dir, "pages")
    ]
    assert_rows(queries.evaluate_url_rules(spark, sample_dir), expected)
