"""Test URL rule matching and propagation to aliases, using synthetic sites and pages."""

import random
import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from pollhouse.llm import queries
from pollhouse.llm.equivalence import equivalence_classes
from pollhouse.llm.url_filter import classify_pages
from pollhouse.llm.urls import resolve_url
from tests.llm.support import (
    read_rows,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def run_url_filter(spark, pages, rules, redirects=()):
    return classify_pages(
        with_conflicting_columns(
            make_df(spark, "page_id long, url string, html string", pages)
        ),
        make_df(spark, "action string, host string, path string", rules),
        make_df(spark, "url string, target string", redirects),
    )


def match_reference_rule(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (suffix + prefix, action)
        for action, suffix, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "http://",
        "http://org",
        "x://ORG/",
        "https://A.Example.org/es/1?q#f",
    ]
    urls += [
        "http://badexample.org/es/",
        "http://example.org/en/19",
        "http://example.org:81/es/",
        "http://É.com/de/",
    ]
    urls += [
        "http://a.com?/de/",
        "http://b.com/DE/",
        "a?u=http://c.com/fr/\n",
        "http://" + "a." * 9000 + "com/de/",
    ]
    pages = [(page_id, url, None) for page_id, url in enumerate(urls)]
    result = run_url_filter(
        spark, [(None, None, ""), pages[0], *pages], queries.URL_RULES
    )
    expected = [
        (page_id, *match_reference_rule(url))
        for page_id, url, _ in [(None, None, ""), pages[0], *pages]
    ]
    assert (
        collect_sorted(result, "page_id", "host", "path", "rule", "verdict") == expected
    )


def test_block_rules_propagate_to_aliases_unless_one_is_allowlisted(spark, either_join):
    pages = [
        (1, "http://mirror.net/a", '<LINK href="https://bad.net/x" rel=canonical>'),
        (
            2,
            "http://hop.net/b",
            "<meta http-equiv='Refresh' content='0; URL=//www.mirror.net/a/?utm_id=1#top'>",
        ),
        (3, "http://short.net/c", "x" * 200_000),
        (4, "http://good.net/d", '<link rel="canonical" href="http://bad.net/y">'),
        (5, "http://copy.net/e", '<link rel="canonical" href="http://good.net/d">'),
        (6, "http://bad.net/y", None),
        (
            7,
            "http://blog.net/f",
            '<!-- <link rel=canonical href="http://bad.net/x"> --><a href="http://bad.net/x">',
        ),
        (8, None, '<link rel="canonical" href="http://bad.net/x">'),
    ]
    rules = [
        ("block", "BAD.net", None),
        ("allow", "good.net", "/"),
        ("block", "good.net", "/"),
        ("block", None, "/"),
    ]
    result = run_url_filter(
        spark, pages, rules, [("http://short.net/c", "http://hop.net/b"), (None, None)]
    )
    assert collect_sorted(result, "page_id", "rule", "verdict", "inherited_rule") == [
        (1, None, "block", "bad.net"),
        (2, None, "block", "bad.net"),
        (3, None, "block", "bad.net"),
        (4, "good.net/", "allow", None),
        (5, None, "allow", "good.net/"),
        (6, "bad.net", "block", None),
        (7, None, "allow", None),
        (8, None, "allow", None),
    ]


def test_resolve_url_matches_urljoin(spark):
    links = [
        "http://o.net/p",
        "//o.net/p",
        "/p",
        "p?q",
        "./p",
        "../p",
        "../../p",
        "../../../../p",
        "?q",
        "#f",
    ]
    pairs = [
        (base, link)
        for base in ("https://h.net/a/b/c?x=1", "http://h.net")
        for link in links
    ]
    result = make_df(spark, "base string, link string", pairs).withColumn(
        "url", resolve_url(F.col("base"), F.col("link"))
    )
    assert collect_sorted(result) == sorted((*pair, urljoin(*pair)) for pair in pairs)


def test_equivalence_classes_handle_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(300)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ]
    roots = dict(
        equivalence_classes(
            make_df(spark, "src long, dst long", [*edges, (5, None), (-1, -1)])
        ).collect()
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert {node: expected[root] for node, root in roots.items()} == expected
    assert len(set(roots.values())) == len(set(expected.values()))


def test_query_matches_reference_on_sample(spark, sample_dir):
    urls = sorted(read_rows(sample_dir, "pages", "page_id", "url"))
    expected = [(page_id, *match_reference_rule(url)) for page_id, url in urls]
    assert (
        collect_sorted(
            queries.url_verdicts(spark, sample_dir),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], []).collect() == []
