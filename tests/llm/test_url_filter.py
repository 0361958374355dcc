"""Tests for URL filtering. All hosts, pages and links are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gradeloom.llm import queries
from gradeloom.llm.url_filter import (
    PropagationConfig,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    has_python_udf,
    read_stored_rows,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string"
LINKS_SCHEMA = "source string, target string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_extracts_only_followable_anchor_links_to_external_hosts(spark):
    html = """
        <A class=x HREF="HTTPS://B.test/page">one</A> <a href='//c.test?x'>two</a>
        <a href=http://d.test>three</a> <a href="https://b.test/again">repeat</a>
        <a href="/local//path">own</a> <a href="http://a.test/">own</a> <link href="//css.test">
        <a rel="external nofollow" href="http://spam.test">no</a> <a data-href="//data.test">
        <!-- <a href="http://comment.test"> --> <script>'<a href="http://script.test">'</script>
    """
    rows = [
        ("http://a.test/", html + "<p>" * 100_000),
        (None, html),
        ("http://e.test", None),
    ]
    links = extract_host_links(
        with_clashing_columns(documents(spark, rows, "url string, html string"))
    )
    assert sorted(links.collect()) == [("a.test", f"{name}.test") for name in "bcd"]


def test_scores_match_exact_personalised_pagerank(spark):
    rng = random.Random(5)
    num_hosts = 30
    damping = 0.4
    edges = [
        (rng.randrange(25), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(90)
    ]
    seeds = {1: (1.0, 0.0), 2: (0.5, 0.25), 3: (None, 1.0)}
    links = documents(
        spark,
        [(f"h{src}", f"h{dst}") for src, dst in edges] + [(None, "h1")],
        LINKS_SCHEMA,
    )
    seed_rows = [(f"h{host}", *weights) for host, weights in seeds.items()]
    seed_rows = documents(spark, seed_rows, "name string, good double, bad double")
    actual = collect_by_id(
        compute_host_reputation(links, seed_rows, PropagationConfig(damping, steps=14)),
        "host",
    )

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for direction, matrix in enumerate((adjacency, adjacency.T)):
        seed_vector = [
            seeds.get(host, (0, 0))[direction] or 0 for host in range(num_hosts)
        ]
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T, seed_vector
        )
        scores = [
            actual.get(f"h{host}", (0, 0, 0))[1 + direction]
            for host in range(num_hosts)
        ]
        assert scores == pytest.approx(expected, abs=1e-5)


def test_applies_rules_first_and_falls_back_to_host_reputation(spark):
    expected = {
        "HTTP://Sub.Bad.test/x?a=/b": ("sub.bad.test", "/x", "bad.test/", "block"),
        "http://bad.test/ok/1#top": ("bad.test", "/ok/1", "bad.test/ok/", "allow"),
        "http://good.test/": ("good.test", "/", "good.test/", "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "http://notbad.test/": ("notbad.test", "/", None, "allow"),
        "http://fan.test/": ("fan.test", "/", None, "block"),
        "http://fan-of-fan.test": ("fan-of-fan.test", "", None, "block"),
        "http://victim.test?u=http://bad.test/": ("victim.test", "", None, "allow"),
        "bad.test/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        ("BAD.test", "/", "block"),
        ("bad.test", "/ok/", "allow"),
        ("good.test", "/", "allow"),
    ]
    rules += [
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        (None, None, None),
        rules[0],
    ]
    links = [("fan.test", "sub.bad.test"), ("fan-of-fan.test", "fan.test")]
    links += [("sub.bad.test", "victim.test"), ("good.test", "notbad.test")]
    rows = [*enumerate(expected), (None, None), (None, None)]
    pages = with_clashing_columns(documents(spark, rows, PAGES_SCHEMA))
    rules = documents(spark, rules, RULES_SCHEMA)
    links = documents(spark, links, LINKS_SCHEMA)
    actual = classify_urls(
        pages, rules, links, walk=PropagationConfig(steps=3)
    ).collect()
    assert len(actual) == len(rows)
    assert {row.page_id: row[1:5] for row in actual} == {
        page_id: expected[url] for page_id, url in rows
    }


def test_empty_tables(spark):
    pages = documents(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    config = PropagationConfig(steps=1)
    rules = documents(spark, [], RULES_SCHEMA)
    links = documents(spark, [], LINKS_SCHEMA)
    assert classify_urls(pages, rules, links, walk=config).first().verdict == "allow"
    assert classify_urls(pages.limit(0), rules, links, walk=config).count() == 0


def test_query_applies_longest_matching_rule_without_python_udfs(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    actual = collect_by_id(result, "page_id")
    for page in read_stored_rows(medium_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        row = actual[page["page_id"]]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, row.verdict)
        )
        assert row[1:5] == (host.lower(), path, *longest_match)
    assert not has_python_udf(result)
