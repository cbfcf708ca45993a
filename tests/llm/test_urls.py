"""Tests for URL rules, and score propagation against dense matrices. All hosts are fictional."""

import random

import numpy as np
import pytest

from signupsieve.llm import queries
from signupsieve.llm.urls import (
    UrlRule,
    apply_rules,
    compute_host_reputation,
    classify_urls,
    build_link_edges,
)
from tests.llm.corpora import PAGES_SCHEMA
from tests.support import assert_matches_reference, make_df

URL_PARSE_CASES = {
    None: ("", "", None),
    "example.org/es/": ("", "", None),
    "http://Example.ORG/es/x?q=/en/1": ("example.org", "/es/x", "example.org/es/"),
    "http://a.b.example.org/en/12#top": (
        "a.b.example.org",
        "/en/12",
        "example.org/en/1",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
    "http://example.org?/": ("example.org", "", None),
    "http://example.org:80/": ("example.org:80", "/", None),
    "://É.com/de/http://org/\n": ("É.com", "/de/http://org/\n", "com/de/"),
    "ftp://com/fr/": ("com", "/fr/", "com/fr/"),
    "http://telecom/de/": ("telecom", "/de/", None),
}


def test_longest_matching_rule_takes_precedence(spark):
    matches = apply_rules(make_df(spark, url=list(URL_PARSE_CASES)), queries.URL_RULES)
    assert {
        row.url: (row.host, row.path, row.rule) for row in matches.collect()
    } == URL_PARSE_CASES


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/xy")]
    pages = make_df(spark, url=["http://a.test/xy"])
    assert apply_rules(pages, rules).first().verdict == "block"
    assert apply_rules(pages, []).first().verdict is None


def test_only_anchor_links_with_hosts_become_edges(spark):
    html = """<A class=x HREF='HTTP://One.test/a'> <a href=//two.test>, <a href="/home">
        <a href="mailto:x@three.test"> <link href="//four.test/"> <a data-href="//five.test">"""
    edges = build_link_edges(
        spark.createDataFrame(
            [(1, "http://a.test/", html), (2, None, None)], PAGES_SCHEMA
        )
    )
    assert sorted(edges.collect()) == [("a.test", "one.test"), ("a.test", "two.test")]


def test_reputation_matches_forward_and_reverse_personalised_pagerank(
    spark, as_on_a_cluster
):
    rng, n_hosts = random.Random(0), 60
    edges = [
        (n % 2 * rng.randrange(n_hosts), rng.randrange(n_hosts)) for n in range(200)
    ]
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    host_edges = [(f"h{src}", f"h{dst}") for src, dst in edges] + [
        ("h1", None),
        ("", "h2"),
    ]
    seeds = make_df(
        spark, host=["h0", "h1", "h1", "h2"], verdict=["allow"] * 3 + ["block"]
    )
    graph = spark.createDataFrame(host_edges, "source STRING, target STRING")
    scores = {
        row.host: row
        for row in compute_host_reputation(graph, seeds, iterations=7).collect()
    }
    for metric, links, seed_ids in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        transition = 0.85 * links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        expected = sum(np.linalg.matrix_power(transition, n) for n in range(8))[
            seed_ids
        ].sum(axis=0)
        actual = [
            scores[f"h{n}"][metric] if f"h{n}" in scores else 0 for n in range(n_hosts)
        ]
        assert actual == pytest.approx(expected, abs=1e-8)

    exposure = np.eye(n_hosts)[2]
    for _ in range(7):
        exposure[3:] = (
            0.85 * adjacency @ exposure / np.maximum(adjacency.sum(axis=1), 1)
        )[3:]
    actual = [
        scores[f"h{n}"].exposure if f"h{n}" in scores else 0 for n in range(n_hosts)
    ]
    assert actual == pytest.approx(exposure, abs=1e-8)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    links_and_verdicts = {
        "library.test/": (["cited"], "allow"),
        "archive.test/": (["cited"], "allow"),
        "casino.test/": (["victim"], "block"),
        "casino.test/help/": ([], "allow"),
        "shop.casino.test/": ([], "block"),
        "pills.test/": ([], "block"),
        "farm.test/": (["casino", "pills"], "block"),
        "feeder.test/": (["farm"], "block"),
        "cited.test/": (["casino", "pills"], "allow"),
        "victim.test/": ([], "allow"),
        "occasinot.test/": ([], "allow"),
    }
    rows = [
        (
            n,
            f"http://{url}",
            "".join(f'<a href="http://{target}.test/">' for target in links),
        )
        for n, (url, (links, _)) in enumerate(links_and_verdicts.items())
    ]
    rules = [UrlRule("allow", "library.test"), UrlRule("allow", "archive.test")]
    rules.append(UrlRule("allow", "test", "/help/"))
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    classified = classify_urls(
        pages, rules, blocked_words=["casino", "pills"], iterations=4
    )
    verdicts = [row.verdict for row in classified.orderBy("page_id").collect()]
    assert verdicts == [verdict for _, verdict in links_and_verdicts.values()]


def test_link_farm_is_blocked_regardless_of_seed_in_degree(spark):
    farms = {f"farm{n}": ["casino"] for n in range(1000)}
    farms |= {"www.one": ["pills"], "www.two": ["pills"], "feeder": ["farm0"]}
    benign = {
        "library": ["casino"],
        "reader": ["library"],
        "news": ["casino", "reader", "other"],
    }
    rows = [
        (
            n,
            f"http://{host}.test/",
            "".join(f'<a href="http://{target}.test/">' for target in links),
        )
        for n, (host, links) in enumerate(
            (farms | benign | {"casino": [], "pills": []}).items()
        )
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    rules = [UrlRule("allow", "library.test")]
    classified = classify_urls(
        pages, rules, blocked_words=["casino", "pills"], iterations=4
    )
    allowed_hosts = {
        row.host for row in classified.filter("verdict = 'allow'").collect()
    }
    assert allowed_hosts == {f"{host}.test" for host in benign}


def test_job_classifies_every_url(spark, sample_data):
    verdicts = queries.url_verdicts(spark, sample_data)
    matches = verdicts.selectExpr(
        *verdicts.columns[:4], "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_reference(matches, sample_data, "url_rule_matches")
    assert {row.verdict for row in verdicts.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
