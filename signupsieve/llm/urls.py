"""Classify URLs with manually curated rules, falling back to host reputation if no rule matches.

Trust propagates from trusted hosts along links, as personalised PageRank (Gyöngyi, Garcia-Molina and
Pedersen, "Combating web spam with TrustRank", 2004). Distrust propagates backwards from blocked
hosts to the hosts that link to them (Krishnan and Raj, "Web spam detection with anti-trust rank",
2006). It is divided among those hosts, so a high in-degree dilutes it. A host's exposure, the
damped probability that following its outgoing links reaches a blocked host, is not diluted this
way. Only DataFrame functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    translate,
    when,
)

from signupsieve.operators.hot_keys import HotKeys, skew_aware_join
from signupsieve.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Maximum length of a DNS name.
_MAX_HOST_LENGTH = 253
_NODE_KEY = ("host", "is_trust")
_ITERATIONS_PER_PLAN = 5


class UrlRule(NamedTuple):
    """A verdict for URLs on a host or its subdomains that match the given path prefix."""

    verdict: str
    host: str
    path: str = "/"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host() -> Column:
    return _ascii_lower(
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at the query or
    fragment. Both are empty if the URL is null or has no ``://``. Block rules win ties on length.
    ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    url_path = regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 2)
    parsed_pages = pages.withColumns({"host": _extract_host(), "path": url_path})
    return parsed_pages.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def build_link_edges(pages: DataFrame) -> DataFrame:
    """Return an edge from each page's host (``source``) to each host it links to (``target``)."""
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = pages.select(
        _extract_host().alias("source"), explode(linked_hosts).alias("target")
    )
    return links.withColumn("target", _ascii_lower(col("target")))


def build_domain_edges(pages: DataFrame) -> DataFrame:
    """Return bidirectional edges along each host's chain of parent domains, excluding the TLD.

    These edges let a site's subdomains share reputation. A domain with many subdomains, such as
    a blog service, propagates little to each.
    """
    hosts = pages.select(_extract_host().alias("host")).distinct()
    labels = split("host", r"\.")

    def suffix(num_labels: Column) -> Column:
        return array_join(F.slice(labels, -num_labels, num_labels), ".")

    parent_edges = (
        hosts.filter((length("host") <= _MAX_HOST_LENGTH) & (size(labels) > 2))
        .select("host", explode(sequence(lit(3), size(labels))).alias("count"))
        .select(
            suffix(col("count")).alias("source"),
            suffix(col("count") - 1).alias("target"),
        )
    )
    return parent_edges.unionByName(parent_edges.toDF("target", "source"))


def seed_hosts(rule_results: DataFrame, blocked_words: Sequence[str] = ()) -> DataFrame:
    """Derive seed ``host`` and ``verdict`` pairs from the output of ``apply_rules``.

    A host is blocked if rules block most of its pages or its name contains a blocked word delimited
    by non-letters. Otherwise it is allowed if rules allow most of its pages. All other hosts are
    omitted.
    """

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    has_blocked_word = exists(
        split("host", "[^a-z]+"), lambda word: word.isin(*blocked_words)
    )
    verdict = when(has_blocked_word | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    return rule_results.groupBy("host").agg(verdict.alias("verdict")).dropna()


def _build_propagation_edges(
    edges: DataFrame, seeds: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Return forward arcs for trust and reverse arcs for distrust, along with their hot keys.

    Each arc has the ``degree`` of its start node. A reverse arc also has the edge's ``share`` of
    the linking host's outgoing links, or 0 if that host is a seed.
    """
    source, target = col("source"), col("target")
    is_valid = (source != target) & (source != "") & (target != "")
    valid_edges = materialize(
        edges.select(source, target).filter(is_valid).distinct(), "edges"
    )
    forward_arcs = valid_edges.select(source, lit(True), target).toDF(
        *_NODE_KEY, "next"
    )
    arcs = forward_arcs.union(valid_edges.select(target, lit(False), source))
    hot_keys = HotKeys.find(arcs, _NODE_KEY)
    seed_flags = seeds.select("host", lit(True).alias("is_seed")).distinct()
    degrees = arcs.groupBy(*_NODE_KEY).agg(count("*").alias("degree"))
    degrees = materialize(degrees.join(seed_flags, "host", "left"), "degrees")
    share = when(col("is_seed"), 0.0).otherwise(1 / col("degree"))
    links = hot_keys.join(forward_arcs, degrees, _NODE_KEY, "inner")
    reverse_arcs = links.select("next", lit(False), "host", share)
    weighted_arcs = materialize(
        forward_arcs.withColumn("share", lit(0.0)).union(reverse_arcs), "shares"
    )
    return (
        materialize(
            hot_keys.join(weighted_arcs, degrees.drop("is_seed"), _NODE_KEY, "inner"),
            "arcs",
        ),
        hot_keys,
    )


def compute_host_reputation(
    edges: DataFrame, seeds: DataFrame, *, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``exposure`` for every ``host`` reachable from a seed.

    In each iteration a seed receives 1, and every host distributes the damped sum of its incoming
    scores evenly among its neighbours. Scores are therefore in units of one seed, regardless of
    graph size.

    Exposure is 1 for a blocked seed and 0 for a trusted seed. For any other host it is the damped
    mean exposure of the hosts it links to, regardless of their in-degree.

    Args:
        edges: ``source`` and ``target`` hosts. Duplicates, self-loops, nulls and empty names are
            ignored.
        seeds: ``host`` and its ``verdict``, allow or block.
        damping: The fraction of a score propagated at each hop.
        iterations: The number of iterations, which is the maximum path length considered.
    """
    seed_nodes = (
        seeds.select("host", (col("verdict") == ALLOW).alias("is_trust"))
        .dropna()
        .distinct()
    )
    arcs, hot_keys = _build_propagation_edges(edges, seed_nodes)
    is_trust = col("is_trust")
    rank = col("rank")
    exposure = col("exposure")
    initial_scores = {"rank": lit(1.0), "exposure": (~is_trust).cast("double")}
    sum_exprs = [F.sum(name).alias(name) for name in initial_scores]
    ranks = seed_ranks = materialize(seed_nodes.withColumns(initial_scores), "seeds")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            ranks = materialize(ranks, "ranks")
        contributions = hot_keys.join(arcs, ranks, _NODE_KEY, "inner").select(
            "next",
            is_trust,
            damping * rank / col("degree"),
            damping * exposure * col("share"),
        )
        ranks = seed_ranks.union(contributions).groupBy(*_NODE_KEY).agg(*sum_exprs)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.round(F.sum(when(condition, value).otherwise(0.0)), 9)

    score_exprs = [
        sum_if(rank, is_trust).alias("trust"),
        sum_if(rank, ~is_trust).alias("distrust"),
        sum_if(exposure, ~is_trust).alias("exposure"),
    ]
    return materialize(ranks.groupBy("host").agg(*score_exprs), "standing")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    blocked_words: Sequence[str] = (),
    seeds: DataFrame | None = None,
    edges: DataFrame | None = None,
    min_distrust: float = 0.5,
    iterations: int = 20,
) -> DataFrame:
    """Run ``apply_rules``, add host reputation scores and ``host_verdict``, and fill null verdicts.

    A URL that matches no rule falls back to its host's verdict. A seed keeps its own verdict, with
    block taking precedence if it has both. Any other host is blocked if its distrust or exposure
    reaches ``min_distrust`` and exceeds its trust, so unknown hosts and URLs without a host are
    allowed.

    Args:
        pages: Rows with ``url``, and with ``html`` unless edges are given.
        rules: The manually curated rules. Long lists of whole hosts belong in ``seeds``.
        blocked_words: Words in a host's name that make it a blocked seed.
        seeds: ``host`` and ``verdict``; defaults to ``seed_hosts`` of the pages.
        edges: The host graph; defaults to ``build_link_edges`` plus ``build_domain_edges``.
        min_distrust: The blocking threshold, where 1 is the initial score of a blocked seed.
        iterations: The maximum number of hops that trust and distrust propagate.
    """
    rule_results = apply_rules(pages, rules)
    seeds = seed_hosts(rule_results, blocked_words) if seeds is None else seeds
    seeds = materialize(
        seeds.groupBy("host").agg(F.max("verdict").alias("verdict")), "seed-hosts"
    )
    edges = (
        build_link_edges(pages).union(build_domain_edges(pages))
        if edges is None
        else edges
    )

    risk_score = greatest("distrust", "exposure")
    is_distrusted = (risk_score >= min_distrust) & (risk_score > col("trust"))
    hosts = (
        compute_host_reputation(edges, seeds, iterations=iterations)
        .join(seeds, "host", "left")
        .withColumn("host_verdict", coalesce("verdict", when(is_distrusted, BLOCK)))
        .drop("verdict")
    )
    unscored_pages = rule_results.drop("trust", "distrust", "exposure", "host_verdict")
    return (
        skew_aware_join(unscored_pages, materialize(hosts, "hosts"), "host")
        .fillna({"trust": 0.0, "distrust": 0.0, "exposure": 0.0, "host_verdict": ALLOW})
        .withColumn("verdict", coalesce("verdict", "host_verdict"))
    )
