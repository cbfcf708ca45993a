"""Test the Jaccard join against brute force, and on chains, large clusters and boundary cases."""

import random
import re
import string
from itertools import combinations

from signupsieve.llm import queries, shingles
from signupsieve.llm.jaccard import JaccardJoin, drop_near_duplicates
from signupsieve.llm.shingles import Similarity
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    random_words,
)
from tests.support import assert_matches_reference

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, shingle_size):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[i : i + shingle_size]) for i in starts}


def apply_random_edits(words, seed, num_edits):
    rng, edited = random.Random(seed), list(words)
    for word in random_words(f"edit {seed}", num_edits, vocabulary=20):
        edited[rng.randrange(len(edited))] = word
    return edited


def make_mixed_corpus():
    """Build a corpus of loose and tight clusters, a chain, duplicates, boilerplate and edge cases."""
    rng = random.Random(0)
    boilerplate = random_words("shared", 40)
    long_text = random_words("chain", 400)
    texts = [
        apply_random_edits(random_words("loose", 120), i, rng.randrange(4))
        for i in range(120)
    ]
    texts += [apply_random_edits(random_words(i // 4, 90), i, i % 4) for i in range(60)]
    texts += [long_text[start : start + 100] for start in range(0, 300, 6)]
    texts += [boilerplate + random_words(i, i % 12) for i in range(1000, 1050)]
    texts += [random_words(i, 30, vocabulary=2) for i in range(30)] + [
        random_words("copy", 20)
    ] * 150
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    texts += ["a b", "A\tB ", "a b c", "É", "é"]
    rng.shuffle(texts)
    return texts


def assert_matches_brute_force(join, texts, similarity):
    sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    canonical_ids = [
        sets.index(doc_shingles) if doc_shingles else i
        for i, doc_shingles in enumerate(sets)
    ]
    edges = [
        (a, b)
        for a, b in combinations(sorted(set(canonical_ids)), 2)
        if 100 * len(sets[a] & sets[b])
        >= similarity.min_percent * len(sets[a] | sets[b])
        > 0
    ]
    assert sorted(join.links().collect()) == edges != []

    component_ids = list(canonical_ids)
    for a, b in edges:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    assert collect_sorted(join.components()) == list(
        zip(range(len(sets)), map(len, sets), component_ids, canonical_ids)
    )


def test_edges_and_components_match_brute_force(spark):
    texts = make_mixed_corpus()
    similarity = Similarity(2, 60, orders=4)
    assert_matches_brute_force(
        JaccardJoin(make_documents(spark, texts), similarity), texts, similarity
    )


def test_hot_tokens_and_small_blocks_do_not_affect_results(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(shingles, "_SAMPLING", 16)
    monkeypatch.setattr(shingles, "BUCKET_TOKENS", 1000)
    texts = make_mixed_corpus()
    similarity = Similarity(4, 85)
    join = JaccardJoin(make_documents(spark, texts), similarity, block_sets=4)
    assert_matches_brute_force(join, texts, similarity)


def test_hash_collisions_in_token_counts_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_STUB_BITS", 9)
    texts = make_mixed_corpus()
    similarity = Similarity(4, 85)
    assert_matches_brute_force(
        JaccardJoin(make_documents(spark, texts), similarity), texts, similarity
    )


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    words = [f"w{i}" for i in range(23)]
    long_text = random_words(0, 300_000)
    other_words = [f"v{i}" for i in range(22)]
    texts = [
        words,
        words[:20],
        other_words,
        other_words[:19],
        long_text,
        long_text[:250_000],
    ]
    join = JaccardJoin(
        make_documents(spark, [*texts, apply_random_edits(long_text, 0, 2000)]),
        Similarity(4, 85),
    )
    assert [row.component_id for row in collect_sorted(join.components())] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
    ]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark):
    texts = [random_words("base", 100) + [f"own{i}"] for i in range(6000)]
    join = JaccardJoin(make_documents(spark, texts))
    cells = join._settled_cells()
    assert (
        cells.filter("cell.is_closed").count() == 6000 and join._visits(cells).isEmpty()
    )


def test_keeps_one_row_per_component_and_id(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (9, "A  b"),
        (7, "x"),
        (7, "y"),
        (8, "y"),
        (1, ""),
        (2, None),
    ]
    docs = spark.createDataFrame(
        [*rows, (None, "a b"), (-(2**63), "x")], DOCUMENTS_SCHEMA
    )
    expected = [
        (None, "a b"),
        (-(2**63), "x"),
        (1, ""),
        (2, None),
        (5, "a b"),
        (7, "y"),
    ]
    assert collect_sorted(drop_near_duplicates(docs)) == expected


def test_near_duplicate_groups_match_reference(spark, sample_data):
    groups = queries.near_duplicate_groups(spark, sample_data)
    assert_matches_reference(groups, sample_data, "near_duplicate_groups")
