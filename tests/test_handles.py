"""Tests for fuzzy matching, shared mailboxes and anomaly scores on synthetic handles."""

import math
import random
from string import ascii_lowercase

import pytest

from signupsieve.accounts import queries
from signupsieve.accounts.handles import find_near_blocked_handles
from signupsieve.accounts.strangeness import with_strangeness
from tests.support import (
    NO_AQE_CONF,
    assert_matches_reference,
    make_df,
    session_settings,
    get_shuffle_row_counts,
)
from tests.tables import make_registration, make_softblock, write_sources


@pytest.fixture(params=[None, 2, 0], ids=["few crowded", "many crowded", "all crowded"])
def crowding(request, monkeypatch):
    """Lower MAX_COMPARED so more blocking keys use pattern matching instead of pairwise comparison."""
    if request.param is not None:
        monkeypatch.setattr("signupsieve.accounts.handles.MAX_COMPARED", request.param)


def test_finds_single_edits_at_every_position(
    spark, as_on_a_cluster, crowding, tmp_path
):
    rng = random.Random(7)
    blocked_handles = [
        "".join(rng.choices("abcdefgh", k=length))
        for length in (6, 7, 8, 9, 10, 11, 250)
    ]
    edited_handles = [
        handle[:position] + inserted + handle[position + num_deleted :]
        for handle in blocked_handles
        for position in range(len(handle) + 1)
        for inserted, num_deleted in (("z", 0), ("z", 1), ("", 1), ("zz", 1))
    ]
    similar_handles = [
        "".join(rng.choices("ab", k=rng.randint(5, 9))) for _ in range(300)
    ]
    handles = [*blocked_handles, *similar_handles, *edited_handles]
    signups = [
        make_registration(n, username=f"{handle}@x.test")
        for n, handle in enumerate(handles)
    ]
    softblocks = [make_softblock(n) for n in range(100)]
    data = write_sources(tmp_path, registrations=signups, softblocks=softblocks)
    assert_matches_reference(
        queries.similar_blocked_handles(spark, data), data, "similar_blocked_handles"
    )


def test_null_empty_short_and_duplicate_handles(spark, crowding, tmp_path):
    addresses = [
        None,
        "",
        "@x.test",
        "a@x.test",
        "A@y.test",
        "ab@x.test",
        "b",
        "ba",
        "aab",
        "a",
    ]
    signups = [
        make_registration(n, username=address) for n, address in enumerate(addresses)
    ]
    signups += [
        make_registration(None, username="c"),
        make_registration(3, None, username="d"),
    ]
    softblocks = [make_softblock(user) for user in (None, *range(6))]
    data = write_sources(tmp_path, registrations=signups * 2, softblocks=softblocks * 2)
    rows = queries.similar_blocked_handles(spark, data, min_length=1).collect()
    expected = [
        ("a", 1, "ab"),
        ("aab", 1, "ab"),
        ("ab", 1, "a"),
        ("b", 2, "a"),
        ("ba", 1, "a"),
    ]
    assert sorted(rows) == expected


def test_matches_sequentially_numbered_handles(spark, as_on_a_cluster, tmp_path):
    signups = [
        make_registration(n, username=f"promo_account_{n}@x.test") for n in range(1200)
    ]
    softblocks = [make_softblock(n) for n in range(0, 1200, 7)]
    data = write_sources(tmp_path, registrations=signups, softblocks=softblocks)
    assert_matches_reference(
        queries.similar_blocked_handles(spark, data), data, "similar_blocked_handles"
    )


def test_handles_with_few_candidates_avoid_pattern_shuffle(spark, as_on_a_cluster):
    rng = random.Random(7)
    blocked_handles = ["".join(rng.choices(ascii_lowercase, k=20)) for _ in range(100)]
    usernames = [*blocked_handles, *(f"{handle}1" for handle in blocked_handles)]
    users_df = make_df(spark, user_id=list(range(200)), username=usernames)
    with session_settings(spark, NO_AQE_CONF):
        matches_df = find_near_blocked_handles(
            users_df.selectExpr("*", "user_id < 100 AS is_blocked"), 6
        )
        assert len(matches_df.collect()) == 100
    assert max(get_shuffle_row_counts(matches_df)) <= len(usernames)


def test_shared_mailboxes_normalize_dots_case_and_plus_tags(spark, tmp_path):
    aliases = ["tala.m@x.test", " TalaM+1@X.test", "t.a.l.a.m+a+b@x.test"]
    unrelated = ["talam@xtest", "+1@x.test", "+2@x.test", "talam", "talam", None]
    signups = [
        make_registration(n, username=address)
        for n, address in enumerate(aliases + unrelated)
    ]
    data = write_sources(
        tmp_path, registrations=signups * 2, softblocks=[make_softblock(1)]
    )
    (row,) = queries.shared_mailboxes(spark, data).collect()
    assert row[:4] == ("talam@x.test", 3, 1, 2)


def compute_anomaly_scores(spark, handles, corpus):
    corpus_df = make_df(spark, text=["unused", *corpus]).filter(
        "text IS DISTINCT FROM 'unused'"
    )
    return dict(
        with_strangeness(make_df(spark, email_handle=handles), corpus_df).collect()
    )


def test_anomaly_scores_match_manual_calculation(spark):
    # The padded corpus has 8 characters: 4 spaces, 2 line feeds, one "a" and one emoji.
    p_a_given_spaces = (0.001 + 0.01 + 0.989) / (0.001 * 8 + 0.01 * 4 + 0.989 * 2)
    p_end_given_a = (0.001 * 2 + 0.01 + 0.989) / (0.001 * 8 + 0.01 + 0.989)
    expected = {"a": -math.log(p_a_given_spaces * p_end_given_a) / 2, "ab": math.inf}
    assert compute_anomaly_scores(
        spark, ["a", "ab"], ["a", "😀", None]
    ) == pytest.approx(expected)


def test_empty_corpus_returns_null_scores(spark):
    assert compute_anomaly_scores(spark, ["a"], []) == {"a": None}
