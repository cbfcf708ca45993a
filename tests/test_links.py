"""Tests for account rings and hop distances on long chains and oversized rings, which the sample data lacks."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from signupsieve import Warehouse
from signupsieve.links import distance, queries
from signupsieve.links.distance import distances
from signupsieve.links.rings import get_link_memberships, get_users_with_status
from signupsieve.sources.scratch import materialize
from tests.support import assert_matches_reference, make_df
from tests.tables import at, make_registration, make_softblock, write_sources


def make_chained_registrations(users, prefix):
    """Build registrations that link each user to the next, alternating shared device and IP address."""
    return [
        make_registration(
            user, device_id=f"{prefix}-{n // 2}", ip_address=f"{prefix}-{(n + 1) // 2}"
        )
        for n, user in enumerate(users)
    ]


def test_long_chain_is_fully_traversed(spark, tmp_path):
    users = random.Random(5).sample(range(10**6), 3000)
    signups = make_chained_registrations(users, "c")
    data = write_sources(
        tmp_path, registrations=signups, softblocks=[make_softblock(users[0])]
    )
    expected = {(user, hops, users[0]) for hops, user in enumerate(users)}
    assert set(queries.block_distance(spark, data).collect()) == expected
    rings = queries.account_rings(spark, data).drop("user_id").distinct()
    assert rings.collect() == [(min(users), len(users), 1)]


def test_search_count_is_bounded_when_chain_exceeds_block_size(spark):
    users = np.random.default_rng(0).permutation(110_000)
    links = np.tile(np.arange(len(users) - 1), 2)
    memberships = make_df(
        spark,
        link_value=links.astype(str),
        link_type=["ip"] * len(links),
        user_id=np.concatenate([users[:-1], users[1:]]),
        hub=np.minimum(users[:-1], users[1:])[links],
    )
    with patch.object(distance, "_searched", wraps=distance._searched) as search_spy:
        distances_pdf = distances(
            materialize(memberships, "chain"), make_df(spark, user_id=users[:1])
        ).toPandas()
    assert (
        list(distances_pdf.sort_values("hops").user_id) == list(users)
        and search_spy.call_count <= 7
    )
    assert (
        set(distances_pdf.nearest_user) == {users[0]}
        and distances_pdf.hops.max() == len(users) - 1
    )


@pytest.mark.parametrize("block_size", [1, 30])
def test_distances_match_reference_when_rings_exceed_block_size(
    spark, as_on_a_cluster, tmp_path, block_size
):
    rng = random.Random(6)
    random_signups = [
        make_registration(
            n, device_id=f"d{rng.randrange(60)}", ip_address=f"a{rng.randrange(60)}"
        )
        for n in range(150)
    ]
    multi_device_signups = [
        make_registration(7, device_id=f"d{device}") for device in range(25)
    ]
    chains = make_chained_registrations(
        [3, *range(200, 209)], "tail"
    ) + make_chained_registrations(range(300, 311), "tie")
    data = write_sources(
        tmp_path,
        registrations=random_signups
        + multi_device_signups
        + chains
        + make_chained_registrations(range(400, 440), "clean"),
        softblocks=[make_softblock(user) for user in (1, 2, 300, 310, 999)],
    )
    registrations, softblocks = map(
        Warehouse(spark, data).events, ("registrations", "softblocks")
    )
    blocked_users = get_users_with_status(registrations, softblocks).where(
        "is_softblocked"
    )
    distances_df = distances(
        get_link_memberships(registrations), blocked_users, block_size
    )
    assert_matches_reference(distances_df, data, "block_distance")
    assert distances_df.where("user_id = 305").collect() == [(305, 5, 300)]


def test_links_exceeding_max_link_users_are_ignored(spark, tmp_path):
    signups = [make_registration(user, device_id="three") for user in (1, 2, 3, 3)]
    signups += [make_registration(user, ip_address="three") for user in (4, 5, 6, 7)]
    data = write_sources(tmp_path, registrations=signups)
    rings = queries.account_rings(spark, data, max_link_users=3).select(
        "user_id", "ring_id"
    )
    assert dict(rings.collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7}


def test_campaign_session_gap_is_inclusive(spark, tmp_path):
    times = ["10:29", "10:59", "11:29", "11:59:00.000001", "12:00", "12:00"]
    signups = [
        make_registration(n, f"2024-01-10 {time}", device_id="d")
        for n, time in enumerate(times)
    ]
    data = write_sources(
        tmp_path, registrations=signups * 2, softblocks=[make_softblock(0)]
    )
    campaigns = (
        queries.signup_campaigns(spark, data)
        .orderBy("started_at")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values())[2:] for row in campaigns] == [
        (at("2024-01-10 10:29"), at("2024-01-10 11:29"), 3, 1),
        (at("2024-01-10 11:59:00.000001"), at("2024-01-10 12:00"), 3, 0),
    ]
