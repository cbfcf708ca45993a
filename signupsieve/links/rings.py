"""Detect rings of accounts connected through shared devices and IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from signupsieve.links.uses import LINK_KEY, get_link_members, extract_valid_link_uses
from signupsieve.operators.components import connected_components
from signupsieve.operators.hot_keys import HotKeys, skew_aware_join
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring import evidence
from signupsieve.sources.scratch import materialize

MAX_LINK_USERS = 100


def get_link_memberships(
    registrations: DataFrame, max_link_users: int = MAX_LINK_USERS
) -> DataFrame:
    """Return the ``get_link_members`` rows for links that connect accounts.

    Only non-placeholder links with two to ``max_link_users`` users are included. A gateway with
    more users is not evidence that they are related.
    """
    uses = extract_valid_link_uses(registrations)
    members = get_link_members(uses, HotKeys.find(uses, LINK_KEY))
    linked_members = members.filter(col("users").between(2, max_link_users))
    return materialize(linked_members.drop("users"), "memberships")


def find_ring_components(members: DataFrame) -> DataFrame:
    """Find the connected ``component`` of each ``user_id`` from ``get_link_memberships``.

    A link's users connect only to its hub, so n users produce n - 1 edges rather than all pairs.
    """
    edges = members.select("user_id", "hub").filter(col("user_id") != col("hub"))
    return materialize(
        connected_components(edges).withColumnRenamed("node", "user_id"), "rings"
    )


def get_users_with_status(registrations: DataFrame, softblocks: DataFrame) -> DataFrame:
    """Return one row per registered user with an ``is_softblocked`` flag."""
    events = union_by_name(
        registrations.select("user_id", col("event_timestamp").alias("registered_at")),
        evidence.get_softblock_events(softblocks).withColumnRenamed(
            "event_timestamp", "blocked_at"
        ),
    )
    return (
        events.groupBy("user_id")
        .agg(
            count("registered_at").alias("signups"),
            count("blocked_at").alias("softblocks"),
        )
        .filter(col("signups") > 0)
        .select("user_id", (col("softblocks") > 0).alias("is_softblocked"))
    )


def describe_rings(users: DataFrame, components: DataFrame) -> DataFrame:
    """Return each user's ring ID, ring size and number of softblocked ring members.

    ``users`` is the output of ``get_users_with_status``. A ring's ID is its smallest user ID.
    """
    ring_stats = (
        users.join(components, "user_id")
        .groupBy("component")
        .agg(
            F.min("user_id").alias("first"),
            count("*").alias("size"),
            count_if("is_softblocked").alias("blocked"),
        )
    )
    return users.join(
        skew_aware_join(components, ring_stats, "component"), "user_id", "left"
    ).select(
        "user_id",
        coalesce("first", "user_id").alias("ring_id"),
        coalesce("size", lit(1)).alias("ring_size"),
        coalesce("blocked", col("is_softblocked").cast("int")).alias(
            "softblocked_members"
        ),
    )
