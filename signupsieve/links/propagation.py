"""Propagate risk from softblocked accounts to other users through shared links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col

from signupsieve.links.uses import LINK_KEY, get_link_members, extract_link_uses
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.sources.scratch import materialize

OWN_LABEL_WEIGHT = 0.5
_ITERATIONS_PER_PLAN = 5


def _build_graph(uses: DataFrame, labels: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return all user-link edges, with user labels, for users who share at least one link.

    Users with no shared links are excluded because their risk always equals their label.
    """
    members = materialize(get_link_members(uses, hot_keys).drop("hub"), "link-members")
    linked_users = (
        members.filter(col("users") > 1)
        .select("user_id")
        .distinct()
        .join(labels, "user_id")
    )
    return materialize(
        hot_keys.join(members.drop("users"), linked_users, "user_id", "inner"), "graph"
    )


def propagate_risk(
    registrations: DataFrame, users: DataFrame, iterations: int
) -> DataFrame:
    """Compute each user's ``label`` and propagated ``risk`` from ``is_softblocked``.

    Each iteration sets a link's risk to the mean risk of its users, which limits the influence of
    high-degree links. A user's risk is then half their label plus half the mean risk of their
    links. The means are joined to the graph on their aggregation keys, and iterations within a
    query plan reuse the graph's shuffles, so each iteration shuffles only partial sums.
    """
    labels = users.select("user_id", col("is_softblocked").cast("int").alias("label"))
    uses = extract_link_uses(registrations)
    hot_keys = HotKeys.find(uses, LINK_KEY, "user_id")
    graph = _build_graph(uses, labels, hot_keys)

    weighted_risk = OWN_LABEL_WEIGHT * F.max("label") + (1 - OWN_LABEL_WEIGHT) * avg(
        "link_risk"
    )
    risks = graph.groupBy("user_id").agg(F.max("label").cast("double").alias("risk"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            risks = materialize(risks, "risks")
        link_risks = (
            hot_keys.join(graph.drop("label"), risks, "user_id", "inner")
            .groupBy(*LINK_KEY)
            .agg(avg("risk").alias("link_risk"))
        )
        risks = (
            hot_keys.join(graph, link_risks, LINK_KEY, "inner")
            .groupBy("user_id")
            .agg(weighted_risk.alias("risk"))
        )
    return labels.join(risks, "user_id", "left").withColumn(
        "risk", coalesce("risk", "label")
    )
