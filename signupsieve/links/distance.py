"""Compute the shortest-path distance from each account to the nearest softblocked account.

A join-based breadth-first search costs one Spark job per hop, and fraud rings form long chains.
Instead, the links are partitioned once into blocks by locality, and each task traverses a whole
block. Users with links in multiple blocks are boundary users. Only their distances are exchanged,
and only blocks with updated distances are searched again. The number of jobs therefore depends on
how often a shortest path crosses a block boundary, rather than on its length.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    spark_partition_id,
    struct,
    when,
)

from signupsieve.links.uses import LINK_KEY
from signupsieve.operators.components import compute_locality_order
from signupsieve.operators.hot_keys import skew_aware_join
from signupsieve.operators.unions import union_by_name
from signupsieve.sources.scratch import materialize

# Approximate number of memberships processed per task.
MEMBERSHIPS_PER_BLOCK = 200_000


def _assign_blocks(members: DataFrame, memberships_per_block: int) -> DataFrame:
    """Return ``block``, ``link`` and ``user_id`` per membership, partitioned by hub locality."""
    num_blocks = math.ceil(members.count() / memberships_per_block)
    memberships = members.select(
        concat_ws(" ", *LINK_KEY).alias("link"), "user_id", "hub"
    )
    if num_blocks <= 1:
        return memberships.select(lit(0).alias("block"), "link", "user_id")
    locality_order = compute_locality_order(
        members.select("user_id", "hub").filter("user_id != hub")
    )
    with_locality = materialize(
        skew_aware_join(memberships, locality_order.toDF("hub", "place"), "hub"),
        "placed-links",
    )
    partitioned = with_locality.repartitionByRange(num_blocks, "place", "link")
    block_id = spark_partition_id().alias("block")
    return materialize(partitioned.select(block_id, "link", "user_id"), "blocks")


def _searched(blocks: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the ``distance`` of users reachable from ``starts``, one row per user and block."""

    def search_block(block: pa.Table, seeds: pa.Table) -> pa.Table:
        def build_csr(
            keys: np.ndarray, values: np.ndarray
        ) -> tuple[list[int], list[int]]:
            return [0, *np.bincount(keys).cumsum().tolist()], values[
                np.argsort(keys)
            ].tolist()

        user_ids, user_indices = np.unique(
            block["user_id"].to_numpy(), return_inverse=True
        )
        link_indices = pc.dictionary_encode(
            block["link"].combine_chunks()
        ).indices.to_numpy()
        (user_offsets, user_links), (link_offsets, link_users) = build_csr(
            user_indices, link_indices
        ), build_csr(link_indices, user_indices)
        visited_users = bytearray(len(user_offsets))
        visited_links = bytearray(len(link_offsets))

        seed_indices = np.searchsorted(user_ids, seeds["user_id"].to_numpy()).tolist()
        queue = sorted(
            zip(
                *(field.to_pylist() for field in seeds["distance"].flatten()),
                seed_indices,
            )
        )
        results = []
        while queue:
            hops, source_id, user = entry = heapq.heappop(queue)
            if visited_users[user]:
                continue
            visited_users[user] = True
            results.append(entry)
            for link in user_links[user_offsets[user] : user_offsets[user + 1]]:
                if not visited_links[link]:
                    visited_links[link] = True
                    for neighbour in link_users[
                        link_offsets[link] : link_offsets[link + 1]
                    ]:
                        heapq.heappush(queue, (hops + 1, source_id, neighbour))

        hops, source_ids, reached_indices = np.array(results, np.int64).reshape(-1, 3).T
        distance = pa.record_batch(
            {"hops": hops.astype(np.int32), "nearest_user": source_ids}
        )
        return pa.table(
            {
                "user_id": user_ids[reached_indices],
                "distance": distance.to_struct_array(),
            }
        )

    schema = "user_id BIGINT, distance STRUCT<hops: INT, nearest_user: BIGINT>"
    return (
        blocks.groupBy("block")
        .cogroup(starts.groupBy("block"))
        .applyInArrow(search_block, schema)
    )


def _compute_boundary_distances(
    blocks: DataFrame, user_blocks: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the final ``distance`` of the sources and all reachable boundary users."""
    boundary_users = (
        user_blocks.groupBy("user_id")
        .count()
        .filter(col("count") > 1)
        .select("user_id")
    )
    boundary_users = materialize(boundary_users, "borders")
    is_new = col("is_new")
    best_distances = materialize(sources.withColumn("is_new", lit(True)), "distances")
    while not boundary_users.isEmpty() and not best_distances.filter(is_new).isEmpty():
        active_blocks = (
            user_blocks.join(best_distances.filter(is_new), "user_id")
            .select("block")
            .distinct()
        )
        # Small enough to broadcast: at most one ID per block.
        active_blocks = broadcast(materialize(active_blocks, "active-blocks"))
        starts = user_blocks.join(active_blocks, "block").join(
            best_distances, "user_id"
        )
        candidates = _searched(blocks.join(active_blocks, "block"), starts).join(
            boundary_users, "user_id"
        )
        min_distance = F.min("distance")
        previous_distance = F.min(when(is_new.isNotNull(), col("distance")))
        updated = union_by_name(best_distances, candidates).groupBy("user_id")
        updated = updated.agg(
            min_distance.alias("distance"),
            (~min_distance.eqNullSafe(previous_distance)).alias("is_new"),
        )
        best_distances = materialize(updated, "distances")
    return best_distances.drop("is_new")


def distances(
    members: DataFrame,
    sources: DataFrame,
    memberships_per_block: int = MEMBERSHIPS_PER_BLOCK,
) -> DataFrame:
    """Return ``hops`` and the smallest ``nearest_user`` for every user connected to a source.

    Args:
        members: Ring memberships.
        sources: The distinct ``user_id`` values to measure from. They are returned with 0 hops.
        memberships_per_block: Target block size. Does not affect the result.
    """
    blocks = _assign_blocks(members, memberships_per_block)
    # Each user has at most one row per block, so the joins below have no hot keys.
    user_blocks = materialize(blocks.select("user_id", "block").distinct(), "presences")
    zero_distance = struct(lit(0).alias("hops"), col("user_id").alias("nearest_user"))
    seed_distances = _compute_boundary_distances(
        blocks, user_blocks, sources.select("user_id", zero_distance.alias("distance"))
    )
    candidates = union_by_name(
        seed_distances, _searched(blocks, user_blocks.join(seed_distances, "user_id"))
    )
    nearest = candidates.groupBy("user_id").agg(F.min("distance").alias("distance"))
    return nearest.select("user_id", "distance.*")
