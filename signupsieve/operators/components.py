"""Connected components by randomised contraction.

In each step every node merges into the neighbour, or itself, that comes first in a new random
order (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). This removes a
constant fraction of the nodes regardless of graph topology, so even a long chain needs only
O(log n) steps, and fully contracted components drop out immediately.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from signupsieve.operators.hot_keys import HotKeys
from signupsieve.sources.scratch import materialize

# Contraction stops at this many edges. A single task processes the remainder in about a second,
# far faster than a dozen more contraction steps.
MAX_REMAINDER_EDGES = 200_000


def _contract(edges: DataFrame, step: int) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Run one contraction step; return the node-to-parent mapping, parent edges and hot keys."""

    def sort_key(node: Column | str) -> Column:
        return xxhash64(lit(step), node)

    arcs = edges.toDF("node", "neighbour").unionByName(edges.toDF("neighbour", "node"))
    hot_keys = HotKeys.find(arcs, "node")
    min_neighbour = min_by("neighbour", sort_key("neighbour"))
    parent = when(sort_key(min_neighbour) < sort_key("node"), min_neighbour).otherwise(
        col("node")
    )
    parents = materialize(arcs.groupBy("node").agg(parent.alias("parent")), "parents")

    edges_with_parent = hot_keys.join(edges.toDF("node", "other"), parents, "node")
    reversed_edges = edges_with_parent.select(
        col("other").alias("node"), col("parent").alias("other")
    )
    contracted_edges = (
        hot_keys.join(reversed_edges, parents, "node")
        .filter(col("parent") != col("other"))
        .select(
            least("parent", "other").alias("a"), greatest("parent", "other").alias("b")
        )
        .distinct()
    )
    return parents, materialize(contracted_edges, "edges"), hot_keys


def _label_remaining_components(edges: DataFrame) -> DataFrame:
    """Label the components left after contraction, using union-find in a single task."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(a)] = find_root(b)
        labels = {
            "node": list(parents),
            "component": [find_root(node) for node in parents],
        }
        yield pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in labels.items()}
        )

    return edges.coalesce(1).mapInArrow(union_find, "node BIGINT, component BIGINT")


def _order_remaining_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` left after contraction with its depth-first position as ``place``."""

    def traverse_depth_first(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        neighbours, visited = defaultdict(list), {}
        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                neighbours[a].append(b)
                neighbours[b].append(a)
        stack = list(neighbours)
        while stack:
            if (node := stack.pop()) not in visited:
                visited[node] = [len(visited)]
                stack.extend(neighbours[node])
        schema = pa.schema({"node": pa.int64(), "place": pa.list_(pa.int64())})
        yield pa.record_batch([list(visited), list(visited.values())], schema)

    node_order = edges.coalesce(1).mapInArrow(
        traverse_depth_first, "node BIGINT, place ARRAY<BIGINT>"
    )
    return materialize(node_order, "walk")


def _contract_fully(
    edges: DataFrame, max_remainder: int
) -> tuple[list[tuple[DataFrame, HotKeys]], DataFrame]:
    """Contract the graph until at most ``max_remainder`` edges remain.

    Return each step's parent mapping and hot keys, in reverse order, and the remaining edges.
    """
    steps = []
    while not steps or edges.count() > max_remainder:
        parents, edges, hot_keys = _contract(edges, len(steps))
        steps.insert(0, (parents.toDF("child", "node"), hot_keys))
    return steps, edges


def connected_components(
    edges: DataFrame, max_remainder: int = MAX_REMAINDER_EDGES
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by one of the component's nodes.

    ``edges`` must have two 64-bit integer columns. It is read several times, so it should be
    materialized.
    """
    steps, remaining_edges = _contract_fully(edges, max_remainder)
    labels = _label_remaining_components(remaining_edges)
    for children, hot_keys in steps:
        labels = hot_keys.join(children, labels, "node").select(
            col("child").alias("node"), coalesce("component", "node").alias("component")
        )
    return labels


def compute_locality_order(
    edges: DataFrame, max_remainder: int = MAX_REMAINDER_EDGES
) -> DataFrame:
    """Return each ``node`` with a sort key, ``place``, that keeps neighbours close together.

    The key lists the node's ancestors in the contraction hierarchy, starting from the root. Any
    contiguous key range therefore covers a few compact subgraphs.
    """
    steps, remaining_edges = _contract_fully(edges, max_remainder)
    sort_keys = _order_remaining_nodes(remaining_edges)
    for children, hot_keys in steps:
        parent_key = coalesce("place", array(lit(-1).cast("bigint"), "node"))
        sort_keys = hot_keys.join(children, sort_keys, "node").select(
            col("child").alias("node"),
            concat(parent_key, array("child")).alias("place"),
        )
    return sort_keys
