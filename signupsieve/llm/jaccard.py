"""Exact Jaccard similarity self-join on word shingles, with prefix filtering on multiple orderings.

Two matching sets share a prefix token under every global token ordering, so a candidate pair is
verified only if its prefixes overlap under all of the orderings used (Rong et al., "Efficient and
scalable processing of string similarity join", 2013).

Candidate pairs are never materialized as rows, because a single near-duplicate cluster may contain
a third of the corpus:

1. Identical sets are deduplicated to one representative.
2. Each set is assigned an anchor, the most central set with which it shares a prefix token. Sets
   that match their anchor form a closed cell: they are connected through the anchor and need no
   pairwise comparison. The anchor's remaining sets form an open cell.
3. Cells are split into blocks of bounded size. A set probes the blocks of every higher-weight cell
   with which it shares a prefix token, and those of its own cell if it is open. A task indexes one
   block, then filters and verifies the probe rows (``is_visitor``) as they stream through. A block
   with many probes is replicated across salt buckets (``lane``).

The cost is quadratic in cluster size only when many sets fall just below the similarity threshold,
and that work is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    array_min,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from signupsieve.llm.frames import join_lookup, deduplicate_by_doc_id, exclude_keys
from signupsieve.llm.shingles import Similarity, prefixed_sets, set_summaries
from signupsieve.operators.components import connected_components
from signupsieve.operators.hot_keys import HotKeys, skew_aware_join
from signupsieve.operators.unions import union_by_name
from signupsieve.sources.scratch import materialize

# Target number of sets per block. A set with more than _SET_TOKENS tokens counts as multiple sets.
SETS_PER_BLOCK = 512
_SET_TOKENS = 1024


class _BitSets:
    """Token sets stored as a bit matrix for one-to-many intersection counts."""

    def __init__(self, sets: list[np.ndarray]):
        self._tokens, indices = np.unique(np.concatenate(sets), return_inverse=True)
        self._bits = np.zeros((len(sets), len(self._tokens) // 64 + 1), np.int64)
        rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        np.bitwise_or.at(self._bits, (rows, indices >> 6), 1 << (indices & 63))

    def overlaps(self, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return each given row's intersection size with ``tokens``, which must be ascending."""
        indices = np.searchsorted(self._tokens, tokens)
        indices = indices[self._tokens.take(indices, mode="clip") == tokens]
        group_starts = np.flatnonzero(np.diff(indices >> 6, prepend=-1))
        masks = np.bitwise_or.reduceat(1 << (indices & 63), group_starts)
        intersection = self._bits[rows[:, None], indices[group_starts] >> 6] & masks
        return np.bitwise_count(intersection.view(np.uint64)).sum(
            axis=1, dtype=np.int64
        )


class _Block:
    """In-memory index of the build-side sets in one block."""

    def __init__(self, build_rows: list[dict], similarity: Similarity):
        self._similarity = similarity
        self._ids, self._sizes = np.array(
            [(row["id"], row["size"]) for row in build_rows]
        ).T
        self._tokens = _BitSets([row["tokens"] for row in build_rows])
        self._prefixes = [
            _BitSets(prefixes)
            for prefixes in zip(*(row["prefixes"] for row in build_rows))
        ]
        self._connected = np.arange(len(build_rows))

    def partners(self, probe: dict, spanning: bool) -> np.ndarray:
        """Return the ids matching ``probe``; if ``spanning``, only one per known component."""
        rows = np.flatnonzero((self._ids > probe["id"]) | (not probe["is_at_home"]))
        for prefixes, prefix in zip(self._prefixes, probe["prefixes"]):
            rows = rows[prefixes.overlaps(prefix, rows) > 0]
            if not len(rows):
                return rows
        overlap_counts = self._tokens.overlaps(probe["tokens"], rows)
        rows = rows[
            self._similarity.holds(overlap_counts, self._sizes[rows], probe["size"])
        ]
        if spanning and len(rows) > 1:
            components, first_indices = np.unique(
                self._connected[rows], return_index=True
            )
            self._connected[np.isin(self._connected, components)] = components[0]
            rows = rows[first_indices]
        return self._ids[rows]


def _find_similar_pairs_in_blocks(
    rows: Iterable[dict], similarity: Similarity, spanning: bool
) -> Iterator[tuple[int, int]]:
    """Yield matching id pairs per block. Each block's build rows must precede its probe rows."""
    for _, block_rows in groupby(rows, itemgetter("cell", "block", "lane")):
        build_rows, block = [], None
        for row in block_rows:
            if not row["is_visitor"]:
                build_rows.append(row)
            elif build_rows:
                block = block or _Block(build_rows, similarity)
                for match_id in block.partners(row, spanning).tolist():
                    yield row["id"], match_id


def _build_postings(sets: DataFrame, *columns: Column | str) -> DataFrame:
    return sets.select("id", *columns, explode(col("prefixes")[0]).alias("token"))


class JaccardJoin:
    """Find near-duplicate documents by Jaccard similarity.

    Text is split on ASCII whitespace, with only A-Z lowercased. A text with no words has an empty
    shingle set and never matches; neither does a row with a null id. Rows with the same id are
    deduplicated, keeping the maximum text. The similarity threshold is inclusive.

    Attributes:
        docs: The documents, one row per id.
        members: Each ``doc_id`` with ``n_shingles`` and its ``representative``, the smallest id
            with an identical shingle set.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        block_sets: int = SETS_PER_BLOCK,
    ):
        self.docs = deduplicate_by_doc_id(docs)
        self._similarity = similarity
        self._block_sets = block_sets

        texts = self.docs.select(col("doc_id").cast("long"), "text")
        summaries = materialize(
            set_summaries(texts, similarity.shingle_words), "set-summaries"
        )
        distinct_sets = materialize(
            summaries.where(col("doc_id").isNotNull() & (col("size") > 0))
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("id"), any_value("sample").alias("sample")),
            "distinct-sets",
        )
        representative = when(col("doc_id").isNotNull(), coalesce("id", "doc_id"))
        self.members = materialize(
            skew_aware_join(
                summaries, distinct_sets.select("digest", "id"), "digest"
            ).select(
                "doc_id",
                col("size").alias("n_shingles"),
                representative.alias("representative"),
            ),
            "members",
        )
        duplicate_ids = self.members.where(
            col("doc_id") != col("representative")
        ).select("doc_id")
        prefixed = prefixed_sets(
            texts.dropna(subset="doc_id"), duplicate_ids, distinct_sets, similarity
        )
        self._sets = materialize(prefixed, "prefixed-sets")
        self._hot = HotKeys.find(_build_postings(self._sets), "token")

    def links(self) -> DataFrame:
        """Return each matching pair of representatives once, with ``doc_id`` < ``other_id``.

        A cluster of n near duplicates has up to n * n / 2 pairs; ``components`` avoids that cost.
        """
        return self._compare(
            self._cells(self._sets, attempt=0, may_close=False), spanning=False
        )

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest id in the connected component.

        ``component_id`` is null for rows with a null id.
        """
        cells = self._settled_cells()
        anchored = cells.where(
            col("cell.is_closed") & (col("id") != col("cell.anchor"))
        )
        edges = self._compare(cells, spanning=True).union(
            anchored.select("id", "cell.anchor")
        )
        nodes = materialize(
            connected_components(materialize(edges, "links")), "components"
        )
        min_ids = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
        component_ids = join_lookup(nodes, min_ids, "component").select(
            col("node").alias("representative"), "smallest"
        )
        return join_lookup(self.members, component_ids, "representative").select(
            "doc_id",
            "n_shingles",
            coalesce("smallest", "representative").alias("component_id"),
            "representative",
        )

    def _cells(self, sets: DataFrame, attempt: int, may_close: bool) -> DataFrame:
        """Assign each set ``id`` a ``cell``, which sorts by weight, and a ``block`` within it."""
        postings = _build_postings(sets, struct("rarity", "id").alias("rank"))
        min_ranks = postings.groupBy("token").agg(F.min("rank").alias("leader"))
        anchors = materialize(
            self._hot.join(
                postings.drop("rank"),
                materialize(min_ranks, "leaders"),
                "token",
                "inner",
            )
            .groupBy("id")
            .agg(F.min("leader")["id"].alias("anchor")),
            "anchors",
        )

        set_structs = sets.select(
            "id", struct("size", "tokens", "prefixes").alias("own")
        )
        prefixes_overlap = zip_with("own.prefixes", "other.prefixes", arrays_overlap)
        overlap_count = size(array_intersect("own.tokens", "other.tokens")).cast("long")
        matches_anchor = (col("id") == col("anchor")) | (
            array_min(prefixes_overlap)
            & self._similarity.holds(overlap_count, col("own.size"), col("other.size"))
        )
        pairs = HotKeys.find(anchors, "anchor").join(
            anchors.join(set_structs, "id"),
            set_structs.toDF("anchor", "other"),
            "anchor",
            "inner",
        )
        cell_members = materialize(
            pairs.select(
                "id",
                "anchor",
                (matches_anchor & may_close).alias("is_closed"),
                greatest(size("own.tokens"), lit(_SET_TOKENS)).alias("own_weight"),
            ),
            "followers",
        )

        cell_key = ("anchor", "is_closed")
        weights = cell_members.groupBy(*cell_key).agg(
            F.sum("own_weight").alias("weight")
        )
        num_blocks = ceil(col("weight") / (self._block_sets * _SET_TOKENS))
        cell = struct(
            "weight",
            *cell_key,
            lit(attempt).alias("attempt"),
            num_blocks.alias("blocks"),
        )
        assignments = join_lookup(cell_members, weights, cell_key, "inner").select(
            "id", cell.alias("cell"), pmod(xxhash64("id"), num_blocks).alias("block")
        )
        return materialize(assignments, "cells")

    def _settled_cells(self) -> DataFrame:
        """Assign all sets to cells, re-anchoring oversized open cells until progress stalls."""
        is_oversized = ~col("cell.is_closed") & (col("cell.blocks") > 4)
        sets = self._sets
        finalized = []
        previous_count = float("inf")
        for attempt in count():
            cells = self._cells(sets, attempt, may_close=True)
            remaining_count = cells.where(is_oversized).count()
            if not 0 < remaining_count < 0.9 * previous_count:
                return union_by_name(*finalized, cells)
            finalized.append(cells.where(~is_oversized))
            sets = self._sets.join(cells.where(is_oversized), "id", "left_semi")
            previous_count = remaining_count

    def _visits(self, cells: DataFrame) -> DataFrame:
        """Return every ``cell`` and ``block`` that each set ``id`` must probe."""
        assignments = cells.toDF("id", "home", "home_block")
        postings = _build_postings(
            self._sets.join(assignments, "id"), "home", "home_block"
        )
        cell_tokens = postings.select("token", col("home").alias("cell")).distinct()
        cell = col("cell")
        source_cell = col("home")
        block = col("block")
        first_block = when(cell == source_cell, col("home_block")).otherwise(0)
        probes = (
            self._hot.join(
                postings, materialize(cell_tokens, "cell-tokens"), "token", "inner"
            )
            .where((cell > source_cell) | ((cell == source_cell) & ~cell["is_closed"]))
            .drop("token")
            .distinct()
            .withColumn("block", explode(sequence(first_block, cell["blocks"] - 1)))
            .withColumn("is_at_home", (cell == source_cell) & (block == first_block))
        )
        return materialize(probes.drop("home", "home_block"), "visits")

    def _compare(self, cells: DataFrame, spanning: bool) -> DataFrame:
        similarity = self._similarity

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in batch.to_pandas().to_dict("records")
            )
            for pairs in batched(
                _find_similar_pairs_in_blocks(rows, similarity, spanning), 100_000
            ):
                yield pa.record_batch(list(np.sort(pairs).T), ["doc_id", "other_id"])

        probes = self._visits(cells)
        block_key = ("cell", "block")
        num_salts = col("lanes")
        salt_counts = probes.groupBy(*block_key).agg(
            ceil(F.count("*") / self._block_sets).alias("lanes")
        )
        block_rows = union_by_name(
            cells.withColumns({"is_visitor": lit(False), "is_at_home": lit(True)}),
            probes.withColumn("is_visitor", lit(True)),
        )
        probe_salt = array(pmod(xxhash64("id", "block"), num_salts))
        salts = when(col("is_visitor"), probe_salt).otherwise(
            sequence(lit(0), num_salts - 1)
        )
        return (
            join_lookup(block_rows, salt_counts, block_key, "inner")
            .join(self._sets.drop("rarity"), "id")
            .withColumn("lane", explode(salts))
            .repartition(*block_key, "lane")
            .sortWithinPartitions(*block_key, "lane", "is_visitor")
            .mapInArrow(compare_partition, "doc_id BIGINT, other_id BIGINT")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster; see ``JaccardJoin``."""
    join = JaccardJoin(docs, similarity)
    duplicates = join.components().where(col("doc_id") != col("component_id"))
    return exclude_keys(
        join.docs, col("doc_id").cast("long"), duplicates.select("doc_id")
    )
