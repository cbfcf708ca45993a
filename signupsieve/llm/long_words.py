"""Segmentation of words that are too long for the fold in ``piece_lattice``.

Each word is segmented in full, giving the same result as the lattice: BPE models apply merges from
a heap, and unigram models use the Viterbi algorithm. For a word of length n, this takes at most
``O(n log n)`` time and ``O(n)`` memory.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from signupsieve.llm.piece_lattice import compute_piece_ranks, compute_unigram_costs
from signupsieve.llm.pieces import PieceModel
from signupsieve.llm.texts import apply_batched_udf


class _Segmenter:
    """Encode words of any length as piece ids."""

    def __init__(self, model: PieceModel):
        self._ids = {piece.text: piece.id for piece in model.pieces}
        self._byte_ids = model.byte_ids
        self._merges_pairs = model.merges_pairs
        self._costs = (
            compute_piece_ranks(model)
            if model.merges_pairs
            else compute_unigram_costs(model)
        )
        self._longest = max(map(len, self._ids))

    def ids(self, words: pa.Array) -> pa.Array:
        piece_ids = [list(self._word_ids(word)) for word in words.to_pylist()]
        return pa.array(piece_ids, pa.list_(pa.int32()))

    def _word_ids(self, word: str) -> Iterator[int]:
        start = 0
        ends = self._merged(word) if self._merges_pairs else self._likeliest(word)
        while start < len(word):
            piece, start = word[start : ends[start]], ends[start]
            if piece in self._ids:
                yield self._ids[piece]
            else:
                yield from (self._byte_ids[byte] for byte in piece.encode())

    def _merged(self, word: str) -> array:
        """Apply BPE merges and return each piece's end offset, indexed by its start offset.

        Merges of equal rank are applied left to right.
        """
        size = len(word)
        ends = array("i", range(1, size + 1))
        prev_starts = array("i", range(-1, size))

        def get_merge_key(start: int) -> int | None:
            """Pack the rank and position of a merge with the next piece into one heap key."""
            if start < 0 or ends[start] == size:
                return None
            rank = self._costs.get(word[start : ends[ends[start]]])
            return None if rank is None else rank * size + start

        heap = [key for key in map(get_merge_key, range(size)) if key is not None]
        heapify(heap)
        while heap:
            key = heappop(heap)
            start = key % size
            if key != get_merge_key(start):
                continue
            # Mark the consumed right piece as the last piece so it produces no further merges.
            right_start = ends[start]
            ends[start], ends[right_start] = ends[right_start], size
            prev_starts[ends[start]] = start
            for candidate in (get_merge_key(prev_starts[start]), get_merge_key(start)):
                if candidate is not None:
                    heappush(heap, candidate)
        return ends

    def _likeliest(self, word: str) -> array:
        """Run Viterbi decoding and return each piece's end offset, indexed by its start offset.

        Ties between equal-cost paths resolve to the one with the longer last piece.
        """
        path_costs = array("q", [0])
        starts = array("i", [0])
        for end in range(1, len(word) + 1):
            best = (path_costs[-1], end - 1)
            for start in range(max(end - self._longest, 0), end - 1):
                if (cost := self._costs.get(word[start:end])) is not None:
                    best = min(best, (path_costs[start] + cost, start))
            path_costs.append(best[0])
            starts.append(best[1])
        end, ends = len(word), array("i", [0]) * len(word)
        while end:
            ends[starts[end]] = end
            end = starts[end]
        return ends


def segment_long_words(
    words: DataFrame, model: PieceModel, partitions: int
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each ``word``, regardless of its length."""
    ids = apply_batched_udf(_Segmenter(model).ids, "ARRAY<INT>", "word")
    return words.repartition(partitions, "word").withColumn("ids", ids)
