"""Optimal segmentation of words into SentencePiece pieces, using a lattice built with joins.

Each word's substrings are exploded and joined with the piece table. The resulting edges are grouped
by word, and the Viterbi algorithm runs over them with Spark's ``aggregate``.

For a unigram model, the cost of a path is the negative sum of its pieces' log probabilities. BPE
scores are merge priorities and must not be summed. For BPE, the cost is instead the list of all
merges that build the path's pieces, in merge order, and costs are compared lexicographically. BPE
always applies the highest-priority merge available, so the lowest-cost path matches it exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    instr,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from signupsieve.llm.pieces import PieceModel
from signupsieve.sources.scratch import materialize

# The Viterbi pass is quadratic in word length, and a merge stores its position in nine bits.
MAX_WORD_CHARS = 512

# A merge packs three fields into one integer: the maximum key in its piece so far, the number of
# merges since that maximum, and its own key. A key is the merged piece's rank followed by its
# position. A merge that depends on a lower-priority merge therefore sorts directly after it.
_KEY_BITS, _WAIT_BITS = 28, 6
# A path also holds one marker per piece: this flag bit, with start, id and end in the lower bits.
# Markers sort after all merges, so the path that continues merging has the lower cost.
_MARKER = 1 << _WAIT_BITS + 2 * _KEY_BITS
_END_BITS = 10
_START_SHIFT = _WAIT_BITS + _KEY_BITS
# Adding this advances a merge or a marker by one position.
_POSITION_INCREMENT = (1 << _START_SHIFT) + 1
# Fixed-point scale for summing log probabilities as integers.
_SCORE_SCALE = 1 << 30
# SentencePiece scores an unknown character this far below the least likely piece.
_UNKNOWN_PENALTY = 10
# Prefix length for pruning: a substring is no longer than the longest piece with the same prefix.
_PREFIX_CHARS = 4


def _find_merge_sequence(text: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece from its characters, or None if unreachable."""
    boundaries = list(range(len(text) + 1))
    merges = []
    max_key = -1
    since_max = 0
    while len(boundaries) > 2:
        spans = zip(boundaries, boundaries[2:])
        keys = [
            ranks[text[a:b]] * MAX_WORD_CHARS + a
            for a, b in spans
            if text[a:b] in ranks
        ]
        if not keys:
            return None
        key = min(keys)
        max_key, since_max = (key, 0) if key > max_key else (max_key, since_max + 1)
        merges.append((max_key << _WAIT_BITS | since_max) << _KEY_BITS | key)
        del boundaries[boundaries.index(key % MAX_WORD_CHARS) + 1]
    return merges


def compute_piece_ranks(model: PieceModel) -> dict[str, int]:
    """Return each piece's dense rank by descending score; 0 is the highest-priority merge."""
    scores = sorted({piece.score for piece in model.pieces}, reverse=True)
    rank_by_score = {score: rank for rank, score in enumerate(scores)}
    return {piece.text: rank_by_score[piece.score] for piece in model.pieces}


def compute_unigram_costs(model: PieceModel) -> dict[str, int]:
    """Return each unigram piece's cost relative to encoding its characters individually."""
    scores = {piece.text: piece.score for piece in model.pieces}
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    return {
        text: round(
            _SCORE_SCALE
            * (sum(scores.get(char, unknown_score) for char in text) - score)
        )
        for text, score in scores.items()
    }


@lru_cache(maxsize=2)
def _build_piece_table(model: PieceModel) -> pa.Table:
    """Map each multi-character ``piece`` to its ``entries``: its cost followed by its marker.

    Costs are relative to the piece's individual characters, so advancing over a single character
    costs nothing.
    """
    costs = (
        compute_piece_ranks(model)
        if model.merges_pairs
        else compute_unigram_costs(model)
    )
    entries = {}
    for piece_id, text, _ in model.pieces:
        cost = (
            _find_merge_sequence(text, costs) if model.merges_pairs else [costs[text]]
        )
        if cost and len(text) > 1:
            entries[text] = [*cost, _MARKER | piece_id << _END_BITS | len(text)]
    return pa.table({"piece": list(entries), "entries": list(entries.values())})


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return one row per piece match. Each word gets at least one, even if ``entries`` is null."""
    pieces = materialize(
        words.sparkSession.createDataFrame(_build_piece_table(model)), "pieces"
    )
    by_prefix = pieces.groupBy(substring("piece", 1, _PREFIX_CHARS).alias("head"))
    max_lengths = by_prefix.agg(F.max(F.length("piece")).alias("reach"))
    start = col("start")
    end = col("end")
    length = col("length")
    max_end = least(start + greatest("reach", lit(_PREFIX_CHARS - 1)), length)
    return (
        words.withColumn("length", greatest(F.length("word"), lit(2)))
        .withColumn("start", explode(sequence(lit(0), length - 2)))
        .withColumn("head", substring("word", start + 1, _PREFIX_CHARS))
        .join(broadcast(max_lengths), "head", "left")
        .withColumn("end", explode(sequence(start + 2, max_end)))
        .withColumn("piece", substring("word", start + 1, end - start))
        .join(broadcast(pieces), "piece", "left")
        .filter(col("entries").isNotNull() | (end == 2))
    )


def _concat_arrays(first: Column, second: Column) -> Column:
    """Concatenate two arrays. ``concat`` is far slower inside lambdas, which get no codegen."""
    return flatten(array(first, second))


def _best_path_markers(edges: Column, model: PieceModel) -> Column:
    """Return the lowest-cost path's markers in order, followed by an end-of-word sentinel.

    Edges must be sorted by end position. The accumulator holds the best path to each position so
    far, and each position is initialised with the previous position's path.
    """

    def extend_path(path: Column, edge: Column) -> Column:
        if model.merges_pairs:
            return sort_array(
                _concat_arrays(path, transform(edge.entries, lambda x: x + edge.shift))
            )
        # Compare total cost first. Break ties by the later last piece, then the longer one.
        new_entries = array(
            path[0] + edge.entries[0], -edge.end, edge.entries[1] + edge.shift
        )
        return _concat_arrays(new_entries, path)

    def relax_edge(paths: Column, edge: Column) -> Column:
        last_path = element_at(paths, -1)
        gap = edge.end - size(paths)
        finalised_paths = (
            when(edge.end == size(paths), paths)
            .when(edge.end < size(paths), F.slice(paths, 1, edge.end))
            .otherwise(_concat_arrays(paths, array_repeat(last_path, gap)))
        )
        prefix_path = coalesce(get(paths, edge.start), last_path)
        return array_append(
            finalised_paths, least(last_path, extend_path(prefix_path, edge))
        )

    def extract_markers(paths: Column) -> Column:
        return sort_array(
            F.filter(element_at(paths, -1), lambda entry: entry >= _MARKER)
        )

    end_marker = F.length("word") * _POSITION_INCREMENT + _MARKER
    empty_path = array(end_marker) if model.merges_pairs else array(lit(0), end_marker)
    return aggregate(edges, array(empty_path), relax_edge, extract_markers)


def _character_ids(character: Column, model: PieceModel) -> Column:
    """Return a character's piece id, falling back to its byte ids if it is out of vocabulary."""
    char_pieces = [piece for piece in model.pieces if len(piece.text) == 1]
    position = instr(lit("".join(piece.text for piece in char_pieces)), character)
    char_ids, byte_ids = (
        split(lit(" ".join(map(str, ids))), " ").cast("array<int>")
        for ids in ([piece.id for piece in char_pieces], model.byte_ids)
    )
    hex_pairs = regexp_extract_all(F.hex(character), lit(".."), 0)
    fallback_ids = transform(
        hex_pairs, lambda pair: byte_ids[conv(pair, 16, 10).cast("int")]
    )
    return when(position > 0, array(char_ids[position - 1])).otherwise(fallback_ids)


def _ids(markers: Column, model: PieceModel) -> Column:
    """Decode markers to piece ids, filling the gaps between them with single-character ids."""

    def decode_marker(marker: Column, index: Column) -> Column:
        start = shiftright(marker - _MARKER, _START_SHIFT).cast("int")
        piece_id = shiftright(marker % (1 << _START_SHIFT), _END_BITS).cast("int")
        prev_end = coalesce(get(markers, index - 1) % (1 << _END_BITS), lit(0)).cast(
            "int"
        )
        gap_ids = transform(
            sequence(prev_end + 1, start),
            lambda position: _character_ids(substring("word", position, 1), model),
        )
        ids = when(index < size(markers) - 1, array(piece_id)).otherwise(array())
        return when(prev_end == start, ids).otherwise(
            _concat_arrays(flatten(gap_ids), ids)
        )

    return flatten(transform(markers, decode_marker))


def segment_words(words: DataFrame, model: PieceModel, partitions: int) -> DataFrame:
    """Add piece ``ids`` to rows with a distinct ``word`` of 1 to ``MAX_WORD_CHARS`` characters.

    Rows are repartitioned by word first, so edges are grouped within partitions without a shuffle.
    Ties between equal-cost paths go to the one with the longer last piece.
    """
    partitioned = words.repartition(partitions, "word").sortWithinPartitions("word")
    shift = (col("start") * _POSITION_INCREMENT).alias("shift")
    edge = when(col("entries").isNotNull(), struct("end", "start", "entries", shift))
    return (
        _build_lattice_edges(partitioned, model)
        .groupBy("word", *(name for name in words.columns if name != "word"))
        .agg(sort_array(collect_list(edge)).alias("edges"))
        .withColumn("markers", _best_path_markers(col("edges"), model))
        .select(*words.columns, _ids(col("markers"), model).alias("ids"))
    )
