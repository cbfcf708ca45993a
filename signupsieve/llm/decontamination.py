"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed is a mask that hashes some positions of a word sequence and ignores the others. The
masks are chosen so that, wherever the allowed substitutions fall in a window, at least one mask
avoids them all (Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005). Joining on
seed hashes therefore misses no overlaps, and each hit is then verified word by word. An item that
is too short for the masks gets a single seed instead: the hash of all its words.

The corpus is scanned once. A fixed-size Bloom filter discards nearly all its seeds before the join,
so only hits are shuffled. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    flatten,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from signupsieve.functions.names import make_unique_column_name
from signupsieve.llm.frames import join_lookup, row_key, exclude_keys
from signupsieve.operators.hot_keys import skew_aware_join
from signupsieve.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Maximum number of 64-bit cells in the Bloom filter. Sized for ten million benchmark words;
# larger benchmarks only send more false positives to the join.
FILTER_CELLS = 1 << 22

# Split texts into overlapping chunks so that no downstream row holds an entire long text.
_CHUNK_WORDS = 256


@dataclass(frozen=True)
class OverlapRule:
    """Matching criteria for an overlap between a document and a benchmark item.

    Attributes:
        window: Number of consecutive word positions compared between the aligned texts.
        substitutions: Maximum mismatches per window. Positions beyond either end of a text are
            mismatches. An item too short to meet this threshold must occur in full, even if it is
            a single word.
        min_item_words: Minimum item length that the masks detect. Shorter items are hashed in full.
        masks: Spaced seed masks, where 1 marks a position included in the hash.

    Raises:
        ValueError: If the masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self):
        mask_placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        is_lossless = all(
            any(positions.isdisjoint(substituted) for positions in mask_placements)
            for substituted in combinations(range(self.window), self.substitutions)
        )
        if not is_lossless or self.window - self.lead > self.min_item_words:
            raise ValueError(f"the masks of {self} would miss overlaps")

    @property
    def lead(self) -> int:
        """Maximum number of positions that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _words() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(WORD_PATTERN), 0)


def _generate_seeds(
    tokenized: DataFrame, rule: OverlapRule, masks: Mapping[int, str]
) -> DataFrame:
    """Explode ``words`` into a ``seed`` per ``position`` and mask, with its chunk (``stretch``)."""
    context_width = rule.lead + rule.window
    null_word = lit(None).cast("string")
    passthrough_cols = [name for name in tokenized.columns if name != "words"]
    left_pad, right_pad = (
        array_repeat(null_word, count) for count in (rule.lead, rule.window)
    )
    chunks = transform(
        sequence(lit(0), size("padded") - context_width, lit(_CHUNK_WORDS)),
        lambda start: F.slice("padded", start + 1, _CHUNK_WORDS + context_width - 1),
    )
    chunk, offset = col("stretch"), col("offset")

    def hash_seed(mask_id: int, mask: str) -> Column:
        seed_words = [
            chunk[offset + rule.lead + mask_offset]
            for mask_offset in _get_mask_offsets(mask)
        ]
        return when(seed_words[-1].isNotNull(), xxhash64(lit(mask_id), *seed_words))

    seeds = array(*(hash_seed(mask_id, mask) for mask_id, mask in masks.items()))
    return (
        tokenized.select(
            *passthrough_cols, concat(left_pad, "words", right_pad).alias("padded")
        )
        .select(*passthrough_cols, posexplode(chunks).alias("number", "stretch"))
        .withColumn("offset", explode(sequence(lit(0), size(chunk) - context_width)))
        .withColumn("seed", explode(seeds))
        .filter(col("seed").isNotNull())
        .withColumn("position", col("number") * _CHUNK_WORDS + offset)
    )


def _generate_item_seeds(
    items: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, dict[int, str]]:
    """Return the seeds of all items and the masks, keyed by ID, to apply to documents.

    Each distinct length among the short items adds one contiguous mask.
    """
    item_length = col("item_words")
    masks = dict(enumerate(rule.masks))
    is_short = item_length < min(rule.min_item_words, rule.window - rule.substitutions)
    seeds = _generate_seeds(items.filter(~is_short), rule, masks)
    for (word_count,) in sorted(
        items.filter(is_short).select(item_length).distinct().collect()
    ):
        contiguous_mask = {len(masks): "1" * word_count}
        seeds = seeds.union(
            _generate_seeds(
                items.filter(item_length == word_count), rule, contiguous_mask
            )
        )
        masks |= contiguous_mask
    return seeds, masks


def _seed_context(rule: OverlapRule) -> Column:
    """Return the words of all windows containing the seed, null-padded beyond the text's ends."""
    return F.slice("stretch", col("offset") + 1, rule.lead + rule.window)


def _apply_bloom_filter(seeds: DataFrame, seed_index: DataFrame) -> DataFrame:
    """Keep rows whose ``seed`` is in the index, using a blocked Bloom filter.

    A few false positives may remain.
    """
    cell = col("seed").bitwiseAND(FILTER_CELLS - 1)
    hash_bits = [
        expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in (40, 46, 52)
    ]
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), hash_bits)
    bloom_filter = seed_index.groupBy(cell.alias("cell")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (cell == col("cell")) & (col("bits").bitwiseAND(bitmask) == bitmask)
    return seeds.join(broadcast(bloom_filter), might_contain, "left_semi")


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode hits into the document positions that match the item within a qualifying window."""
    min_matches = least("item_words", lit(rule.window - rule.substitutions))

    def is_match(pos: Column) -> Column:
        return col("context")[pos] == col("item_context")[pos]

    def get_window_matches(start: Column) -> Column:
        return F.filter(
            "agreeing", lambda pos: pos.between(start, start + rule.window - 1)
        )

    windows = transform(sequence(lit(0), lit(rule.lead)), get_window_matches)
    verified_positions = array_distinct(
        flatten(F.filter(windows, lambda matches: size(matches) >= min_matches))
    )
    matching_positions = F.filter(
        sequence(lit(0), lit(rule.lead + rule.window - 1)), is_match
    )
    return (
        hits.withColumn("agreeing", matching_positions)
        .withColumn("at", explode(verified_positions))
        .withColumn("word", col("position") - rule.lead + col("at"))
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per matching alignment of an item (``item_id``, ``text``) with a document.

    Words are lowercased runs of letters and digits, indexed from 0. Each row contains ``doc_id``,
    ``row_key``, ``item_id``, the overlap's ``first_word`` and ``last_word`` in the document, its
    ``item_first_word`` in the item, and the number of ``matched_words``. Duplicate rows on either
    side count once, and null IDs are preserved.
    """
    items = (
        benchmark.select("item_id", _words().alias("words"))
        .distinct()
        .withColumn("item_words", size("words"))
        .filter(col("item_words") > 0)
    )
    item_seeds, masks = _generate_item_seeds(
        materialize(items, "benchmark-items"), rule
    )
    seed_index = materialize(
        item_seeds.select(
            "seed",
            "item_id",
            "item_words",
            col("position").alias("item_position"),
            _seed_context(rule).alias("item_context"),
        ),
        "benchmark-seeds",
    )
    tokenized = docs.select(
        "doc_id", row_key().alias("row_key"), _words().alias("words")
    )
    candidates = _apply_bloom_filter(
        _generate_seeds(tokenized, rule, masks), seed_index
    ).select(
        "doc_id", "row_key", "seed", "position", _seed_context(rule).alias("context")
    )

    hits = skew_aware_join(
        materialize(candidates, "suspect-seeds"), seed_index, "seed", "inner"
    )
    shift = (col("position") - col("item_position")).alias("shift")
    return (
        _verify_hits(hits, rule)
        .groupBy("doc_id", "row_key", "item_id", shift)
        .agg(
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
            count_distinct("word").alias("matched_words"),
        )
        .withColumn("item_first_word", col("first_word") - col("shift"))
        .drop("shift")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_overlaps``, ``item_id`` and ``matched_words`` to each document.

    The last two describe the longest overlap, with ties broken by the smallest item ID. Clean
    documents get a null ``item_id`` and zero counts.
    """
    join_key = make_unique_column_name(docs, "row_key")
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, rule)
        .groupBy(col("row_key").alias(join_key))
        .agg(
            F.count("*").alias("n_overlaps"),
            F.min(struct(-col("matched_words"), "item_id"))["item_id"].alias("item_id"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    keyed_docs = docs.drop(*overlap_stats.columns).withColumn(join_key, row_key())
    counts = {name: zeroifnull(name) for name in ("n_overlaps", "matched_words")}
    joined = (
        join_lookup(keyed_docs, overlap_stats, join_key)
        .drop(join_key)
        .withColumns(counts)
    )
    return joined.withColumn("contaminated", col("n_overlaps") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows matched by ``find_benchmark_overlaps``. Each row is evaluated on its own text."""
    overlaps = find_benchmark_overlaps(docs, benchmark, rule)
    return exclude_keys(docs, row_key(), overlaps.select("row_key"))
