"""Build document shingle sets and their prefixes under several global token orderings.

Each shingle is represented by a 64-bit hash, called a token. Every ordering puts rare tokens first,
using document frequencies computed over all distinct sets. A token that occurs in only one set
cannot match, so it counts towards the prefix length but is never stored. For most documents these
unique tokens fill the whole prefix, and the document is pruned. The remaining documents keep their
shared tokens, which is all that verification needs.

Frequency counting is the only shuffle that includes every shingle, so tokens are truncated to
32-bit hashes (``stubs``) before being shuffled to their buckets. Tokens that collide on bucket and
truncated hash are counted together. Collisions affect the ordering of all sets equally, so they
cause no false negatives. Candidates are re-shingled from their texts, so collisions cause no false
positives either.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode
from pyspark.sql.pandas.types import from_arrow_schema

from signupsieve.llm.frames import join_lookup, exclude_keys
from signupsieve.llm.texts import (
    DictionaryEncodedWords,
    lengths_to_offsets,
    apply_batched_udf,
    map_text_slices,
    mix64,
    hash_strings,
)
from signupsieve.operators.partitioning import get_shuffle_partitions
from signupsieve.sources.scratch import materialize

# Target number of tokens per bucket, shuffled as arrays. A task loads one bucket at a time.
BUCKET_TOKENS = 1_000_000
# Hot tokens would skew the buckets, so their frequency is estimated by sampling every
# _SAMPLING-th token of each set. This affects the token orderings but never the result.
MAX_HOT_TOKENS = 200_000
_SAMPLING, _HOT_SIGHTINGS = 512, 4
_STUB_BITS = 32
# Only the number of hot tokens per set is needed, so they are all shuffled as this sentinel.
_HOT_STUB = 0

_CANDIDATES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "marks": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int32()),
    }
)
_PREFIXED_SETS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "rarity": pa.float64(),
        "tokens": pa.list_(pa.int64()),
        "prefixes": pa.list_(pa.list_(pa.int64())),
    }
)

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class Similarity:
    """Criteria for matching two documents as near-duplicates.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        min_percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        orders: Number of token orderings under which a candidate pair's prefixes must overlap.
    """

    shingle_words: int = 5
    min_percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(f"{self} is out of range")

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees matching sets overlap under any ordering."""
        return size * (100 - self.min_percent) // 100 + 1

    def holds(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Check whether two sets meet the Jaccard threshold, using integer arithmetic."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing."""
    words = DictionaryEncodedWords.between_spaces(pc.ascii_lower(texts))
    ngram_hashes = [hash_strings(words.vocabulary)[words.codes]]
    for shift in range(1, shingle_words):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][shift:])
    shingle_sets = []
    for start, length in zip(words.offsets.tolist(), words.lengths.tolist()):
        extra_words = max(min(length, shingle_words) - 1, 0)
        tokens = np.sort(
            ngram_hashes[extra_words][start : start + length - extra_words].view(
                np.int64
            )
        )
        shingle_sets.append(
            np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])
        )
    return shingle_sets


def set_summaries(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Summarise each shingle set as ``doc_id``, ``size``, 128-bit ``digest`` and ``sample``."""

    def summarise(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        digests = [
            hashlib.blake2b(tokens.data, digest_size=16).digest()
            for tokens in shingle_sets
        ]
        samples = [
            tokens[int.from_bytes(digest) % _SAMPLING :: _SAMPLING]
            for tokens, digest in zip(shingle_sets, digests)
        ]
        columns = [
            list(map(len, shingle_sets)),
            digests,
            pa.array(samples, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "sample"])

    summary = apply_batched_udf(
        summarise, "size BIGINT, digest BINARY, sample ARRAY<BIGINT>", "text"
    )
    return docs.select("doc_id", summary.alias("set")).select("doc_id", "set.*")


def _hash_to_bucket(ids: Numbers, num_buckets: int) -> Numbers:
    """Map set ids to buckets with a multiplicative hash that is identical in Spark and NumPy."""
    prime = 2**31 - 1
    return (ids % prime + prime) * 950_706_376 % prime % num_buckets


def _group_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per non-empty bucket, collecting each column's values into an array."""
    sort_indices = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket_ids, bucket_sizes = np.unique(bucket, return_counts=True)
    offsets = lengths_to_offsets(bucket_sizes)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, x[sort_indices])
        for name, x in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids} | list_columns)


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _find_hot_tokens(sets_df: DataFrame) -> pa.Table:
    sample_counts_df = (
        sets_df.select(explode("sample").alias("token")).groupBy("token").count()
    )
    return (
        sample_counts_df.where(col("count") >= _HOT_SIGHTINGS)
        .orderBy(desc("count"), "token")
        .limit(MAX_HOT_TOKENS)
        .select("token", (col("count") * _SAMPLING).alias("frequency"))
        .toArrow()
    )


class _TokenFrequencies:
    """Document frequencies of tokens: estimated for hot tokens, otherwise counted per bucket.

    Tokens are counted by a key that packs their bucket and truncated hash (the ``marks`` column).
    """

    def __init__(self, sets_df: DataFrame, shingle_words: int):
        spark = sets_df.sparkSession
        total_tokens = sets_df.agg(F.sum("size")).first()[0] or 0
        self.buckets = max(
            math.ceil(total_tokens / BUCKET_TOKENS), get_shuffle_partitions(spark)
        )
        self._hot = spark.sparkContext.broadcast(_find_hot_tokens(sets_df))
        self._shingle_words = shingle_words
        self._stub_bits = _STUB_BITS

    def shared_stubs(self, docs: DataFrame) -> DataFrame:
        """Count all tokens and return the shared ones with frequencies, bucketed by set id."""
        schema = "bucket BIGINT, ids ARRAY<BIGINT>, stubs ARRAY<INT>"
        tokens_by_bucket = map_text_slices(docs, self._deal, schema).groupBy("bucket")
        return tokens_by_bucket.applyInArrow(
            lambda bucket: self._count(bucket),
            f"{schema}, frequencies ARRAY<INT>, origin BIGINT",
        )

    def frequencies(
        self, shingle_sets: list[np.ndarray], marks: pa.ListArray, counts: pa.ListArray
    ) -> Iterator[np.ndarray]:
        """Yield each set's token frequencies, given its shared tokens' sorted keys and counts."""
        hot_tokens = self._hot.value
        estimates = hot_tokens["frequency"].take(
            pc.index_in(np.concatenate(shingle_sets), hot_tokens["token"])
        )
        estimates_by_set = np.split(
            estimates.fill_null(0).to_numpy(), np.cumsum(list(map(len, shingle_sets)))
        )
        for tokens, set_estimates, shared_keys, shared_counts in zip(
            shingle_sets, estimates_by_set, marks, counts
        ):
            token_keys = _pack_token_keys(tokens % self.buckets, self._stubs(tokens))
            shared_keys = shared_keys.values.to_numpy()
            shared_counts = shared_counts.values.to_numpy()
            indices = np.searchsorted(shared_keys, token_keys).clip(
                max=len(shared_keys) - 1
            )
            token_counts = np.where(
                shared_keys[indices] == token_keys, shared_counts[indices], 1
            )
            yield np.where(set_estimates > 0, set_estimates, token_counts)

    def _stubs(self, tokens: np.ndarray) -> np.ndarray:
        return (tokens >> (64 - self._stub_bits)).astype(np.int32)

    def _deal(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = build_shingle_sets(batch["text"], self._shingle_words)
        tokens = np.concatenate(shingle_sets)
        ids = np.repeat(batch["doc_id"], list(map(len, shingle_sets)))
        bucket = tokens % self.buckets
        stubs = self._stubs(tokens)
        is_hot = np.asarray(pc.is_in(tokens, self._hot.value["token"]))
        bucket[is_hot], stubs[is_hot] = (
            _hash_to_bucket(ids[is_hot], self.buckets),
            _HOT_STUB,
        )
        yield _group_by_bucket(bucket, ids=ids, stubs=stubs)

    def _count(self, bucket: pa.Table) -> pa.Table:
        ids, stubs = _flatten_list_columns(bucket, "ids", "stubs")
        unique_stubs, inverse_indices, counts = np.unique(
            stubs, return_inverse=True, return_counts=True
        )
        frequencies = (counts + (unique_stubs == _HOT_STUB)).astype(np.int32)[
            inverse_indices
        ]
        ids, stubs, frequencies = (
            x[frequencies > 1] for x in (ids, stubs, frequencies)
        )
        batch = _group_by_bucket(
            _hash_to_bucket(ids, self.buckets),
            ids=ids,
            stubs=stubs,
            frequencies=frequencies,
        )
        return pa.table(
            batch.append_column("origin", pa.repeat(bucket["bucket"][0], len(batch)))
        )


def _pack_token_keys(buckets: np.ndarray, stubs: np.ndarray) -> np.ndarray:
    return (buckets << 32) + stubs


def _find_candidates(
    shared_tokens_df: DataFrame,
    sets_df: DataFrame,
    similarity: Similarity,
    num_buckets: int,
) -> DataFrame:
    """Return the sets that pass the prefix filter, with their shared tokens' keys and counts."""

    def apply_prefix_filter(shared_tokens: pa.Table, sizes: pa.Table) -> pa.Table:
        ids, stubs, counts = _flatten_list_columns(
            shared_tokens, "ids", "stubs", "frequencies"
        )
        list_lengths = pc.list_value_length(shared_tokens["ids"]).to_numpy()
        token_keys = _pack_token_keys(
            np.repeat(shared_tokens["origin"].to_numpy(), list_lengths), stubs
        )
        sort_indices, (set_ids, num_shared) = np.argsort(ids), np.unique(
            ids, return_counts=True
        )
        size = sizes["size"].take(pc.index_in(set_ids, sizes["id"])).to_numpy()
        offsets, rows = lengths_to_offsets(num_shared), []
        for i in np.flatnonzero(size - num_shared < similarity.prefix_length(size)):
            token_indices = sort_indices[offsets[i] : offsets[i + 1]]
            unique_keys, first_indices = np.unique(
                token_keys[token_indices], return_index=True
            )
            rows.append((set_ids[i], unique_keys, counts[token_indices[first_indices]]))
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_CANDIDATES_SCHEMA)))

    sizes_by_bucket = sets_df.select(
        "id", "size", _hash_to_bucket(col("id"), num_buckets).alias("bucket")
    ).groupBy("bucket")
    cogrouped = shared_tokens_df.groupBy("bucket").cogroup(sizes_by_bucket)
    return cogrouped.applyInArrow(
        apply_prefix_filter, from_arrow_schema(_CANDIDATES_SCHEMA)
    )


def _prefix(
    tokens: np.ndarray, frequencies: np.ndarray, ordering: int, length: int
) -> np.ndarray:
    """Return the first ``length`` tokens under the given ordering, sorted by value.

    Ordering 0 ranks by frequency, and later orderings use increasingly wide frequency bands. Each
    ordering breaks ties with a different hash.
    """
    band = np.frexp(frequencies)[1] // ordering**2 if ordering else frequencies
    sort_indices = np.lexsort((mix64(tokens.view(np.uint64) + ordering), band))
    return np.sort(tokens[sort_indices[:length]])


def prefixed_sets(
    docs: DataFrame,
    duplicates_df: DataFrame,
    sets_df: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the near-duplicate candidates: sets with a shared token in their prefix.

    Args:
        docs: Documents with a unique ``doc_id`` and a ``text`` column.
        duplicates_df: The ``doc_id`` of every document except one representative per distinct set.
        sets_df: Each representative's ``id``, with the ``size`` and ``sample`` of its set.
        similarity: The near-duplicate criteria.

    Returns:
        ``id``, ``size``, the shared ``tokens``, ``prefixes`` (one per ordering, shared tokens only)
        and ``rarity``: the mean inverse document frequency, which is low at the centre of a
        near-duplicate cluster.
    """
    token_frequencies = _TokenFrequencies(sets_df, similarity.shingle_words)

    def compute_prefixes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        rows = []
        frequencies_by_set = token_frequencies.frequencies(
            shingle_sets, batch["marks"], batch["counts"]
        )
        for doc_id, tokens, frequencies in zip(
            batch["doc_id"].to_pylist(), shingle_sets, frequencies_by_set
        ):
            size = len(tokens)
            rarity = np.mean(1 / frequencies)
            tokens, frequencies = tokens[frequencies > 1], frequencies[frequencies > 1]
            shared_prefix_length = similarity.prefix_length(size) - (size - len(tokens))
            prefixes = [
                _prefix(tokens, frequencies, i, shared_prefix_length)
                for i in range(similarity.orders)
            ]
            rows.append((doc_id, size, rarity, tokens, prefixes))
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PREFIXED_SETS_SCHEMA))
        )

    shared_tokens_df = token_frequencies.shared_stubs(
        exclude_keys(docs, col("doc_id"), duplicates_df)
    )
    candidates_df = materialize(
        _find_candidates(
            shared_tokens_df, sets_df, similarity, token_frequencies.buckets
        ),
        "candidates",
    )
    candidate_docs = join_lookup(
        docs, candidates_df.select("doc_id"), "doc_id", "left_semi"
    )
    return map_text_slices(
        candidate_docs.join(candidates_df, "doc_id"),
        compute_prefixes,
        from_arrow_schema(_PREFIXED_SETS_SCHEMA).toDDL(),
    )
