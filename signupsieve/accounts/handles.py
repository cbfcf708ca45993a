"""Exact and fuzzy matching of email handles against those of blocked accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    left,
    levenshtein,
    lit,
    lower,
    right,
    row_number,
    sequence,
    substr,
    substring,
    xxhash64,
)

from signupsieve.functions import mail
from signupsieve.functions.ratios import integer_divide
from signupsieve.operators.hot_keys import skew_aware_join
from signupsieve.operators.order_statistics import smallest_n_per_key
from signupsieve.operators.partitioning import ensure_min_parallelism
from signupsieve.sources.scratch import materialize

# Up to this many blocked handles per blocking key, direct comparison is cheaper than wildcards.
MAX_COMPARED = 32


def _extract_handles(registrations: DataFrame) -> DataFrame:
    handle = lower(mail.handle(col("username")))
    return registrations.select("user_id", handle.alias("handle"), "is_blocked")


def find_reused_handles(registrations: DataFrame) -> DataFrame:
    """Find users who share a handle with another user labelled ``is_blocked``."""
    user_handles = materialize(
        _extract_handles(registrations).distinct(), "handle-owners"
    ).dropna(subset="handle")
    blocked = user_handles.filter("is_blocked")
    # The two smallest ids are enough to find the smallest id other than the current user's.
    smallest_ids = smallest_n_per_key(blocked, "handle", col("user_id"), 2, "first_two")
    blocked_stats = blocked.groupBy("handle").count().join(smallest_ids, "handle")
    return (
        skew_aware_join(user_handles, blocked_stats, "handle", "inner")
        .select(
            "user_id",
            "handle",
            (col("count") - col("is_blocked").cast("int")).alias("other_blocked_users"),
            array_min(array_remove("first_two", col("user_id"))).alias(
                "first_blocked_user"
            ),
            "is_blocked",
        )
        .filter(col("other_blocked_users") > 0)
    )


def _is_one_edit_apart() -> Column:
    return levenshtein("handle", "near", threshold=1) == 1


def _generate_blocking_keys(
    handles: DataFrame, length_offsets: Sequence[int]
) -> DataFrame:
    """Generate blocking keys (``outline``) by hashing each handle with one third removed.

    The thirds are based on the handle length plus each offset. A single edit falls within one
    third, so handles one edit apart share the key that omits it. ``cut_from`` and ``cut_to`` are
    the character boundaries of the removed segment.
    """
    length = F.length("handle") + col("offset")
    segment = col("third")
    prefix_len = integer_divide(segment * length, 3)
    suffix_len = length - integer_divide((segment + 1) * length, 3)
    blocking_key = xxhash64(
        length, segment, left("handle", prefix_len), right("handle", suffix_len)
    )
    return (
        handles.withColumn("offset", explode(lit(list(length_offsets))))
        .withColumn("third", explode(lit([0, 1, 2])))
        .select("handle", blocking_key, prefix_len, F.length("handle") - suffix_len)
        .toDF("handle", "outline", "cut_from", "cut_to")
    )


def _match_by_blocking_key(keyed_handles: DataFrame, targets: DataFrame) -> DataFrame:
    """Join handles to targets (``near``) on the blocking key, keeping pairs one edit apart.

    Hot keys, which have more than ``MAX_COMPARED`` targets, are deferred: each of their handles
    gets a single row flagged ``is_crowded`` instead.
    """
    key_window = Window.partitionBy("outline")
    # The rank limit ensures that each task shuffles only a few targets per hot key.
    capped_targets = (
        targets.select("outline", col("handle").alias("near"))
        .withColumn("rank", row_number().over(key_window.orderBy("near")))
        .filter(col("rank") <= MAX_COMPARED + 1)
        .withColumn("is_crowded", count("*").over(key_window) > MAX_COMPARED)
        .filter(~col("is_crowded") | (col("rank") == 1))
    )
    # Force a sort-merge join: Spark sizes the exploded keys by their input and may broadcast them.
    pairs = skew_aware_join(
        keyed_handles, capped_targets.hint("merge"), "outline", "inner"
    )
    filtered_pairs = pairs.filter(col("is_crowded") | _is_one_edit_apart())
    return materialize(
        filtered_pairs.select("handle", "near", "outline", "is_crowded"), "compared"
    )


def _get_hot_key_candidates(keyed_handles: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Return handles with a hot blocking key, each with the character range those keys omit."""
    matching = skew_aware_join(keyed_handles, hot_keys, "outline", "left_semi")
    bounds = F.min("cut_from").alias("cut_from"), F.max("cut_to").alias("cut_to")
    return materialize(matching.groupBy("handle").agg(*bounds), "possibly-near")


def _hash_wildcard_patterns(handles: DataFrame, id_col: str) -> DataFrame:
    """Pair each handle's hash with the hash of each of its ``prefix*suffix`` wildcard patterns.

    The wildcard replaces a character or is inserted at a character boundary, from ``cut_from`` to
    ``cut_to``. Two distinct handles share a pattern if and only if they are one edit apart at that
    position, so a pattern matches at most one handle per alphabet character, plus one.
    """
    positions = ensure_min_parallelism(handles).select(
        xxhash64("handle").alias(id_col),
        col("handle").cast("binary").alias("text"),
        explode(sequence(2 * col("cut_from"), 2 * col("cut_to"))).alias("star"),
    )
    prefix = substring("text", 1, integer_divide(col("star"), 2))
    suffix = substr("text", integer_divide(col("star") + 1, 2) + 1)
    return positions.select(id_col, xxhash64(prefix, suffix).alias("pattern"))


def _match_by_wildcard_patterns(candidates: DataFrame, blocked: DataFrame) -> DataFrame:
    """Match each candidate ``handle`` to all blocked handles one edit away (``near``), uncapped.

    Only hashes are shuffled per pattern, which keeps shuffle size linear in the handle length.
    """
    # Force a sort-merge join: Spark sizes the patterns by their input and may broadcast them.
    target_patterns = _hash_wildcard_patterns(blocked, "near_id").hint("merge")
    id_pairs = (
        _hash_wildcard_patterns(candidates, "id")
        .join(target_patterns, "pattern")
        .drop("pattern")
        .distinct()
    )
    targets = blocked.select(
        xxhash64("handle").alias("near_id"), col("handle").alias("near")
    )
    return (
        id_pairs.join(candidates.withColumn("id", xxhash64("handle")), "id")
        .join(targets, "near_id")
        .filter(_is_one_edit_apart())
        .select("handle", "near")
    )


def find_near_blocked_handles(registrations: DataFrame, min_length: int) -> DataFrame:
    """Find handles one edit away from the handle of a registration labelled ``is_blocked``.

    Handles that share a blocking key are compared directly. Only keys with many blocked handles,
    such as numbered handles from a script, need the far more numerous wildcard patterns. Both paths
    verify every pair on the actual strings, so hash collisions cannot affect the result.
    """
    distinct_handles = (
        _extract_handles(registrations)
        .groupBy("handle")
        .agg(F.max("is_blocked").alias("is_blocked"))
    )
    handles = materialize(distinct_handles, "handles").filter(
        F.length("handle") >= min_length
    )
    targets = _generate_blocking_keys(handles.filter("is_blocked"), [-1, 0, 1])
    key_matches = _match_by_blocking_key(_generate_blocking_keys(handles, [0]), targets)

    deferred = key_matches.filter("is_crowded")
    hot_keys = materialize(deferred.select("outline").distinct(), "crowded-outlines")
    candidates = _get_hot_key_candidates(
        _generate_blocking_keys(deferred, [0]), hot_keys
    )
    direct_matches = key_matches.filter(~col("is_crowded")).select("handle", "near")
    pairs = direct_matches.unionByName(
        _match_by_wildcard_patterns(
            candidates, _get_hot_key_candidates(targets, hot_keys)
        )
    )
    # Two handles can share several blocking keys, so pairs may be duplicated.
    return pairs.groupBy("handle").agg(
        count_distinct("near").alias("near_handles"),
        F.min("near").alias("first_near_handle"),
    )
