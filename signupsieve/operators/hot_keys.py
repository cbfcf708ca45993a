"""Skew-aware lookup joins that salt hot keys.

A placeholder device, a carrier gateway, a scripted user or null can account for a third of a
table. Adaptive query execution splits a skewed partition only if both sides of the join come
directly from a shuffle, which is not the case for a lookup that ends in an aggregation. Hot keys
are therefore detected up front and their rows are salted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from signupsieve.functions.names import quoted, make_unique_column_name
from signupsieve.operators.partitioning import get_shuffle_partitions
from signupsieve.sources.scratch import materialize

# Session config for the row count at which a key is hot. If unset, a key is hot when it has at
# least MIN_HOT_ROWS rows and at least HOT_PARTITION_FRACTION of an average shuffle partition.
HOT_ROWS_SETTING = "spark.signupsieve.hotKeyRows"
MIN_HOT_ROWS = 10_000
HOT_PARTITION_FRACTION = 0.25
# The default threshold yields few enough hot values to collect them all. A custom threshold can
# yield more; then this many per key are salted, and the rest are small by comparison.
MAX_HOT_KEYS = 4096

# Expected number of sampled rows for a key right at the hot threshold.
_SAMPLES_PER_HOT_KEY = 100
# Salt buckets hash to arbitrary partitions, so a low partition count needs extra buckets to balance.
_MIN_SALT_BUCKETS = 256
_ID_AND_TIME_TYPES = ("bigint", "timestamp")

Key = str | tuple[str, ...]


def _key_columns(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of each key's hot values, and the number of salt buckets (``slices``) per value.

    Which values are classified as hot affects only partitioning, never the results.
    """

    hashes: Mapping[tuple[str, ...], Sequence[int]]
    slices: int
    hot_rows: int

    @classmethod
    def find(cls, df: DataFrame, *keys: Key) -> HotKeys:
        """Estimate the hot values of all keys by sampling their columns in a single pass."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        configured_threshold = df.sparkSession.conf.get(HOT_ROWS_SETTING, None)
        hot_rows = int(configured_threshold or max(MIN_HOT_ROWS, 50 * num_partitions))
        min_count = min(hot_rows, _SAMPLES_PER_HOT_KEY)
        max_per_key = max(MAX_HOT_KEYS, int(num_partitions / HOT_PARTITION_FRACTION))

        # Every row has the trailing constant, so its count is the sample size.
        key_hashes = array(*(xxhash64(*_key_columns(key)) for key in keys), lit(0))
        top_counts = (
            df.select(*sorted({column for key in keys for column in _key_columns(key)}))
            .sample(min_count / hot_rows, seed=0)
            .select(posexplode(key_hashes).alias("key_number", "key_hash"))
            .groupBy("key_number", "key_hash")
            .agg(count("*").alias("seen"))
            .filter(col("seen") >= min_count)
            .orderBy(desc("seen"))
            .take(len(keys) * max_per_key + 1)
        )
        if top_counts and not configured_threshold:
            min_count = HOT_PARTITION_FRACTION * top_counts[0].seen / num_partitions
        hashes = {
            _key_columns(key): sorted(
                row.key_hash
                for row in top_counts
                if row.key_number == i and row.seen >= min_count
            )
            for i, key in enumerate(keys)
        }
        return cls(hashes, max(num_partitions, _MIN_SALT_BUCKETS), hot_rows)

    def any_on(self, key: Key) -> bool:
        """Return whether the key has any hot values."""
        return bool(self.hashes[_key_columns(key)])

    def is_hot(self, key: Key) -> Column:
        """Return a non-null predicate that is true for rows with a hot key value."""
        return xxhash64(*_key_columns(key)).isin(list(self.hashes[_key_columns(key)]))

    def each_its_way(
        self,
        df: DataFrame,
        key: Key,
        *,
        ordinary: Callable[[DataFrame], DataFrame],
        crowded: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``crowded`` to hot-key rows and ``ordinary`` to the rest, and union the results."""
        if not self.any_on(key):
            return ordinary(df)
        is_hot = self.is_hot(key)
        return ordinary(df.filter(~is_hot)).unionByName(crowded(df.filter(is_hot)))

    def join(
        self, df: DataFrame, lookup: DataFrame, key: Key, how: str = "left"
    ) -> DataFrame:
        """Perform a salted ``df.join(lookup, key, how)`` for a lookup with few rows per key value.

        Lookup rows with a hot key are replicated to every salt bucket. Each row's salt is derived
        from its keys, IDs and timestamps, plus its source partition ID so that exact duplicates are
        distributed too. Unlike a random salt, this is stable across task retries.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would return the copies of the lookup rows")
        join_cols = list(_key_columns(key))
        if not self.any_on(key):
            return df.join(lookup, join_cols, how)

        num_buckets = when(self.is_hot(key), self.slices).otherwise(1)
        key_cols = {column for columns in self.hashes for column in columns}
        hash_cols = [
            c for c, dtype in df.dtypes if c in key_cols or dtype in _ID_AND_TIME_TYPES
        ]
        salt_expr = pmod(
            F.hash(spark_partition_id(), *map(quoted, hash_cols)), num_buckets
        )
        salt = make_unique_column_name(df, "_salt")
        replicated = lookup.withColumn(salt, explode(sequence(lit(0), num_buckets - 1)))
        return (
            df.withColumn(salt, salt_expr)
            .join(replicated, [*join_cols, salt], how)
            .drop(salt)
        )

    def join_many(
        self,
        df: DataFrame,
        lookup: DataFrame,
        key: str,
        predicate: Column,
        sizing_df: DataFrame,
    ) -> DataFrame:
        """Perform a many-to-many left join where a key may be skewed on both sides.

        Each hot key is salted in two dimensions, on a grid sized to its number of output pairs.
        Input rows are replicated across one grid row and lookup rows across one grid column, with
        the smaller side replicated more. The shuffle is therefore at most twice the result size.

        Args:
            df: The left side. Rows must be distinct.
            lookup: The right side. Rows must be distinct, and only ``key`` is shared with ``df``.
            key: The join key column.
            predicate: Whether a row of ``df`` is eligible to match.
            sizing_df: A cheap-to-read DataFrame with about as many rows per key as ``df``.
        """
        join_cond = predicate & (col(key) == col("_key"))
        if not self.any_on(key):
            return df.join(
                lookup.withColumnRenamed(key, "_key"), join_cond, "left"
            ).drop("_key")

        def count_hot_rows(side: DataFrame, name: str) -> DataFrame:
            return (
                side.filter(self.is_hot(key))
                .groupBy(key)
                .agg(F.sum(lit(1.0)).alias(name))
            )

        left_count = col("left")
        right_count = col("right")
        num_cells = least(
            ceil(left_count * right_count / self.hot_rows), lit(self.slices)
        )
        height = least(ceil(sqrt(num_cells * left_count / right_count)), num_cells)
        dims = count_hot_rows(sizing_df, "left").join(
            count_hot_rows(lookup, "right"), key
        )
        dims = dims.select(key, height, ceil(num_cells / height)).toDF(
            key, "_lines", "_columns"
        )
        # Safe to broadcast: one row per hot key, and the number of hot keys is bounded.
        grid_dims = broadcast(materialize(dims, "grids"))
        grid_rows, grid_cols = (
            coalesce(name, lit(1)) for name in ("_lines", "_columns")
        )

        def add_grid_salts(
            side: DataFrame, num_buckets: Column, num_replicas: Column
        ) -> DataFrame:
            salt = pmod(
                F.hash(*(c for c in side.columns if c in hash_cols)), num_buckets
            )
            salted = side.join(grid_dims, key, "left").withColumn("_one", salt)
            return salted.withColumn(
                "_each", explode(sequence(lit(0), num_replicas - 1))
            )

        hash_cols = {*sizing_df.columns, *lookup.columns}
        replicas = add_grid_salts(lookup, grid_cols, grid_rows).drop(
            "_lines", "_columns"
        )
        replicas = replicas.withColumnsRenamed(
            {key: "_key", "_one": "_column", "_each": "_line"}
        )
        same_cell = (col("_one") == col("_line")) & (col("_each") == col("_column"))
        replication_factor = when(predicate, grid_cols).otherwise(1)
        return (
            add_grid_salts(df, grid_rows, replication_factor)
            .join(replicas, join_cond & same_cell, "left")
            .filter(col("_key").isNotNull() | (replication_factor == 1))
            .select(*df.columns, *lookup.drop(key).columns)
        )


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: Key, how: str = "left"
) -> DataFrame:
    """Detect hot keys and perform a salted join. ``df`` is read twice, so it must be cheap."""
    return HotKeys.find(df, key).join(df, lookup, key, how)
