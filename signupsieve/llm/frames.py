"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from signupsieve.operators.hot_keys import Key, skew_aware_join
from signupsieve.sources.files import Folder
from signupsieve.sources.scratch import materialize

# Session config: maximum row count for broadcasting a lookup with a few fixed-width columns.
BROADCAST_ROWS_CONF_KEY = "spark.signupsieve.maxBroadcastRows"
MAX_BROADCAST_ROWS = 1_000_000
# Spark's default batch sizes suit small rows. Document batches reach tens of MB, and a task holds
# several copies: in the Parquet reader, in the Arrow and socket buffers, and in Python.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_SMALL_TABLE_BYTES = range(1 << 20, 128 << 20)
_SAMPLING_HASH_RANGE = 1 << 40


def use_small_batches(spark: SparkSession) -> None:
    """Apply the ``SMALL_BATCH_CONF`` settings that are not already set. Rows are never truncated.

    The settings remain on the session because Spark only reads them when a DataFrame is evaluated.
    """
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory, repartitioning small tables across all cores."""
    path = f"{data_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) < parallelism
        and Folder(spark, path).size() in _SMALL_TABLE_BYTES
    ):
        return df.repartition(parallelism)
    return df


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Expand a struct with the given field names into top-level columns.

    Spark does not push filters on these fields below the generator, so they are computed only once.
    """
    return df.drop(*field_names).select("*", inline(array(struct_col)))


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Key, how: str = "left"
) -> DataFrame:
    """Join a lookup of fixed-width columns, broadcasting it if small and salting otherwise."""
    lookup = materialize(lookup, "lookup")
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF_KEY, str(MAX_BROADCAST_ROWS))
    )
    if lookup.count() <= broadcast_limit:
        return df.join(
            broadcast(lookup), key if isinstance(key, str) else list(key), how
        )
    return skew_aware_join(df, lookup, key, how)


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join against a single-column DataFrame of keys. Rows with a null key are kept."""
    packed = df.select(key.alias("key"), struct("*").alias("row"))
    return join_lookup(
        packed, excluded_keys.toDF("key").distinct(), "key", "left_anti"
    ).select("row.*")


def row_key() -> Column:
    """Return a non-null hash that distinguishes documents even with duplicate or null IDs."""
    return xxhash64("doc_id", "text")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, the one whose text sorts last. All null-ID rows are kept."""
    id_counts = (
        docs.select("doc_id").dropna().groupBy("doc_id").agg(count("*").alias("rows"))
    )
    duplicate_ids = materialize(
        id_counts.filter(col("rows") > 1).select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    packed = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = (
        join_lookup(packed, duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", struct("row.text", to_json("row"))).alias("row"))
    )
    return exclude_keys(docs, col("doc_id"), duplicate_ids).union(
        deduplicated.select("row.*")
    )


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum integer ``label`` per ``doc_id``, ignoring nulls."""
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents by ID hash, returning ``doc_id``, ``label`` and ``text``."""
    labelled = resolve_labels(labels, label_col).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    labelled = materialize(labelled, "labelled")
    id_hash = pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
    # Pre-filter to keep the final sort and limit small, regardless of the partition count.
    oversample_fraction = (2 * limit + 100) / max(labelled.count(), 1)
    sampled = (
        labelled.filter(id_hash < oversample_fraction * _SAMPLING_HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
