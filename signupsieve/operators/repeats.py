"""Deduplication for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex, unix_micros


def deduplicate_best_effort(rows: DataFrame, compared: Sequence[str] = ()) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle or state.

    Unlike batch deduplication, streaming deduplication shuffles every duplicate to the one task
    that holds its state. Keeping only the first occurrence per Arrow batch beforehand reduces a
    burst of duplicates a thousandfold.
    """
    key_cols = list(compared or rows.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                batch.append_column("_row", pa.array(np.arange(batch.num_rows)))
            )
            first_rows = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def without_repeats(
    rows: DataFrame, compared: Sequence[str] = (), kept: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``compared`` and return the ``kept`` columns. Both default to all columns.

    Streaming state must be retained indefinitely because duplicates can arrive far apart. It holds
    a SHA-256 digest instead of each row, so the state store does not become a copy of the table.
    """
    key_cols = list(compared or rows.columns)
    drop_cols = [name for name in rows.columns if kept and name not in kept]
    if not rows.isStreaming:
        return rows.dropDuplicates(key_cols).drop(*drop_cols)
    dtypes = dict(rows.dtypes)
    # Convert timestamps to microseconds, since JSON would truncate them to milliseconds.
    fields = (
        unix_micros(c).alias(c) if dtypes[c] == "timestamp" else col(c)
        for c in key_cols
    )
    digest = unhex(sha2(to_json(struct(*fields)), 256))
    hashed = rows.withColumn("_digest", digest).drop(*drop_cols)
    return (
        deduplicate_best_effort(hashed, ["_digest"])
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
