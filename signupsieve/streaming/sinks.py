"""Exactly-once streaming sinks for files and keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from signupsieve.session import is_local, temporary_defaults
from signupsieve.sources.keyed_table import KeyedTable
from signupsieve.sources.scratch import short_lived_scratch
from signupsieve.sources.store import Store

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state store partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until all available data is processed.

    Unless the session overrides these defaults, state is stored in RocksDB and local mode uses one
    shuffle partition per core. Each query copies the config when it starts, so the session's
    original config is restored afterwards.
    """
    defaults = dict(_ROCKSDB_STATE_CONF)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with ExitStack() as stack:
        with temporary_defaults(spark, defaults):
            queries = []
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def _create_stream_writer(
    stream: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{store.path}/checkpoints/{name}"
    )


class FileSink:
    """A sink that appends a stream to the Parquet folder ``<store>/<name>``.

    Spark keeps a metadata log of each committed batch's files there, and readers see only those.
    """

    def __init__(
        self,
        stream: DataFrame,
        store: Store,
        name: str,
        partition_by: Sequence[str] = (),
    ):
        self._stream = stream
        self._path = f"{store.path}/{name}"
        writer = (
            _create_stream_writer(stream, store, name)
            .format("parquet")
            .option("path", self._path)
        )
        self.writer = writer.partitionBy(*partition_by)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self._stream.sparkSession.read.schema(self._stream.schema).parquet(
            self._path
        )


def append_to_files(stream: DataFrame, store: Store, name: str) -> DataFrame:
    """Append all available data to a ``FileSink`` and return the sink's full contents."""
    sink = FileSink(stream, store, name)
    run_available_now(store.spark, sink.writer)
    return sink.read()


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    output_mode: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_fn`` on each micro-batch until all available data is processed.

    The last batch may be replayed after a restart. Scratch tables are removed after each batch.
    """
    wrapped_fn = short_lived_scratch()(batch_fn)
    run_available_now(
        store.spark,
        _create_stream_writer(stream, store, name)
        .outputMode(output_mode)
        .foreachBatch(wrapped_fn),
    )


def upsert_to_table(
    updates: DataFrame, store: Store, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table and return the table's rows.

    Each batch contains the full new totals of its updated keys, so replays are idempotent.
    """
    table = KeyedTable(store, name, keys).create(updates.schema.toDDL())
    for_each_batch(
        updates, store, name, "update", lambda batch_df, _: table.upsert(batch_df)
    )
    return table.read()
