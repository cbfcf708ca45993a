"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from signupsieve.session import is_local, temporary_defaults
from signupsieve.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar(
    "scratch_lifetime", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, create a temporary one in local mode and raise an error otherwise.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signupsieve-"))
    return sc.getCheckpointDir()


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the ``with`` block."""
    with ExitStack() as stack:
        stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(stack))
        yield


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted no later than application exit."""
    return Folder(spark, get_checkpoint_folder(spark)).temporary_child(
        label, _CLEANUP_STACK.get()
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute the DataFrame once, write it to shared storage and read it back.

    This truncates lineage like ``checkpoint()``, but allows downstream column pruning and gives
    Spark accurate size statistics for join planning. Upstream shuffle files are freed immediately.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint to shared storage. Unlike a table write, this preserves partitioning and order."""
    checkpoint_dir = get_checkpoint_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
