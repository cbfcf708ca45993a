"""Spark session configuration for this library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_QUERY_TUNING_CONF = {
    # The JVM does not JIT-compile methods above this size, so keep generated methods within it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Prefer a shuffled hash join to a sort-merge join when a lookup's partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# These settings only affect performance and output readability, never results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default, this encoding has statistics, so that time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One scoring run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **_QUERY_TUNING_CONF,
    # Capturing the call site of each column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Applied via ``temporary_defaults``, in any session, to steps that write one row per sign-up.
WIDE_ROWS_CONF = {
    **_QUERY_TUNING_CONF,
    # Stages with more columns run faster as many short methods than with whole-stage codegen.
    "spark.sql.codegen.maxFields": "20",
    # Nearly every group is a single user or sign-up, so the small first-level hash map only misses.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``.

    Omit ``master`` when running under ``spark-submit``, which sets it.
    """
    builder = SparkSession.builder.appName("signupsieve").config(
        map=RECOMMENDED_CONF | dict(conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
