"""Batch and streaming readers for the raw tables in a source folder."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from signupsieve.concurrency import run_named_concurrently
from signupsieve.functions import dates
from signupsieve.sources.files import Folder, fingerprint, read_parquet_stream
from signupsieve.sources.footers import select_one_file_per_schema
from signupsieve.sources.schemas import (
    EVENT_TABLES,
    SCHEMAS,
    SourceSchemaError,
    find_schema_mismatches,
)


def flatten(events: DataFrame) -> DataFrame:
    """Flatten the ``header`` struct into top-level columns."""
    return events.select("header.*", "*").drop("header")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep flattened events with a non-null user ID and timestamp."""
    return events.filter(
        col("user_id").isNotNull() & col("event_timestamp").isNotNull()
    )


def _drop_inferred_partition_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Drop undeclared columns that Spark infers from partition folders such as ``day=...``."""
    declared_cols = StructType.fromDDL(SCHEMAS[table_name]).names
    return df if df.columns == declared_cols else df.select(*declared_cols)


class Warehouse:
    """A source folder with one ``<table>.parquet`` file or directory per raw table.

    Each table's file listing is cached, so all steps that share a warehouse see the same files.

    Args:
        spark: The session to read with.
        folder: The source folder.
        known_before: Exclusive cutoff for point-in-time reads. Only earlier events and
            activity from earlier days are included.
    """

    def __init__(
        self, spark: SparkSession, folder: str, known_before: datetime | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.known_before = known_before
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Read all stored rows with the declared schema."""
        if name not in self._opened:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
            self._opened[name] = _drop_inferred_partition_columns(df, name)
        return self._opened[name]

    def table(self, name: str) -> DataFrame:
        """Read a table, flattening event headers and applying the ``known_before`` cutoff."""
        df = flatten(self.raw(name)) if name in EVENT_TABLES else self.raw(name)
        if self.known_before and name in EVENT_TABLES:
            return df.filter(
                col("event_timestamp") < dates.timestamp_literal(self.known_before)
            )
        if self.known_before and name == "active_metrics":
            cutoff_date = self.known_before.astimezone(timezone.utc).date()
            return df.filter(col("activity_date_pacific_time") < cutoff_date)
        return df

    def events(self, name: str) -> DataFrame:
        """Read the rows of an event table that have a non-null user ID and timestamp."""
        return filter_valid_events(self.table(name))

    def raw_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream with the declared schema."""
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        path_glob = f"{self.folder}/{name}[.]parquet"
        df = read_parquet_stream(self.spark, path_glob, SCHEMAS[name], files_per_batch)
        return _drop_inferred_partition_columns(df, name)

    def event_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream flattened events that have a non-null user ID and timestamp."""
        return filter_valid_events(flatten(self.raw_stream(name, files_per_batch)))

    def checked(self, *names: str) -> Warehouse:
        """Validate the named tables' files against the declared schemas, and return ``self``.

        Spark reads a missing column as nulls, which would silently disable rules.

        Raises:
            SourceSchemaError: Lists every missing table and every mismatch, with an example file.
        """
        existing = [
            name for name in names if Folder(self.spark, self.path(name)).exists()
        ]
        files = select_one_file_per_schema(
            self.spark, {n: self.raw(n).inputFiles() for n in existing}
        )
        mismatches = run_named_concurrently(
            self.spark, {uri: partial(self._problems, n, uri) for n, uri in files}
        )
        errors = [f"{name}: table is missing" for name in names if name not in existing]
        errors += [
            f"{name}: {mismatch} in {uri}"
            for name, uri in files
            for mismatch in mismatches[uri]
        ]
        if errors:
            raise SourceSchemaError(
                f"unusable sources in {self.folder}: {'; '.join(errors)}"
            )
        return self

    def fingerprint(self, *names: str) -> str:
        """Return a digest of the named tables' files and the cutoff, for change detection."""
        files_fingerprint = fingerprint(self.spark, [self.path(name) for name in names])
        return hashlib.sha256(
            repr((files_fingerprint, self.known_before)).encode()
        ).hexdigest()

    def _problems(self, name: str, uri: str) -> list[str]:
        # Set basePath to the table folder so partition columns count as part of the stored schema.
        read_options = (
            {} if uri.endswith(f"/{name}.parquet") else {"basePath": self.path(name)}
        )
        file_df = self.spark.read.options(**read_options).parquet(unquote(uri))
        return list(find_schema_mismatches(self.raw(name).schema, file_df.schema))
