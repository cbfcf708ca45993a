"""A versioned store that publishes Parquet output through atomic commits.

A store is a folder with two subfolders::

    data/<label>-<id>/    plain, immutable Parquet written by Spark
    commits/<n>.json      manifest of the folders that make up version n

A job stages its output under ``data`` and then commits. Readers use the latest commit, so a job
that fails midway leaves the previous version current, and a rerun replaces it without deleting
files that a reader may still have open. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from signupsieve.concurrency import run_named_concurrently
from signupsieve.sources.files import Folder
from signupsieve.sources.scratch import create_scratch_folder


class Part(NamedTuple):
    """A dataset's folder relative to ``data`` (None if nothing was written) and its DDL schema."""

    folder: str | None
    schema: str


class Store:
    """The latest snapshot of the store at a path: its named ``parts`` and job metadata (``notes``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = Folder(spark, f"{self.path}/commits")
        self.version = self._latest_version()
        manifest = (
            json.loads(self._commits.read_text(_file(self.version)))
            if self.version
            else {}
        )
        self.parts = {
            name: Part(**part) for name, part in manifest.get("parts", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Store:
        """Open the store at ``path``, or an application-scoped temporary store if none is given."""
        return cls(spark, path or create_scratch_folder(spark, "output"))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted part names that start with ``prefix``."""
        return sorted(name for name in self.parts if name.startswith(prefix))

    def read(self, *names: str) -> DataFrame:
        """Read the named parts, which must share a schema."""
        if not names or not self.parts.keys() >= set(names):
            raise KeyError(f"{self.path} holds {self.names()}, not {list(names)}")
        return self.read_staged(*(self.parts[name] for name in names))

    def read_staged(self, *parts: Part) -> DataFrame:
        """Read the given parts, whether or not they have been committed."""
        paths = [self._location(part.folder) for part in parts if part.folder]
        return self.spark.read.schema(parts[0].schema).parquet(*paths)

    def stage(self, df: DataFrame, label: str = "part") -> Part:
        """Write ``df`` as an uncommitted part, using ``label`` as the folder name prefix."""
        folder = _generate_folder_name(label)
        df.write.parquet(self._location(folder))
        return Part(folder, df.schema.toDDL())

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Part]:
        """Stage multiple tables concurrently."""
        write_tasks = {
            name: partial(self.stage, df, name) for name, df in tables.items()
        }
        return run_named_concurrently(self.spark, write_tasks)

    def stage_by(
        self, df: DataFrame, partition_col: str, values: Iterable[str]
    ) -> dict[str, Part]:
        """Stage one part per partition value in a single pass, excluding the partition column.

        Each task writes one file per value it sees, so ``df`` should already be clustered by value.
        """
        folder = _generate_folder_name(f"by-{partition_col}")
        df.write.partitionBy(partition_col).parquet(self._location(folder))
        partition_folders = {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in Folder(self.spark, self._location(folder)).names()
        }
        schema = df.drop(partition_col).schema.toDDL()
        return {value: Part(partition_folders.get(value), schema) for value in values}

    def commit(
        self, staged_parts: Mapping[str, Part], drop: Iterable[str] = (), **notes: Any
    ) -> None:
        """Atomically drop parts, add or replace the staged parts and update the metadata."""
        dropped = set(drop)
        parts = {
            name: part for name, part in self.parts.items() if name not in dropped
        } | dict(staged_parts)
        notes = self.notes | notes
        manifest = {
            "parts": {name: part._asdict() for name, part in parts.items()},
            "notes": notes,
        }
        self._commits.create_text(
            _file(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version, self.parts, self.notes = self.version + 1, parts, notes

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.commit({name: self.stage(df, name)})
        return self.read(name)

    def publish_once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, computing and publishing it only if it does not exist yet."""
        if name in self.parts:
            return self.read(name)
        try:
            return self.publish(name, compute())
        except FileExistsError:
            return Store(self.spark, self.path).read(name)

    def superseded(self) -> list[str]:
        """List data folders not referenced by the latest version, for a retention job to expire."""
        referenced = {
            part.folder.partition("/")[0] for part in self.parts.values() if part.folder
        }
        data_folders = Folder(self.spark, f"{self.path}/data").names()
        return [
            self._location(folder)
            for folder in data_folders
            if folder not in referenced
        ]

    def _location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous from 1, so no directory listing is needed.
        """

        def is_missing(version: int) -> bool:
            return not self._commits.holds(_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _generate_folder_name(label: str) -> str:
    return re.sub(r"\W", "-", label) + f"-{uuid.uuid4().hex}"


def _file(version: int) -> str:
    return f"{version:010d}.json"
