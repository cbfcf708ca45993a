"""Directory operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

TABLE_PREFIX = "rows-"


def file_version() -> Column:
    """Hash the path, size and modification time of each row's source file."""
    return xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int:
    """Return a hash that changes when any file under ``paths`` is added, removed or rewritten."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return (
        files_df.select(file_version().alias("version"))
        .agg(bit_xor("version"))
        .first()[0]
        or 0
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    """Read Parquet files as a stream. Without a limit, each micro-batch reads all new files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class Folder:
    """A local, HDFS or object store directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._to_path(self._root, name))

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toUri().toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._to_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._to_path(self._root, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def add_table(self, df: DataFrame) -> None:
        """Atomically write a DataFrame as Parquet to a new subdirectory."""
        name = f"{TABLE_PREFIX}{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/_{name}")
        if not self._files.rename(
            *(self._to_path(self._root, n) for n in (f"_{name}", name))
        ):
            raise OSError(f"{self.path}/{name} could not be published")

    def tables(self) -> list[str]:
        """Return the paths of the subdirectories committed by ``add_table``."""
        return [
            f"{self.path}/{name}"
            for name in self.names()
            if name.startswith(TABLE_PREFIX)
        ]

    def temporary_child(self, prefix: str, exit_stack: ExitStack | None = None) -> str:
        """Create a uniquely named temporary subdirectory and return its path.

        It is deleted when ``exit_stack`` closes, or on application exit if no stack is given.
        """
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_dir = self._to_path(self._root, name)
        self._files.mkdirs(temp_dir)
        if exit_stack is None:
            self._files.deleteOnExit(temp_dir)
        else:
            exit_stack.callback(self._files.delete, temp_dir, True)
        return f"{self.path}/{name}"
