"""Detect schema differences between a table's files by reading Parquet footers on executors."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_FILES_PER_TASK = 500


def select_one_file_per_schema(
    spark: SparkSession, uris_by_table: Mapping[str, Sequence[str]]
) -> list[tuple[str, str]]:
    """Return one representative ``(table, uri)`` pair for each distinct schema in each table.

    Files that Arrow cannot read, such as those in a store only Spark can access, are always
    included.
    """

    def add_schema_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def hash_schema(uri: str) -> str:
            try:
                fs, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
                schema = pq.read_schema(path, filesystem=fs).remove_metadata()
            except (OSError, pa.ArrowException):
                return uri
            return hashlib.sha256(schema.serialize()).hexdigest()

        for batch in batches:
            yield batch.append_column(
                "schema", pa.array(map(hash_schema, batch["uri"].to_pylist()))
            )

    files = [
        {"table": table, "uri": uri}
        for table, uris in uris_by_table.items()
        for uri in uris
    ]
    if all(len(uris) <= 1 for uris in uris_by_table.values()):
        return [(file["table"], file["uri"]) for file in files]
    representative_files = (
        spark.createDataFrame(pa.Table.from_pylist(files))
        .repartition(len(files) // _FILES_PER_TASK + 1)
        .mapInArrow(add_schema_hashes, "table STRING, uri STRING, schema STRING")
        .groupBy("table", "schema")
        .agg(F.min("uri").alias("uri"))
    )
    return sorted((row.table, row.uri) for row in representative_files.collect())
