"""A store-backed table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, xxhash64

from signupsieve.operators.key_filter import KeyFilter
from signupsieve.sources.store import Part, Store


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a base part plus deltas.

    Each write stores only the changed rows, so its cost is independent of table size. Reads return
    the latest row per key. Above ``max_parts`` parts, ``compact`` merges parts of similar size, so
    the base is rewritten only once the deltas reach half its size.
    """

    def __init__(
        self, store: Store, name: str, keys: Sequence[str], max_parts: int = 16
    ):
        self.store = store
        self.keys = list(keys)
        self.max_parts = max_parts
        self._prefix = f"{name}/"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self.store.names(self._prefix))

    def create(self, schema: str) -> KeyedTable:
        """Create an empty table if it does not exist, and return ``self``."""
        if not self.exists():
            empty_part = Part(None, f"{schema}, _deleted BOOLEAN, _revision BIGINT")
            self.store.commit({self._next_name(): empty_part})
        return self

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``.

        Rows are matched on a hash of the key columns present in ``only``. Unless it has very many
        keys, the filter is applied during the scan, so a small change avoids a full-table shuffle.
        """
        latest_df = self._latest(self.store.names(self._prefix), only)
        return latest_df.filter(~col("_deleted")).drop("_deleted")

    def stage(
        self, df: DataFrame, delete_where: Column | None = None
    ) -> dict[str, Part]:
        """Stage a delta for the caller to commit. ``df`` must have at most one row per key."""
        delta_df = df.withColumns(
            {
                "_deleted": lit(False) if delete_where is None else delete_where,
                "_revision": lit(self.store.version + 1).cast("bigint"),
            }
        )
        part_name = self._next_name()
        return {part_name: self.store.stage(delta_df, part_name)}

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows idempotently. ``df`` must have at most one row per key."""
        self.store.commit(self.stage(df))
        self.compact()

    def compact(self) -> None:
        """Above ``max_parts``, merge the newest parts until the next is over twice their total size."""
        part_names = self.store.names(self._prefix)
        if len(part_names) <= self.max_parts:
            return
        row_counts = dict(
            self.store.read(*part_names).groupBy("_revision").count().collect()
        )
        part_sizes = [
            row_counts.get(int(name.removeprefix(self._prefix)), 0)
            for name in part_names
        ]
        merge_start = len(part_names) - 2
        while merge_start and part_sizes[merge_start - 1] <= 2 * sum(
            part_sizes[merge_start:]
        ):
            merge_start -= 1
        merged_df = self._latest(part_names[merge_start:])
        is_deleted = col("_deleted")
        # Retain tombstones as long as an older part may still contain the deleted key.
        compacted_df = merged_df if merge_start else merged_df.filter(~is_deleted)
        self.store.commit(
            self.stage(compacted_df, delete_where=is_deleted),
            drop=part_names[merge_start:],
        )

    def _latest(
        self, part_names: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key across the given parts, including tombstones."""
        df = self.store.read(*part_names)
        num_written_parts = sum(
            1 for name in part_names if self.store.parts[name].folder
        )
        if only is not None and num_written_parts:
            key_hash = xxhash64(*(key for key in self.keys if key in only.columns))
            df = KeyFilter(only, key_hash).narrow(df, key_hash)
        if num_written_parts > 1:
            newest_first = Window.partitionBy(*self.keys).orderBy(desc("_revision"))
            df = df.withColumn("_age", row_number().over(newest_first))
            df = df.filter(col("_age") == 1)
        return df.drop("_revision", "_age")

    def _next_name(self) -> str:
        return f"{self._prefix}{self.store.version + 1:010d}"
