"""Manually maintained lookup lists used by the scoring rules."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from signupsieve.functions.conditions import holds
from signupsieve.sources.scratch import materialize

MAX_INLINE_ENTRIES = 10_000


def get_list_entries(rule_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the ``entry`` values of the named list."""
    return rule_lists.filter(col("list_name") == list_name).select("entry")


@lru_cache(maxsize=64)
def _is_in_list(column: str, entries: tuple[str, ...]) -> Column:
    return holds(col(column).isin(list(entries)))


class RuleLists:
    """Exact-match membership checks against a table of ``list_name`` and ``entry``.

    Tables with up to ``max_inline`` entries are inlined as hash sets in the scoring expressions,
    which avoids a join. Larger tables stay distributed and are joined.
    """

    def __init__(self, rule_lists: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        entries = rule_lists.select("list_name", "entry")
        head = entries.take(max_inline + 1)
        self._inline = sorted(set(head)) if len(head) <= max_inline else None
        # Materialize the table so that joins read it directly from a shuffle, which lets adaptive
        # query execution split skewed partitions.
        self._table = (
            materialize(entries.distinct(), "lists") if self._inline is None else None
        )

    def mark(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add a boolean ``in_<list_name>`` for each ``list_name=column``; nulls yield false."""
        if self._inline is not None:
            flags = {
                f"in_{name}": self._inline_test(name, columns[name]) for name in columns
            }
            return df.withColumns(flags)
        for name, column in columns.items():
            df = self._joined_test(df, name, column)
        return df

    def _inline_test(self, list_name: str, column: str) -> Column:
        return _is_in_list(
            column, tuple(entry for name, entry in self._inline if name == list_name)
        )

    def _joined_test(self, df: DataFrame, list_name: str, column: str) -> DataFrame:
        flag = f"in_{list_name}"
        entries = (
            get_list_entries(self._table, list_name)
            .toDF(column)
            .withColumn(flag, lit(True))
        )
        return df.join(entries, column, "left").withColumn(flag, holds(col(flag)))
