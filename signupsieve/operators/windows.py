"""Skew-aware group totals and running totals that never sort a hot key in a single task.

Non-hot keys use one shuffle and a regular window; only hot keys are handled separately. Both
operators accept a ``prepare`` transform that processes each key independently. It reuses the
window's shuffle, so it can aggregate or explode rows without an extra one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, zeroifnull

from signupsieve.functions.ratios import integer_divide
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# A bucket that is itself hot is split into this many sub-buckets.
_SUB_BUCKETS = 10_000


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def with_group_totals(
    rows: DataFrame,
    key: tuple[str, ...],
    aggs: Mapping[str, Column],
    *,
    hot: HotKeys,
    prepare: Transform = _identity,
) -> DataFrame:
    """Add the named per-key aggregates to each row. The key must not be null."""

    def aggregate_with_window(non_hot_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key)
        prepared = prepare(non_hot_df.repartition(*key))
        return prepared.withColumns(
            {name: agg.over(window) for name, agg in aggs.items()}
        )

    def aggregate_with_join(hot_df: DataFrame) -> DataFrame:
        prepared = prepare(hot_df)
        totals = prepared.groupBy(*key).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        # Safe to broadcast: one row per hot key, and the number of hot keys is bounded.
        return prepared.join(broadcast(totals), list(key))

    return hot.each_its_way(
        rows, key, ordinary=aggregate_with_window, crowded=aggregate_with_join
    )


def _with_cumulative_sums(
    rows: DataFrame, key: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(order_col)
    return rows.withColumns({c: F.sum(c).over(window) for c in sum_cols})


def with_bucketed_running_totals(
    rows: DataFrame,
    key: tuple[str, ...],
    order_col: str,
    sum_cols: Sequence[str],
    stretch: int,
) -> DataFrame:
    """Compute running totals for keys too large for one task. The input is read multiple times.

    Rows are bucketed by ``order_col`` into ranges of width ``stretch``. Running totals are computed
    within each bucket, then offset by the total of the preceding buckets. Hot buckets are split
    recursively down to a width of one, where all rows tie and share the same total.
    """
    bucket_col = f"_stretch_{len(key)}"
    bucket_key = (bucket_col, *key)
    bucketed = rows.withColumn(bucket_col, integer_divide(col(order_col), stretch))
    hot = HotKeys.find(bucketed, bucket_key)
    bucket_sums = bucketed.groupBy(*bucket_key).agg(
        *(F.sum(c).alias(c) for c in sum_cols)
    )
    if stretch == 1:
        running_totals = _with_cumulative_sums(bucket_sums, key, bucket_col, sum_cols)
        return hot.join(bucketed.drop(*sum_cols), running_totals, bucket_key).drop(
            bucket_col
        )

    sub_width = max(stretch // _SUB_BUCKETS, 1)
    local_totals = hot.each_its_way(
        bucketed,
        bucket_key,
        ordinary=lambda rows: _with_cumulative_sums(
            rows, bucket_key, order_col, sum_cols
        ),
        crowded=lambda rows: with_bucketed_running_totals(
            rows, bucket_key, order_col, sum_cols, sub_width
        ),
    )
    preceding = (
        Window.partitionBy(*key)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(*(F.sum(c).over(preceding).alias(c) for c in sum_cols))
    adjusted_totals = {c: col(c) + zeroifnull(f"_carried.{c}") for c in sum_cols}
    joined = hot.join(
        local_totals,
        bucket_sums.select(*bucket_key, offsets.alias("_carried")),
        bucket_key,
    )
    return joined.withColumns(adjusted_totals).drop(bucket_col, "_carried")


def with_running_totals(
    rows: DataFrame,
    key: tuple[str, ...],
    order_col: str,
    sum_cols: Sequence[str],
    *,
    hot: HotKeys,
    stretch: int,
    prepare: Transform = _identity,
) -> DataFrame:
    """Replace each of ``sum_cols`` with its running total per key, including tied rows.

    Args:
        rows: The input DataFrame.
        key: The columns to partition by. They must not be null.
        order_col: A non-null integer column to order by.
        sum_cols: The columns to sum.
        hot: The hot values of the key.
        stretch: The bucket width for hot keys, i.e. the range of ``order_col`` summed by one task.
        prepare: A transform applied first. It may add ``order_col`` and ``sum_cols``.
    """

    def sum_with_window(non_hot_df: DataFrame) -> DataFrame:
        return _with_cumulative_sums(
            prepare(non_hot_df.repartition(*key)), key, order_col, sum_cols
        )

    def sum_with_buckets(hot_df: DataFrame) -> DataFrame:
        prepared = materialize(prepare(hot_df), "hot-rows")
        return with_bucketed_running_totals(prepared, key, order_col, sum_cols, stretch)

    return hot.each_its_way(
        rows, key, ordinary=sum_with_window, crowded=sum_with_buckets
    )
