"""Approximate distinct active users over trailing windows using daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    pmod,
    unix_date,
    when,
)

from signupsieve.operators.unions import union_by_name

# Window lengths in days, including the current day.
WINDOW_DAYS = {"day_users": 1, "month_users": 31, "year_users": 366}
# 2^15 HyperLogLog registers give a standard error of 0.6 percent.
_HLL_LG_CONFIG_K = 15


def estimate_rolling_active_users(activity: DataFrame) -> DataFrame:
    """Estimate active users per ``activity_date`` for each trailing window in ``WINDOW_DAYS``.

    Only the daily sketches are shuffled. To avoid re-merging a year of sketches for every day,
    dates are split into blocks of the window length. Each window is then a prefix (``head``) of its
    own block plus a suffix (``tail``) of the previous block, both computed as cumulative unions.
    """
    daily_sketches = (
        activity.groupBy("activity_date")
        .agg(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"))
        .withColumn("span", explode(lit(list(WINDOW_DAYS.values()))))
    )
    day = unix_date("activity_date")
    span = col("span")
    sketch = col("sketch")
    block = floor(day / span)
    offset = pmod(day, span)
    # A day contributes to the suffix for every day in the next block with a smaller offset.
    contributions = union_by_name(
        daily_sketches.withColumns({"block": block, "place": offset, "head": sketch}),
        daily_sketches.withColumns(
            {"block": block + 1, "place": offset - 1, "tail": sketch}
        ),
    )

    block_window = Window.partitionBy("span", "block")
    asc_window = block_window.orderBy("place")
    desc_window = block_window.orderBy(desc("place"))
    prefix = hll_union_agg("head").over(asc_window)
    suffix = hll_union_agg("tail").over(desc_window)
    merged = when(count("tail").over(desc_window) == 0, prefix).otherwise(
        hll_union(prefix, suffix)
    )
    return (
        contributions.withColumn(
            "users", hll_sketch_estimate(when(isnotnull("head"), merged))
        )
        .groupBy("activity_date")
        .pivot("span", list(WINDOW_DAYS.values()))
        .max("users")
        .toDF("activity_date", *WINDOW_DAYS)
    )
