"""Exact order statistics for groups that may be too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, row_number, sort_array, when

from signupsieve.operators.windows import with_bucketed_running_totals


def smallest_n_per_key(
    df: DataFrame, key: str, value: Column, n: int, output_col: str
) -> DataFrame:
    """Return a sorted array of the ``n`` smallest values per key. Values may be structs.

    Spark applies a rank limit of up to 1000 both before and after the shuffle, so each task
    shuffles at most ``n`` rows per key.
    """
    return (
        df.select(key, value.alias("_value"))
        .withColumn(
            "_place", row_number().over(Window.partitionBy(key).orderBy("_value"))
        )
        .filter(col("_place") <= n)
        .groupBy(key)
        .agg(sort_array(collect_list("_value")).alias(output_col))
    )


def exact_medians(
    df: DataFrame, counts: DataFrame, value_col: str, stretch: int
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per key, interpolating for even counts.

    Spark's built-in ``median`` holds all distinct values of a group in a single task's memory.

    Args:
        df: The key and its non-null values. Read multiple times.
        counts: Two columns: the key and its row count.
        value_col: The column to compute the median of.
        stretch: The bucket width, i.e. the range of values ranked by one task.
    """
    key, count_col = counts.columns
    ones = df.select(key, value_col, lit(1).alias("_rank"))
    ranked = with_bucketed_running_totals(
        ones, (key,), value_col, ["_rank"], stretch
    ).join(counts, key)
    lower = F.min(when(2 * col("_rank") >= col(count_col), col(value_col)))
    upper = F.min(when(2 * col("_rank") > col(count_col), col(value_col)))
    return ranked.groupBy(key).agg(((lower + upper) / 2).alias("median"))
