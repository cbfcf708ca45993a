"""Model monitoring: feature drift and probability calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from signupsieve.functions.ratios import ratio
from signupsieve.scoring.base import LABEL
from signupsieve.scoring.drift import WEEK


def compute_weekly_feature_drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare each feature's weekly distribution with its distribution over all earlier weeks.

    ``shift`` is the total variation distance, from 0 to 1: the fraction of the week's rows that
    would have to change value to match the earlier distribution. It is null in the first week.
    Features must have low cardinality, as flags, scores and lengths do, because a window partition
    holds one row per value and week.
    """
    counts = (
        df.unpivot(WEEK, list(features), "feature", "value")
        .groupBy("feature", "value", WEEK)
        .agg(count("*").alias("rows"))
    )

    def history_window(*partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(unix_date(WEEK))
        return window.rangeBetween(Window.unboundedPreceding, -1)

    row_count = F.sum("rows")
    value_sum = F.sum(col("rows") * col("value"))
    earlier_count = row_count.over(history_window("feature"))
    distributions = counts.withColumns(
        {
            "share": col("rows") / row_count.over(Window.partitionBy("feature", WEEK)),
            "earlier_share": ratio(
                row_count.over(history_window("feature", "value")), earlier_count
            ),
            "earlier_mean": ratio(
                value_sum.over(history_window("feature")), earlier_count
            ),
        }
    )
    excess_share = greatest(col("share") - zeroifnull("earlier_share"), lit(0))
    return distributions.groupBy(WEEK, "feature").agg(
        row_count.alias("scored_rows"),
        ratio(value_sum, row_count).alias("mean_value"),
        F.max("earlier_mean").alias("earlier_mean"),
        F.sum(when(col("earlier_mean").isNotNull(), excess_share)).alias("shift"),
    )


def compute_calibration(
    df: DataFrame, probability_col: str, num_bins: int
) -> DataFrame:
    """Compare predicted and observed fraud rates in each non-empty probability bin.

    Each bin includes its ``lower_bound``; the last bin also includes 1. ``brier_score`` is the mean
    squared error of the bin's probabilities.
    """
    probability = col(probability_col)
    bin_index = least(floor(probability * num_bins), lit(num_bins - 1))
    return (
        df.groupBy((bin_index / num_bins).alias("lower_bound"))
        .agg(
            count("*").alias("test_rows"),
            avg(probability).alias("mean_probability"),
            avg(LABEL).alias("fraud_rate"),
            avg((probability - col(LABEL)) ** 2).alias("brier_score"),
        )
        .orderBy("lower_bound")
    )
