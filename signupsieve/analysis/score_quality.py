"""Metrics for how well a score separates fraud from legitimate sign-ups, plus the review queue.

Scores have at most a few hundred distinct values, so curves and percentiles are computed from a
pre-aggregated ``row_count`` per score, such as ``ScoringRun.final_score_counts``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, row_number

from signupsieve.functions.ratios import ratio
from signupsieve.scoring.base import LABEL


def _count_by_class(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the ``blocked`` and ``clean`` rows in each group."""
    row_count = col("row_count")
    label = col(LABEL)
    return counts.groupBy(*group_cols).agg(
        F.sum(row_count * label).alias("blocked"),
        F.sum(row_count * (1 - label)).alias("clean"),
    )


def sweep_thresholds(counts: DataFrame, score_col: str) -> DataFrame:
    """Compute precision, recall, false positive rate and F1 at each distinct score threshold."""
    cumulative_window = Window.orderBy(desc("cutoff"))
    global_window = Window.partitionBy()
    tp = F.sum("blocked").over(cumulative_window)
    fp = F.sum("clean").over(cumulative_window)
    positives = F.sum("blocked").over(global_window)
    negatives = F.sum("clean").over(global_window)
    flagged = tp + fp
    return _count_by_class(counts, col(score_col).alias("cutoff")).select(
        "cutoff",
        flagged.alias("flagged"),
        tp.alias("caught"),
        ratio(tp, flagged).alias("precision_rate"),
        ratio(tp, positives).alias("recall_rate"),
        ratio(fp, negatives).alias("false_alarm_rate"),
        ratio(2 * tp, flagged + positives).alias("f1"),
    )


def compute_roc_auc(counts: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Compute the exact ROC AUC of each named score, returning one row per ``layer``.

    Each blocked row is credited with the clean rows that score lower and half of those that tie
    (the Mann-Whitney U statistic), which avoids a pairwise join. Null scores are treated as 0.
    """
    score_cols = (
        coalesce(score, lit(0)).alias(layer) for layer, score in scores.items()
    )
    wide_df = counts.select("row_count", LABEL, *score_cols)
    # A zero-count row ensures that every layer appears in the result even if the input is empty.
    zero_row = counts.sparkSession.range(1).select(
        *(lit(0).alias(c) for c in wide_df.columns)
    )
    long_df = wide_df.unionByName(zero_row).unpivot(
        ["row_count", LABEL], list(scores), "layer", "score"
    )

    cumulative_window = Window.partitionBy("layer").orderBy("score")
    pair_count = F.sum("blocked").cast("double") * F.sum("clean")
    return (
        _count_by_class(long_df, "layer", "score")
        .withColumn("beaten", F.sum("clean").over(cumulative_window) - col("clean") / 2)
        .groupBy("layer")
        .agg(
            F.sum("blocked").alias("blocked_rows"),
            F.sum("clean").alias("clean_rows"),
            ratio(F.sum(col("blocked") * col("beaten")), pair_count).alias("auc"),
        )
    )


def compute_weekly_percentiles(
    counts: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the nearest-rank percentiles of ``risk_score`` for each registration week."""
    week_window = Window.partitionBy("registration_week")
    count_cols = {
        "scored_rows": F.sum("row_count").over(week_window),
        "up_to_here": F.sum("row_count").over(week_window.orderBy("risk_score")),
    }
    return (
        counts.withColumns(count_cols)
        .withColumn("percent_level", explode(lit(list(percentiles))))
        .filter(100 * col("up_to_here") >= col("percent_level") * col("scored_rows"))
        .groupBy("registration_week", "percent_level", "scored_rows")
        .agg(F.min("risk_score").alias("risk_score"))
    )


def build_daily_review_queue(scores: DataFrame, queue_size: int) -> DataFrame:
    """Return each day's highest-scoring non-blocked users, breaking ties by lowest user ID.

    Spark also applies the limit before the shuffle, so the task for a day only receives the top
    rows of each input partition.
    """
    rank_window = Window.partitionBy("registration_day").orderBy(
        desc("risk_score"), "user_id"
    )
    return (
        scores.filter(col(LABEL) == 0)
        .groupBy("registration_day", "user_id")
        .agg(F.max("risk_score").alias("risk_score"))
        .withColumn("queue_position", row_number().over(rank_window))
        .filter(col("queue_position") <= queue_size)
        .select("registration_day", "queue_position", "user_id", "risk_score")
    )
