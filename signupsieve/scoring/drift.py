"""Rule trigger rates over time, and the second scoring layer, which adjusts for their drift.

A single aggregation counts all flags per period. Every window and pivot in this module runs on that
result, whose size depends on the number of periods rather than the number of sign-ups.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    first,
    lag,
    last,
    lit,
    when,
)

from signupsieve.functions.ratios import ratio, relative_change
from signupsieve.scoring.catalogue import RULE_FLAGS
from signupsieve.scoring.first_layer import (
    DISGUISED_FRAUD_DEVICE,
    FIRST_LAYER_COLUMNS,
    GIBBERISH_HANDLE,
)

DAY = "registration_day"
WEEK = "registration_week"

_PREFIX_KEPT_FROM = RULE_FLAGS.index("rule_fraud_dev_bot_reg_hr")
# Maps each monitored flag, in output order, to its column prefix in wide tables.
COLUMN_PREFIXES = {
    GIBBERISH_HANDLE.flag: GIBBERISH_HANDLE.tag,
    **{flag: flag.removeprefix("rule_") for flag in RULE_FLAGS[:_PREFIX_KEPT_FROM]},
    **{
        flag: flag
        for flag in (DISGUISED_FRAUD_DEVICE.flag, *RULE_FLAGS[_PREFIX_KEPT_FROM:])
    },
}
MONITORED_FLAGS = tuple(COLUMN_PREFIXES)
CHANGE_COLUMNS = tuple(
    f"{prefix}_sb_rate_pct_chg" for prefix in COLUMN_PREFIXES.values()
)
SCORED_COLUMNS = (*FIRST_LAYER_COLUMNS, *CHANGE_COLUMNS)
# Maps each weekly rate metric to its column suffix in the wide table.
RATE_SUFFIXES = {
    "n0": "0",
    "n1": "1",
    "total": "total",
    "sb_rate": "1_sb_rate",
    "prev_wk_sb_rate": "prev_wk_sb_rate",
    "sb_rate_pct_chg": "sb_rate_pct_chg",
}

# Legacy behaviour: these flags' weekly rates are computed from another flag's count.
COUNT_SOURCE_OVERRIDES = {
    "rule_disposable_domain": "rule_uncommon_domain",
    "rule_is_emulator": "rule_bot_score_bucket",
}

DRIFT_POINTS = 25
# Inclusive range of trigger rate growth that raises a week's scores.
MODERATE_GROWTH_RANGE = (0.01, 0.99)


@cache
def _count_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("row_count", *MONITORED_FLAGS)]


def flag_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``row_count`` and the sum of each monitored flag, grouped by ``group_cols``."""
    return roll_up_counts(df.withColumn("row_count", lit(1)), *group_cols)


def roll_up_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up ``flag_counts`` output to a subset of its grouping columns."""
    return counts.groupBy(*group_cols).agg(*_count_aggregations())


def rule_volumes(counts: DataFrame, period: str) -> DataFrame:
    """Unpivot ``flag_counts`` to one row per period and flag, with volume and relative change.

    The lag window is unpartitioned and ordered by flag, then period, so a flag's first period is
    compared with the previous flag's last period.
    """
    position = array_position(lit(list(MONITORED_FLAGS)), col("rule"))
    prev_volume = lag("metric_value").over(Window.orderBy(position, period))
    rule_window = Window.partitionBy("rule").orderBy(period)
    return (
        counts.unpivot(period, list(MONITORED_FLAGS), "rule", "metric_value")
        .withColumn(
            "weekly_vol_pct_change", relative_change(col("metric_value"), prev_volume)
        )
        .withColumn(
            "prev_weekly_vol_pct_change", lag("weekly_vol_pct_change").over(rule_window)
        )
    )


def weekly_rates(counts: DataFrame, own_counts: bool = False) -> DataFrame:
    """Compute the trigger rate ``sb_rate`` per week and flag from weekly ``flag_counts``.

    ``sb_rate_pct_chg`` compares the two preceding weeks, so a week's score never depends on its
    own incomplete counts. Null rates are forward-filled for this comparison. Set ``own_counts``
    to disable ``COUNT_SOURCE_OVERRIDES``.
    """
    overrides = {} if own_counts else COUNT_SOURCE_OVERRIDES
    trigger_count = col("fired")
    for flag, source_flag in overrides.items():
        trigger_count = when(col("rule") == flag, col(source_flag)).otherwise(
            trigger_count
        )
    total = col("n0") + col("n1")

    rule_window = Window.partitionBy("rule").orderBy(WEEK)
    filled_rate = last("sb_rate", ignorenulls=True)
    rate_lag1 = filled_rate.over(rule_window.rowsBetween(Window.unboundedPreceding, -1))
    rate_lag2 = filled_rate.over(rule_window.rowsBetween(Window.unboundedPreceding, -2))
    return (
        counts.unpivot(
            [WEEK, "row_count", *overrides.values()],
            list(COLUMN_PREFIXES),
            "rule",
            "fired",
        )
        .withColumns({"n0": col("row_count") - col("fired"), "n1": trigger_count})
        .withColumns({"total": total, "sb_rate": ratio(col("n1"), total)})
        .withColumns(
            {
                "prev_wk_sb_rate": lag("sb_rate").over(rule_window),
                "sb_rate_pct_chg": relative_change(rate_lag1, rate_lag2),
            }
        )
        .select(WEEK, "rule", *RATE_SUFFIXES)
    )


def pivot_rates(rates: DataFrame) -> DataFrame:
    """Pivot ``weekly_rates`` to one row per week with six columns per flag."""
    names = [
        f"{prefix}_{suffix}"
        for prefix in COLUMN_PREFIXES.values()
        for suffix in RATE_SUFFIXES.values()
    ]
    handle_prefix = COLUMN_PREFIXES[GIBBERISH_HANDLE.flag]
    return (
        rates.groupBy(WEEK)
        .pivot("rule", list(MONITORED_FLAGS))
        .agg(*(first(metric) for metric in RATE_SUFFIXES))
        .toDF(WEEK, *names)
        .withColumnRenamed(f"{handle_prefix}_1_sb_rate", f"{handle_prefix}_sb_rate")
    )


def weekly_changes(rates: DataFrame) -> DataFrame:
    """Pivot ``weekly_rates`` to one row of ``CHANGE_COLUMNS`` per week, with null changes as 0."""
    return (
        rates.groupBy(WEEK)
        .pivot("rule", list(MONITORED_FLAGS))
        .agg(first(coalesce("sb_rate_pct_chg", lit(0.0))))
        .toDF(WEEK, *CHANGE_COLUMNS)
    )


def with_drift_points(changes: DataFrame) -> DataFrame:
    """Add ``drift_points`` to ``weekly_changes``.

    Each moderately increasing trigger rate adds points, and each decreasing rate subtracts them.
    """

    def add_step(acc: Column, change: Column) -> Column:
        return acc + when(change < 0, -1).when(
            change.between(*MODERATE_GROWTH_RANGE), 1
        ).otherwise(0)

    net_steps = aggregate(array(*CHANGE_COLUMNS), lit(0), add_step)
    return changes.withColumn("drift_points", DRIFT_POINTS * net_steps)


def adjust_score(score: Column, points: Column) -> Column:
    """Add drift points to a first-layer score, returning 0 if either is null."""
    return coalesce(score + points, lit(0))


def apply_drift_adjustment(first_layer_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Adjust each first-layer ``risk_score`` by its week's ``drift_points``.

    The original score is preserved as ``layer1_score``, and the week's ``CHANGE_COLUMNS`` are added.
    """
    # Safe to broadcast: one row per calendar week, regardless of sign-up volume.
    return (
        first_layer_df.withColumnRenamed("risk_score", "layer1_score")
        .join(broadcast(with_drift_points(changes)), WEEK)
        .withColumn(
            "risk_score", adjust_score(col("layer1_score"), col("drift_points"))
        )
    )
