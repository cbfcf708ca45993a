"""Monitoring tables for rule volumes and fire rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signupsieve.scoring import drift
from signupsieve.scoring.run import ScoringRun
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.scratch import materialize
from signupsieve.sources.store import Store


def _compute_rule_volumes(run: ScoringRun, period: str) -> DataFrame:
    return drift.rule_volumes(run.flag_counts(period), period)


def _compute_weekly_rates(run: ScoringRun) -> DataFrame:
    return run.weekly_rates(run.flag_counts(drift.WEEK))


def rule_volume_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish daily counts for each flag, with the change in volume."""
    volumes = _compute_rule_volumes(
        ScoringRun.over(spark, data_dir, settings), drift.DAY
    )
    return Store.at(spark, output_dir).publish("rule_volume_daily", volumes)


def rule_volume_weekly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish weekly counts for each flag, with the change in volume."""
    volumes = _compute_rule_volumes(
        ScoringRun.over(spark, data_dir, settings), drift.WEEK
    )
    return Store.at(spark, output_dir).publish("rule_volume_weekly", volumes)


def weekly_rule_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish weekly fire rates pivoted to one row per week; return one row per week and flag."""
    rates = materialize(
        _compute_weekly_rates(ScoringRun.over(spark, data_dir, settings)),
        "weekly-rates",
    )
    Store.at(spark, output_dir).publish("weekly_rule_rates", drift.pivot_rates(rates))
    return rates


def weekly_rate_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the lagged fire rate changes used to adjust scores for drift, one row per week."""
    changes = drift.weekly_changes(
        _compute_weekly_rates(ScoringRun.over(spark, data_dir, settings))
    )
    return Store.at(spark, output_dir).publish("weekly_rate_changes", changes)
