"""Queries that run the classifiers and their reports against a source directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signupsieve.analysis.rule_quality import count_firing_patterns
from signupsieve.models import health, inspection, rule_weights, signup_only
from signupsieve.scoring import evidence
from signupsieve.scoring.base import LABEL
from signupsieve.scoring.drift import WEEK
from signupsieve.scoring.run import ScoringRun
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.store import Store

_PASSTHROUGH_COLUMNS = ("risk_score", "prev_blocked_email_handle", LABEL, "is_train")


def learned_rule_weights(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    penalty: float = 0.005,
) -> DataFrame:
    """Return rule weights fitted by logistic regression alongside the manually set weights."""
    scores = ScoringRun.over(spark, data_dir, settings).compact_scores
    return rule_weights.fit_rule_weights(count_firing_patterns(scores), penalty)


def leak_free_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    cut: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Predict fraud probability for sign-ups at or after ``cut``, training only on earlier data."""
    run = ScoringRun.over(spark, data_dir, settings)
    history = evidence.load_labelled_history(run.warehouse).distinct()
    return signup_only.predict_after_cutoff(history, run.lists, cut, settings)
