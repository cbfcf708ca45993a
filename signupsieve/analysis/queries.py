"""Report queries that run against a source directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signupsieve.analysis import backtest, rule_quality, score_quality, segments
from signupsieve.functions import bands, dates
from signupsieve.scoring import evidence
from signupsieve.scoring.as_of_hour import hourly_base, get_full_days
from signupsieve.scoring.base import LABEL
from signupsieve.scoring.drift import CHANGE_COLUMNS, MONITORED_FLAGS, SCORED_COLUMNS
from signupsieve.scoring.rules import apply_rules
from signupsieve.scoring.run import ScoringRun
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.warehouse import Warehouse

DEFAULT_BREAKDOWNS = ()


def state_hour_block_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fraud rate per state and sign-up hour, the basis for the state and hour rule."""
    return segments.compute_state_hour_rates(
        ScoringRun.over(spark, data_dir, settings).compact_base
    )


def email_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and fraud rate per email domain, including those not covered by the rules."""
    warehouse = Warehouse(spark, data_dir)
    return segments.profile_domains(
        evidence.load_labelled_history(warehouse),
        warehouse.table("domain_list"),
        warehouse.table("rule_lists"),
    )


def client_block_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fraud and emulator counts per OS and app version to identify abused clients."""
    history = evidence.load_labelled_history(Warehouse(spark, data_dir))
    return segments.compute_client_rates(history, settings.app_token)


def watchlist_candidates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    min_users: int = 5,
    min_lift: float = 2,
) -> DataFrame:
    """Find postal codes, first names and email digits with high fraud rates for the watchlists."""
    run = ScoringRun.over(spark, data_dir, settings)
    rule_lists = run.warehouse.table("rule_lists")
    return segments.find_watchlist_candidates(
        run.compact_base, rule_lists, min_users, min_lift
    )


def list_entry_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the user count and fraud rate per list entry to identify stale entries."""
    run = ScoringRun.over(spark, data_dir, settings)
    return segments.compute_listed_entry_rates(
        run.compact_base, run.warehouse.table("rule_lists")
    )


def _load_firing_patterns(
    spark: SparkSession, data_dir: str, settings: Settings, *by: str
) -> DataFrame:
    scores = ScoringRun.over(spark, data_dir, settings).compact_scores
    return rule_quality.count_firing_patterns(scores, *by)


def rule_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each rule's precision, recall and lift against the fraud label."""
    return rule_quality.compute_rule_metrics(
        _load_firing_patterns(spark, data_dir, settings)
    )


def weekly_rule_block_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weekly fraud rate among sign-ups that fire each rule to monitor rule decay."""
    patterns = _load_firing_patterns(spark, data_dir, settings, "registration_week")
    return rule_quality.compute_weekly_block_rates(patterns)


def rule_ablation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    cutoff: int = 200,
) -> DataFrame:
    """Measure the effect of removing each rule, given a cutoff on the summed weights."""
    return rule_quality.compute_ablation(
        _load_firing_patterns(spark, data_dir, settings), cutoff
    )


def rule_pair_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise rule overlap and correlation to find double-counted signals."""
    return rule_quality.compute_pair_overlap(
        _load_firing_patterns(spark, data_dir, settings)
    )


def frequent_rule_sets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    min_share: float = 0.01,
) -> DataFrame:
    """Find rule sets that often fire together, with fraud rates, as candidates for new rules."""
    return rule_quality.find_frequent_rule_sets(
        _load_firing_patterns(spark, data_dir, settings), min_share
    )


def low_risk_combo_mining(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    min_rows: int = 20,
    max_block_share: float = 0.05,
) -> DataFrame:
    """Flag common signatures with low fraud rates to refresh the list of low-risk combinations."""
    run = ScoringRun.over(spark, data_dir, settings.with_listed_combo_layout())
    rule_lists = run.warehouse.table("rule_lists")
    return rule_quality.compute_signature_rates(
        run.scores, rule_lists, min_rows, max_block_share
    )


def score_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and false positives per cutoff of the final rule-based score."""
    counts = ScoringRun.over(spark, data_dir, settings).final_score_counts(LABEL)
    return score_quality.sweep_thresholds(counts, "risk_score")


def score_layer_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the ROC AUC of each score layer against the fraud label."""
    run = ScoringRun.over(spark, data_dir, settings)
    counts = run.final_score_counts(LABEL, "score", "risk_scores")
    layers = {
        "raw": col("score"),
        "banded": bands.score_band(col("risk_scores")),
        "layer1": col("layer1_score"),
        "layer2": col("risk_score"),
    }
    return score_quality.compute_roc_auc(counts, layers)


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    levels: Sequence[int] = (10, 50, 90, 95, 99),
) -> DataFrame:
    """Compute weekly percentiles of the final rule-based score, for setting cutoffs.

    The score has low cardinality, so counting its values is exact and cheaper than a sketch.
    """
    counts = ScoringRun.over(spark, data_dir, settings).final_score_counts()
    return score_quality.compute_weekly_percentiles(counts, levels)


def review_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    length: int = 10,
) -> DataFrame:
    """Return each day's highest-risk new accounts that are not yet blocked, for manual review."""
    run = ScoringRun.over(spark, data_dir, settings)
    return score_quality.build_daily_review_queue(
        run.final_scores("user_id", "registration_day", LABEL), length
    )


def early_warning_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    horizon: timedelta = timedelta(days=14),
    cutoffs: Sequence[int] = (100, 200, 300, 400),
) -> DataFrame:
    """Measure how well scores available at sign-up predict later blocks, and the lead time."""
    run = ScoringRun.over(spark, data_dir, settings)
    base = hourly_base(run.warehouse, get_full_days(settings), settings)
    scores = apply_rules(base, run.lists, settings)
    block_events = evidence.load_block_events(run.warehouse)
    outcomes = backtest.compute_backtest_outcomes(
        scores, block_events, horizon, settings.run_instant
    )
    return backtest.compute_weekly_metrics(outcomes, cutoffs)
