"""Evaluate individual rules, rule pairs and rule sets against the fraud label.

These reports build on ``count_firing_patterns``, a single aggregation whose output size is bounded
by the rule catalogue rather than by the number of sign-ups.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    sequence,
    sqrt,
    unix_date,
    when,
)

from signupsieve.functions.ratios import percent, ratio
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring.base import LABEL
from signupsieve.scoring.catalogue import RULES
from signupsieve.scoring.lists import get_list_entries
from signupsieve.scoring.rules import fires, rule_numbers, summed_weights
from signupsieve.sources.scratch import materialize

# Each subset-support pass expands a pattern into at most 2^6 rows before re-aggregating.
_RULES_PER_PASS = 6


def count_firing_patterns(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Count total ``rows`` and ``blocked`` rows per ``pattern``, the bitmask of fired rules."""
    return scores.groupBy(*group_cols, "pattern").agg(
        count("*").alias("rows"), F.sum(LABEL).alias("blocked")
    )


def sum_where(condition: Column, count_col: str = "rows") -> Column:
    """Sum ``count_col`` (``rows`` or ``blocked``) over the patterns matching ``condition``."""
    return F.sum(when(condition, col(count_col)).otherwise(0))


def _explode_by_rule(patterns: DataFrame, rule_col: str = "rule_number") -> DataFrame:
    """Emit one row per pattern and rule. A zero-count row keeps every rule for empty input."""
    placeholder = patterns.sparkSession.sql(
        "SELECT 0L AS pattern, 0L AS rows, 0L AS blocked"
    )
    return patterns.unionByName(placeholder).withColumn(
        rule_col, explode(rule_numbers())
    )


def compute_rule_metrics(patterns: DataFrame) -> DataFrame:
    """Compute each rule's confusion matrix, precision, recall and lift."""
    fired = fires(col("rule_number"))
    true_positives = sum_where(fired, "blocked")
    false_negatives = sum_where(~fired, "blocked")
    precision = ratio(true_positives, sum_where(fired))
    return (
        _explode_by_rule(patterns)
        .groupBy("rule_number")
        .agg(
            true_positives.alias("fired_blocked"),
            (sum_where(fired) - true_positives).alias("fired_clean"),
            false_negatives.alias("silent_blocked"),
            (sum_where(~fired) - false_negatives).alias("silent_clean"),
            precision.alias("precision_rate"),
            ratio(true_positives, F.sum("blocked")).alias("recall_rate"),
            ratio(precision, ratio(F.sum("blocked"), F.sum("rows"))).alias("lift"),
        )
    )


def compute_weekly_block_rates(weekly_patterns: DataFrame) -> DataFrame:
    """Compute the weekly fraud rate among each rule's hits and its week-over-week change."""
    fired = fires(col("rule_number"))
    rule_window = Window.partitionBy("rule_number").orderBy(
        unix_date("registration_week")
    )
    return (
        weekly_patterns.withColumn("rule_number", explode(rule_numbers()))
        .groupBy("registration_week", "rule_number")
        .agg(
            sum_where(fired).alias("fired"),
            sum_where(fired, "blocked").alias("fired_blocked"),
        )
        .withColumn("block_rate", ratio(col("fired_blocked"), col("fired")))
        .withColumn(
            "prev_block_rate",
            F.max("block_rate").over(rule_window.rangeBetween(-7, -7)),
        )
        .withColumn("rate_change", ratio(col("block_rate"), col("prev_block_rate")) - 1)
    )


def compute_ablation(patterns: DataFrame, cutoff: int) -> DataFrame:
    """Count the rows flagged at ``cutoff`` when each rule's weight is set to 0 in turn."""
    weights = lit([rule.weight for rule in RULES])
    rule_number = col("rule_number")
    contribution = when(fires(rule_number), element_at(weights, rule_number)).otherwise(
        0
    )
    flagged_with_rule = col("score") >= cutoff
    flagged_without_rule = col("score") - contribution >= cutoff
    return (
        _explode_by_rule(patterns)
        .withColumn("score", summed_weights())
        .groupBy("rule_number")
        .agg(
            sum_where(flagged_without_rule).alias("flagged"),
            sum_where(flagged_without_rule, "blocked").alias("caught"),
            sum_where(flagged_without_rule & ~flagged_with_rule).alias("newly_flagged"),
            sum_where(flagged_with_rule & ~flagged_without_rule).alias(
                "no_longer_flagged"
            ),
        )
    )


def compute_pair_overlap(patterns: DataFrame) -> DataFrame:
    """Compute co-occurrence counts, Jaccard overlap and correlation for every pair of rules."""
    a_fires = fires(col("rule_a"))
    b_fires = fires(col("rule_b"))
    counts = (
        _explode_by_rule(patterns, "rule_a")
        .withColumn("rule_b", explode(rule_numbers()))
        .filter(col("rule_a") < col("rule_b"))
        .groupBy("rule_a", "rule_b")
        .agg(
            sum_where(a_fires).alias("fired_a"),
            sum_where(b_fires).alias("fired_b"),
            sum_where(a_fires & b_fires).alias("fired_both"),
            sum_where(a_fires & b_fires, "blocked").alias("blocked_both"),
            F.sum("rows").alias("rows"),
        )
    )
    # Cast to double to avoid integer overflow when multiplying counts.
    n, a, b, both = (
        col(c).cast("double") for c in ("rows", "fired_a", "fired_b", "fired_both")
    )
    metrics = {
        "overlap": ratio(both, a + b - both),
        "correlation": ratio(n * both - a * b, sqrt((n - a) * a * (n - b) * b)),
    }
    return counts.withColumns(metrics).drop("rows")


def _compute_subset_support(patterns: DataFrame) -> DataFrame:
    """For every subset of an observed pattern, sum the counts of all patterns that contain it.

    Each pass takes a batch of rules, propagates a pattern's counts to every variant with some of
    those rules cleared, and re-aggregates. This avoids enumerating all of its subsets at once.
    """
    pattern = col("pattern")
    drop_mask = col("lacking")
    for start_bit in range(0, len(RULES), _RULES_PER_PASS):
        pass_mask = ((1 << _RULES_PER_PASS) - 1) << start_bit
        submasks = sequence(lit(0), lit(pass_mask), lit(1 << start_bit))
        patterns = (
            patterns.withColumn("lacking", explode(submasks))
            .filter(pattern.bitwiseAND(drop_mask) == drop_mask)
            .groupBy((pattern - drop_mask).alias("pattern"))
            .agg(F.sum("rows").alias("rows"), F.sum("blocked").alias("blocked"))
        )
    return patterns


def find_frequent_rule_sets(patterns: DataFrame, min_share: float) -> DataFrame:
    """Find all non-empty rule sets that fire together on at least ``min_share`` of the rows."""
    patterns = materialize(patterns, "firing-patterns")
    total_rows = patterns.agg(F.sum("rows")).first()[0] or 0
    min_support = math.ceil(Decimal(str(min_share)) * total_rows)
    return (
        _compute_subset_support(patterns)
        .filter((col("pattern") != 0) & (col("rows") >= min_support))
        .select(
            array_join(F.filter(rule_numbers(), fires), ",").alias("rule_set"),
            bit_count("pattern").alias("set_size"),
            col("rows").alias("support"),
            col("blocked").alias("blocked_rows"),
            ratio(col("blocked"), col("rows")).alias("block_rate"),
        )
    )


def compute_signature_rates(
    scores: DataFrame, rule_lists: DataFrame, min_rows: int, max_block_share: float
) -> DataFrame:
    """Compute the fraud rate per observed or listed ``signature`` and flag common low-risk ones."""
    listed_signatures = get_list_entries(rule_lists, "low_risk_combo").withColumn(
        "signature", col("entry")
    )
    row_count = count(LABEL)
    blocked_count = count_if(col(LABEL) == 1)
    # Use Decimal to keep the comparison exact at the threshold.
    is_low_risk = (row_count >= min_rows) & (
        blocked_count <= row_count * Decimal(str(max_block_share))
    )
    return (
        union_by_name(scores.select("signature", LABEL), listed_signatures)
        .groupBy("signature")
        .agg(
            row_count.alias("total_count"),
            blocked_count.alias("softblocked"),
            percent(blocked_count, row_count).alias("is_softblocked_rate"),
            (count("entry") > 0).alias("is_listed"),
            is_low_risk.alias("is_low_risk"),
        )
    )
