"""Apply the rule catalogue to compute fired rules, scores, signatures, bands and flags."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    col,
    concat,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from signupsieve.functions import bands
from signupsieve.functions.codegen import with_codegen_barrier
from signupsieve.functions.conditions import flag
from signupsieve.scoring.base import BASE_COLUMNS, base_details
from signupsieve.scoring.catalogue import (
    RULE_BITS,
    COMBO_RULE,
    FLAGGED_RULES,
    LISTED_COLUMNS,
    RULE_FLAGS,
    RULES,
    RULES_BY_NAME,
    Rule,
)
from signupsieve.scoring.features import FEATURE_COLUMNS, feature_details, with_features
from signupsieve.scoring.lists import RuleLists
from signupsieve.settings import Settings

COMBO_POINTS = 200
# The rule-based score columns, in published schema order.
SCORE_COLUMNS = tuple(
    "risk_score risk_scores risk_rules_triggered score_bin rules_triggered score".split()
)
RULE_SCORE_COLUMNS = (
    *RULE_FLAGS,
    *SCORE_COLUMNS,
    *FEATURE_COLUMNS,
    *BASE_COLUMNS,
    "final_score",
)


def rule_numbers() -> Column:
    """Return an array column of all rule numbers, starting at 1."""
    return sequence(lit(1), lit(len(RULES)))


def fires(rule_number: Column | int) -> Column:
    """Check whether the rule's bit is set in the ``pattern`` bitmask."""
    return bit_get("pattern", lit(rule_number - 1)) == 1


@cache
def summed_weights() -> Column:
    """Sum the weights of the rules set in the ``pattern`` bitmask."""
    return sum(
        bit_get("pattern", lit(bit)) * rule.weight for bit, rule in enumerate(RULES)
    )


@cache
def _fired_rules_bitmask() -> Column:
    """Build the bitmask of fired rules. A condition that evaluates to null does not fire."""
    return sum(
        flag(expr(rule.condition)).cast("bigint") * RULE_BITS[rule] for rule in RULES
    )


def _format_rule_slots(bitmask: Column, labels: Mapping[Rule, str]) -> Column:
    """Concatenate one comma-terminated slot per rule: its label if it fired, otherwise empty."""
    slots = (
        when(bitmask.bitwiseAND(RULE_BITS[rule]) != 0, f"{label},").otherwise(",")
        for rule, label in labels.items()
    )
    return concat(*slots)


@cache
def _signature(slots: int | None) -> Column:
    return _format_rule_slots(
        col("pattern"), {rule: rule.name for rule in RULES[:slots]}
    )


def apply_rules(base_df: DataFrame, lists: RuleLists, settings: Settings) -> DataFrame:
    """Score a batch or streaming DataFrame of compact base rows.

    ``pattern`` is the bitmask of fired rules, and ``score`` is the sum of their weights.
    ``risk_scores`` is 200 if the signature is a listed low-risk combination and ``score``
    otherwise; ``risk_score`` is its band. ``flag_pattern`` extends ``pattern`` with a bit for the
    combination rule.
    """
    scored_df = (
        lists.mark(with_features(base_df, lists), **LISTED_COLUMNS)
        .withColumn("pattern", with_codegen_barrier(_fired_rules_bitmask()))
        .withColumn("score", with_codegen_barrier(summed_weights()))
        .withColumn("signature", _signature(settings.combo_slots))
    )
    is_low_risk_combo = expr(COMBO_RULE.condition)
    effective_score = when(is_low_risk_combo, COMBO_POINTS).otherwise(col("score"))
    return (
        lists.mark(scored_df, low_risk_combo="signature")
        .withColumns(
            {
                "flag_pattern": col("pattern")
                + flag(is_low_risk_combo) * RULE_BITS[COMBO_RULE],
                "risk_scores": effective_score,
                "risk_score": bands.score_band(effective_score),
            }
        )
        .drop(
            "signature", "in_low_risk_combo", *(f"in_{name}" for name in LISTED_COLUMNS)
        )
    )


@cache
def rule_flags(repair_bounce_flag: bool) -> dict[str, Column]:
    """Build the ``RULE_FLAGS`` columns, each set if its rule's tag occurs in the tagged signature.

    Tags match by substring, so ``rule_origin`` is also set by ``rule_origin_fraud_ip``, and
    ``rule_state_name`` by ``rule_state_name_reg_hour``.
    """
    masks = {
        rule.flag: sum(
            RULE_BITS[other] for other in FLAGGED_RULES if rule.tag in other.tag
        )
        for rule in FLAGGED_RULES
    }
    if not repair_bounce_flag:
        masks[RULES_BY_NAME["emails_are_bouncing"].flag] = 0
    flag_bits = col("flag_pattern")
    return {
        name: (flag_bits.bitwiseAND(mask) != 0).cast("int")
        for name, mask in masks.items()
    }


@cache
def _score_details(combo_slots: int | None) -> dict[str, Column]:
    score = col("score")
    flag_bits = col("flag_pattern")
    is_low_risk_combo = flag_bits.bitwiseAND(RULE_BITS[COMBO_RULE]) != 0
    tags = {rule: rule.tag for rule in FLAGGED_RULES}
    return {
        "rules_triggered": _signature(None),
        "signature": _signature(combo_slots),
        "risk_rules_triggered": with_codegen_barrier(
            _format_rule_slots(flag_bits, tags)
        ),
        "score_bin": bands.score_band_name(bands.score_band(score)),
        "final_score": when(is_low_risk_combo, score - COMBO_POINTS).otherwise(0),
    }


def with_signatures(scored_df: DataFrame, settings: Settings) -> DataFrame:
    """Add only the ``with_score_details`` columns a score log needs, to cut query planning time."""
    return scored_df.withColumns(_score_details(settings.combo_slots))


def with_score_details(scored_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the remaining ``RULE_SCORE_COLUMNS`` and the ``signature`` used to match combinations."""
    return scored_df.withColumns(
        base_details(settings.app_token)
        | feature_details()
        | _score_details(settings.combo_slots)
        | rule_flags(settings.repair_bounce_flag)
    )


def explode_fired_rules(scored_df: DataFrame) -> DataFrame:
    """Explode each row into one row per fired rule, identified by ``rule_number``."""
    exploded_df = scored_df.withColumn("rule_number", explode(rule_numbers()))
    return exploded_df.filter(fires(col("rule_number")))
