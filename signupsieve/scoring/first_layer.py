"""The first score adjustment layer: data cleaning, gibberish detection and two additional rules."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when, zeroifnull

from signupsieve.functions import addresses
from signupsieve.functions.conditions import flag
from signupsieve.operators.gibberish import with_gibberish_scores
from signupsieve.scoring.catalogue import RULE_FLAGS
from signupsieve.scoring.rules import RULE_SCORE_COLUMNS, rule_flags, with_score_details
from signupsieve.settings import Settings

# Placeholder for nulls in string output columns.
MISSING_TEXT = "None"


class LayerRule(NamedTuple):
    """A SQL predicate that adds its points to the banded score and its tag to the signature."""

    flag: str
    tag: str
    points: int
    condition: str


# Maps each gibberish score column to its input column.
GIBBERISH_SCORES = {
    "classify_email_score": "email",
    "classify_handle_score": "email_handle",
    "classify_domain_score": "email_domain",
}
GIBBERISH_HANDLE = LayerRule(
    flag="classify_handle_score_rule",
    tag="classify_handle_score",
    points=75,
    condition="classify_handle_score BETWEEN 92 AND 99",
)
DISGUISED_FRAUD_DEVICE = LayerRule(
    flag="rule_signup_state_dev_ip_hour",
    tag="rule_signup_state_dev_ip_hour",
    points=100,
    condition="rule_signup_method = 1 AND rule_state_name = 1"
    " AND rule_is_fraud_device_id = 1 AND rule_fraud_ip_reg_hour = 1",
)
LAYER_RULES = (GIBBERISH_HANDLE, DISGUISED_FRAUD_DEVICE)
LAYER_FLAGS = tuple(rule.flag for rule in LAYER_RULES)
FIRST_LAYER_COLUMNS = (*RULE_SCORE_COLUMNS, *GIBBERISH_SCORES, *LAYER_FLAGS)


def apply_first_layer(scored_df: DataFrame, settings: Settings) -> DataFrame:
    """Clean compact scored rows, add email gibberish scores and apply ``LAYER_RULES``.

    ``risk_score`` remains null for rows with no score band.
    """
    cleaned_columns = {
        "ip_address": addresses.cleaned(col("ip_address")),
        "email": coalesce("email", lit(MISSING_TEXT)),
    }
    flags = {rule.flag: flag(expr(rule.condition)) for rule in LAYER_RULES}
    points = sum(flags[rule.flag] * rule.points for rule in LAYER_RULES)
    return (
        with_gibberish_scores(scored_df.withColumns(cleaned_columns), GIBBERISH_SCORES)
        .withColumns(rule_flags(settings.repair_bounce_flag))
        .withColumns({**flags, "risk_score": col("risk_score") + points})
        .drop(*RULE_FLAGS)
    )


def with_all_details(first_layer_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the remaining ``FIRST_LAYER_COLUMNS`` to compact first-layer rows."""
    tags = (
        when(col(rule.flag) == 1, f", {rule.tag}").otherwise("") for rule in LAYER_RULES
    )
    updated_columns = {
        "length_email_handle": zeroifnull("length_email_handle"),
        "risk_rules_triggered": concat("risk_rules_triggered", *tags),
    }
    return with_score_details(first_layer_df, settings).withColumns(updated_columns)
