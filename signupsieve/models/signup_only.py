"""A fraud model that avoids leakage by using only sign-up features and a time-based split."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, zeroifnull

from signupsieve.functions import addresses, dates, mail, user_agent
from signupsieve.functions.conditions import flag
from signupsieve.functions.text import length_or_zero
from signupsieve.models.forest import Forest
from signupsieve.models.training import bins_for, train, with_vector
from signupsieve.operators.gibberish import with_gibberish
from signupsieve.scoring.base import RISKY_ORIGINS
from signupsieve.scoring.lists import RuleLists
from signupsieve.settings import Settings
from signupsieve.sources.scratch import materialize

_IDENTITY_COLUMNS = ("user_id", "event_timestamp", "firewall_bot_score")


def _feature_expressions() -> dict[str, Column]:
    bot_score = col("firewall_bot_score")
    origin = lower("origin")
    username = col("username")
    return {
        "bot_score": coalesce(bot_score, lit(100)),
        "lacks_bot_score": flag(bot_score.isNull()),
        "hour": dates.utc_hour(col("event_timestamp")),
        "from_web": flag(origin.startswith("web")),
        "from_iphone": flag(origin == "iphone"),
        "from_android": flag(origin == "android"),
        "risky_origin": flag(origin.isin(*RISKY_ORIGINS)),
        "is_emulator": user_agent.is_emulator(col("user_agent")),
        "has_device": flag(col("device_id").rlike("[^0]")),
        "has_address": flag(addresses.is_non_placeholder(col("ip_address"))),
        "by_mail": flag(col("signup_method") == "email"),
        "is_verified": flag(col("email_verified")),
        "two_names": flag(col("first_name").contains(" ")),
        "risky_name": flag(col("in_risky_first_name")),
        "other_contact": flag(col("email") != username),
        "looks_invalid": flag(
            mail.looks_invalid(username, col("handle"), col("domain"))
        ),
        "handle_length": length_or_zero(col("handle")),
        "handle_gibberish": col("gibberish"),
        "handle_vowels": zeroifnull("vowel_pct"),
        "digit_count": length_or_zero(col("digits")),
        "risky_digits": flag(col("in_risky_email_nums")),
        "common_domain": flag(col("in_common_domain")),
        "disposable_domain": flag(col("in_disposable_domain")),
    }


def build_signup_features(
    registrations: DataFrame, lists: RuleLists, *passthrough_cols: str
) -> DataFrame:
    """Return the passthrough columns followed by numeric features that depend on no other row."""
    username = col("username")
    email_parts = {
        "handle": mail.handle(username),
        "domain": mail.domain(username),
        "digits": mail.digit_runs(username),
    }
    flagged_df = lists.mark(
        with_gibberish(registrations.withColumns(email_parts), "handle"),
        risky_first_name="first_name",
        risky_email_nums="digits",
        common_domain="domain",
        disposable_domain="domain",
    )
    return flagged_df.select(
        *passthrough_cols,
        *(expr.alias(name) for name, expr in _feature_expressions().items()),
    )


def _fit_regularized_forest(training: DataFrame, seed: int) -> Forest:
    """Fit shallow trees with large leaves, so that leaf fraud rates are reliable for ranking."""
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=8, minInstancesPerNode=10, seed=seed
    )
    return Forest(forest.setMaxBins(bins_for(training)).fit(training))


def predict_after_cutoff(
    labelled_df: DataFrame, lists: RuleLists, cutoff: datetime, settings: Settings
) -> DataFrame:
    """Train on sign-ups and blocks before the cutoff, and score the sign-ups at or after it.

    ``labelled_df`` holds distinct registrations with ``blocked_at``.
    """
    passthrough_cols = (*_IDENTITY_COLUMNS, "blocked_at")
    features_df = materialize(
        build_signup_features(labelled_df, lists, *passthrough_cols), "signups"
    )
    features = features_df.columns[len(passthrough_cols) :]
    is_train = col("event_timestamp") < dates.timestamp_literal(cutoff)
    blocked_at = col("blocked_at")

    blocked_before_cutoff = flag(blocked_at < dates.timestamp_literal(cutoff)).alias(
        "known"
    )
    train_df = features_df.filter(is_train).select(
        "event_timestamp", *features, blocked_before_cutoff
    )
    trainers = {"forest": _fit_regularized_forest}
    max_rows = settings.max_training_rows
    forest = train(train_df, features, "known", trainers, settings.seed, max_rows)[
        "forest"
    ]

    predictions = forest.estimate(
        with_vector(features_df.filter(~is_train), features), "fraud_probability"
    )
    is_blocked = flag(blocked_at.isNotNull()).alias("is_blocked")
    return predictions.select(*_IDENTITY_COLUMNS, is_blocked, "fraud_probability")
