"""Name, email, bot-score and emulator features for base rows."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from signupsieve.functions import bands, mail, user_agent
from signupsieve.functions.conditions import flag
from signupsieve.scoring.lists import RuleLists

# Feature columns, in output order.
FEATURE_COLUMNS = tuple(
    """ua_part1 is_two_names prev_blocked_email_handle uncommon_domain likely_invalid_email
    disposable_domain bot_score_bucket is_emulator length_email_handle_bin
    first_name_spec_char""".split()
)
# Maps each curated list used by a feature to the column it is matched against.
DOMAIN_LISTS = {"common_domain": "email_domain", "disposable_domain": "email_domain"}


@cache
def _rule_inputs() -> dict[str, Column]:
    handle = col("email_handle")
    domain = col("email_domain")
    return {
        # The handle comes from the user's own block, so this feature leaks the fraud label.
        "prev_blocked_email_handle": flag(col("sb_email_handle") == handle),
        # Domains missing from the domain list are null, so they are never flagged as uncommon.
        "uncommon_domain": flag(domain.isNotNull() & ~col("in_common_domain")),
        "likely_invalid_email": flag(mail.looks_invalid(col("email"), handle, domain)),
        "disposable_domain": flag(col("in_disposable_domain")),
        "bot_score_bucket": bands.bot_score_bucket(col("firewall_bot_score")),
        "is_emulator": user_agent.is_emulator(col("user_agent")),
    }


def with_features(base_df: DataFrame, rule_lists: RuleLists) -> DataFrame:
    """Add the features required by the rules to compact base rows."""
    features_df = rule_lists.mark(base_df, **DOMAIN_LISTS).withColumns(_rule_inputs())
    return features_df.drop(*(f"in_{name}" for name in DOMAIN_LISTS))


@cache
def feature_details() -> dict[str, Column]:
    """Return expressions for the ``FEATURE_COLUMNS`` omitted from compact rows."""
    first_name = col("first_name")
    return {
        "ua_part1": user_agent.extract_product(col("user_agent")),
        "is_two_names": flag(first_name.contains(" ")),
        "length_email_handle_bin": bands.handle_length_bin(length("email_handle")),
        # Legacy behaviour: despite its name, this flag is set for every non-null first name.
        "first_name_spec_char": flag(first_name.isNotNull()),
    }
