"""Case files for analyst review, with one record per high-risk account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    lower,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from signupsieve.links import rings
from signupsieve.links.uses import LINK_KEY
from signupsieve.operators.hot_keys import skew_aware_join
from signupsieve.operators.key_filter import KeyFilter
from signupsieve.scoring import evidence
from signupsieve.scoring.base import LABEL
from signupsieve.scoring.lookups import join_user_lookups
from signupsieve.scoring.rules import fires, rule_numbers
from signupsieve.scoring.run import ScoringRun
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.store import Store


def _find_linked_users(
    case_links: DataFrame, members: DataFrame, softblocks: DataFrame
) -> DataFrame:
    """Return the users who share a link with each user. Membership per link is bounded."""
    softblocked = evidence.get_softblocked_users(softblocks).withColumn(
        "softblocked", lit(True)
    )
    others = skew_aware_join(members, softblocked, "user_id").withColumnRenamed(
        "user_id", "other"
    )
    return (
        case_links.join(others, list(LINK_KEY))
        .filter(col("user_id") != col("other"))
        .select("user_id", "other", "softblocked")
        .distinct()
        .groupBy("user_id")
        .agg(
            sort_array(collect_list("other")).alias("linked_users"),
            count("softblocked").alias("linked_softblocked"),
        )
    )


def _summarize_logins(logins: DataFrame) -> DataFrame:
    return (
        evidence.get_successful_logins(logins)
        .groupBy("user_id")
        .agg(
            count_distinct("event_timestamp").alias("login_count"),
            count_distinct("ip_address").alias("login_addresses"),
            F.max("event_timestamp").alias("last_login_at"),
        )
    )


def _get_active_flags(flags: DataFrame) -> DataFrame:
    """Return each user's flags whose latest change is ``added``. Ties resolve to ``added``."""
    change_type = lower("change_type")
    return (
        flags.filter(change_type.isin("added", "removed"))
        .groupBy("user_id", "flag_type")
        .agg(
            F.max(
                struct("event_timestamp", (change_type == "added").alias("is_on"))
            ).alias("latest")
        )
        .filter("latest.is_on")
        .groupBy("user_id")
        .agg(sort_array(collect_list("flag_type")).alias("open_flags"))
    )


def account_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    min_score: int = 200,
    max_link_users: int = rings.MAX_LINK_USERS,
) -> DataFrame:
    """Publish each high-risk account's score, fired rules, linked users, logins and open flags."""
    run = ScoringRun.over(spark, data_dir, settings)
    cases = (
        run.final_scores("user_id", LABEL, "pattern")
        .groupBy("user_id")
        .agg(
            F.max("risk_score").alias("risk_score"),
            F.max(LABEL).alias(LABEL),
            bit_or("pattern").alias("pattern"),
        )
        .filter(col("risk_score") >= min_score)
    )
    read_events = run.warehouse.events
    user_hash = xxhash64("user_id")
    user_filter = KeyFilter(cases, user_hash)
    members = rings.get_link_memberships(
        read_events("registrations"), max_link_users
    ).drop("hub")
    enriched = join_user_lookups(
        cases,
        _find_linked_users(
            user_filter.narrow(members, user_hash), members, read_events("softblocks")
        ),
        _summarize_logins(user_filter.narrow(read_events("logins"), user_hash)),
        _get_active_flags(user_filter.narrow(read_events("flags"), user_hash)),
    )
    count_cols = ("linked_softblocked", "login_count", "login_addresses")
    case_files = enriched.select(
        "user_id",
        "risk_score",
        LABEL,
        F.filter(rule_numbers(), fires).alias("rule_numbers"),
        coalesce("linked_users", array()).alias("linked_users"),
        *(zeroifnull(name).alias(name) for name in count_cols),
        "last_login_at",
        coalesce("open_flags", array()).alias("open_flags"),
    )
    return Store.at(spark, output_dir).publish("account_case_files", case_files)
