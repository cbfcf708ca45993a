"""User, device and IP address lookups built from the full history.

Each lookup is deduplicated before it is joined to the sign-ups, so that duplicate source rows are
not shuffled through the joins and cannot cause fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    inline,
    inline_outer,
    lit,
    nullif,
    struct,
)

from signupsieve.functions import mail
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring import evidence

LOGIN_DETAILS = (
    "device_is_blacklisted",
    "ip_address",
    "login_source",
    "ou_captcha_session_id",
)


def active_users(active_metrics: DataFrame, since: date) -> DataFrame:
    """Return the distinct users who were active on or after ``since``."""
    recent = evidence.get_user_activity(active_metrics).filter(
        col("activity_date") >= since
    )
    return recent.select("user_id").distinct()


def get_user_locations(user_zip: DataFrame, zip_state: DataFrame) -> DataFrame:
    """Return users with ``zip`` and ``state_name`` (null for unknown codes), not deduplicated."""
    zip_lookup = zip_state.withColumn("geoid10", col("zip"))
    return (
        evidence.with_numeric_user_id(user_zip)
        .join(zip_lookup, "geoid10", "left")
        .drop("geoid10")
    )


def get_listed_domain_registrations(
    registrations: DataFrame, domain_list: DataFrame
) -> DataFrame:
    """Return the user, ``email_domain`` and timestamp of registrations with a listed domain."""
    user_domains = registrations.select(
        "user_id", mail.domain(col("username")).alias("email_domain"), "event_timestamp"
    )
    listed_domains = domain_list.select(nullif("domain", lit("")).alias("domain"))
    return user_domains.join(
        listed_domains, col("email_domain") == col("domain"), "left_semi"
    )


def build_user_profiles(
    locations: DataFrame, user_domains: DataFrame, flags: DataFrame
) -> DataFrame:
    """Aggregate each user's ``homes`` and listed ``domains`` sets and email ``bouncing`` flag.

    The three sources share one shuffle. The set sizes are bounded by the number of postal codes
    and listed domains, regardless of how many rows a user has.
    """
    user_attributes = union_by_name(
        locations.select("user_id", struct("zip", "state_name").alias("home")),
        user_domains.select("user_id", "email_domain"),
        evidence.get_bounce_events(flags).select(
            "user_id", lit(True).alias("bouncing")
        ),
    )
    return user_attributes.groupBy("user_id").agg(
        collect_set("home").alias("homes"),
        collect_set("email_domain").alias("domains"),
        F.max("bouncing").alias("bouncing"),
    )


def explode_locations_and_domains(df: DataFrame) -> DataFrame:
    """Explode to one row per ``homes`` and ``domains`` pair; null or empty arrays yield nulls."""
    return (
        df.select("*", inline_outer("homes"))
        .withColumn("email_domain", explode_outer("domains"))
        .drop("homes", "domains")
    )


def get_latest_logins(
    logins: DataFrame, detail_cols: Sequence[str] = LOGIN_DETAILS
) -> DataFrame:
    """Return each user's ``last_login_at`` and the details of that login. Supports streaming.

    Uses an aggregation instead of a window ranking, so a bot's logins are reduced to one row per
    task before the shuffle. The detail columns break ties, which makes the result deterministic.
    """
    login = struct(col("event_timestamp").alias("last_login_at"), *detail_cols)
    return (
        evidence.get_successful_logins(logins)
        .groupBy("user_id")
        .agg(F.max(login).alias("latest"))
        .select("user_id", "latest.*")
    )


def count_accounts_per_device(registrations: DataFrame, **flag_cols: str) -> DataFrame:
    """Count the distinct users per device as ``count_accounts``.

    Each ``alias=column`` adds a flag that is set if the column is true for any row of the device.
    """
    return (
        registrations.filter(col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            count_distinct("user_id").alias("count_accounts"),
            *(F.max(column).alias(alias) for alias, column in flag_cols.items()),
        )
    )


def with_block_status(
    registrations: DataFrame, block_events: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return each registration's user, device, IP address, email and ``softblocked`` status.

    The status is null if the user was never blocked, and false if blocked only for other reasons.
    The generator acts as a barrier to filter and projection pushdown, so all lookups built on the
    result share one scan and one shuffle of the history.
    """
    is_softblock = col("reason") == "softblock"
    status = block_events.groupBy("user_id").agg(
        F.max(is_softblock).alias("softblocked")
    )
    link_cols = ("device_id", "ip_address", "email")
    joined = hot_keys.join(
        registrations.select("user_id", *link_cols), status, "user_id"
    )
    return joined.select("user_id", inline(array(struct(*link_cols, "softblocked"))))


def get_fraud_links(
    registrations: DataFrame, softblocks: DataFrame, link_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Return the distinct non-null ``link_col`` values in registrations by softblocked users."""
    links = registrations.select("user_id", link_col, "event_timestamp").filter(
        col(link_col).isNotNull()
    )
    softblocked = evidence.get_softblocked_users(softblocks)
    return (
        hot_keys.join(links, softblocked, "user_id", "left_semi")
        .select(link_col)
        .distinct()
    )


def get_bouncing_users(flags: DataFrame) -> DataFrame:
    """Return users whose email was ever flagged as bouncing, with the max bounce ``flag_type``."""
    return (
        evidence.get_bounce_events(flags)
        .groupBy("user_id")
        .agg(F.max("flag_type").alias("flag_type"))
    )


def join_contact_handles(
    registrations: DataFrame, users: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join each row of ``users`` to the distinct handles of that user's contact emails.

    Adds ``sb_email_handle`` (null counts as a handle) and ``handle_since``, its first-seen time.
    Users with no registration are dropped.
    """
    emails = registrations.select("user_id", "email", "event_timestamp")
    return (
        hot_keys.join(emails, users, "user_id", "inner")
        .groupBy(*users.columns, mail.handle(col("email")).alias("sb_email_handle"))
        .agg(F.min("event_timestamp").alias("handle_since"))
    )


def blocked_users(
    registrations: DataFrame, block_events: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return one row per blocked user, reason and contact handle, with the reason's latest time."""
    max_ts = F.max("event_timestamp").alias("max_ts")
    latest_blocks = block_events.groupBy("user_id", "reason").agg(max_ts)
    handles = join_contact_handles(registrations, latest_blocks, hot_keys)
    return handles.select("user_id", "reason", "sb_email_handle", "max_ts")


def join_user_lookups(users: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left join each lookup to ``users`` on ``user_id``.

    Tables aggregated by user are already co-partitioned, so a sort-merge join is cheaper than
    broadcasting even a small lookup.
    """
    for lookup in lookups:
        users = users.join(lookup.hint("merge"), "user_id", "left")
    return users
