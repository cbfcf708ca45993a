"""The base table: recent sign-ups of active users, enriched from the other sources."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    lower,
    when,
    xxhash64,
)

from signupsieve.functions import dates, mail, user_agent
from signupsieve.functions.conditions import flag
from signupsieve.functions.text import length_or_zero
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.operators.key_filter import KeyFilter
from signupsieve.scoring import evidence, lookups
from signupsieve.settings import Settings
from signupsieve.sources.warehouse import Warehouse

# Base table columns, in output order.
BASE_COLUMNS = tuple(
    """user_id registration_day registration_week user_agent state_name zip origin ip_address
    firewall_bot_score device_id first_name signup_method device_is_blacklisted email_verified
    email app_version app_build device_type iphone_type os os_type os_version lang
    registration_date registration_hour length_email_handle email_handle email_domain
    top_level_domain email_nums count_email_nums risky_origin sb_email_handle added_profile_pic
    count_accounts disposable_domain_test is_fraud_ip_address is_fraud_device_id
    emails_are_bouncing is_softblocked is_softblocked_tf""".split()
)
# Base columns that come from the sign-up itself. Also the deduplication key for sign-ups.
SIGNUP_COLUMNS = tuple(
    """user_id registration_day registration_hour user_agent origin ip_address firewall_bot_score
    device_id first_name signup_method email_verified email email_nums added_profile_pic""".split()
)
# Columns that distinguish the base rows of a single sign-up.
VARIANT_COLUMNS = ("zip", "state_name", "email_domain", "sb_email_handle")
# Composite unique key for base rows, which have no ID. It determines all other columns.
IDENTITY_COLUMNS = (*SIGNUP_COLUMNS, *VARIANT_COLUMNS)
# Columns that identify a sign-up in output tables.
USER_TIME_COLUMNS = ("user_id", "registration_day", "registration_hour")

# The fraud label: 1 if the user was softblocked or failed phone verification.
LABEL = "is_softblocked_tf"

# The lower-cased origins that set risky_origin.
RISKY_ORIGINS = ("ipod", "ipad", "web_desktop")

USER_EVENT_KEY = ("user_id", "event_timestamp")
JOIN_KEYS = (USER_EVENT_KEY, "user_id", "device_id", "ip_address")
_LOOKUP_KEYS = {
    "pictures": "user_id",
    "devices": "device_id",
    "addresses": "ip_address",
    "users": "user_id",
    "handles": "user_id",
}

# Maps each 0/1 flag to its lookup marker column, which is null for unmatched rows.
_MARKER_BY_FLAG = {
    "is_fraud_ip_address": "fraud_address",
    "is_fraud_device_id": "fraud_device",
    "emails_are_bouncing": "bouncing",
    LABEL: "blocked",
}


@dataclass(frozen=True)
class ScoringLookups:
    """Lookup tables with one row per key, except for blocked users' contact ``handles``."""

    pictures: DataFrame
    devices: DataFrame
    addresses: DataFrame
    users: DataFrame
    handles: DataFrame

    @classmethod
    def gather(
        cls, warehouse: Warehouse, settings: Settings, hot_keys: HotKeys
    ) -> ScoringLookups:
        """Build the lookups from the full history. ``users`` contains only active users."""
        history = warehouse.events("registrations")
        softblocks = warehouse.events("softblocks")
        flags = warehouse.events("flags")

        locations = lookups.get_user_locations(
            warehouse.table("user_zip"), warehouse.table("zip_state")
        )
        domain_signups = lookups.get_listed_domain_registrations(
            history, warehouse.table("domain_list")
        )
        users = lookups.join_user_lookups(
            lookups.active_users(
                warehouse.table("active_metrics"), settings.active_since
            ),
            lookups.get_latest_logins(
                warehouse.events("logins"), ["device_is_blacklisted"]
            ),
            lookups.build_user_profiles(locations, domain_signups, flags),
        )
        labelled_df = lookups.with_block_status(
            history, evidence.blocks(softblocks, flags), hot_keys
        )
        handle = mail.handle(col("email")).alias("sb_email_handle")
        handles = labelled_df.filter(col("softblocked").isNotNull()).select(
            "user_id", handle
        )
        fraud_addresses = labelled_df.filter("softblocked").select("ip_address")
        return cls(
            pictures=get_picture_uploads(warehouse.events("profile_pics")),
            devices=lookups.count_accounts_per_device(
                labelled_df, fraud_device="softblocked"
            ),
            addresses=fraud_addresses.distinct().withColumn("fraud_address", lit(True)),
            # Use a sort-merge join: broadcasting the sign-ups would limit scoring parallelism.
            users=users.drop("last_login_at").hint("merge"),
            handles=handles.distinct().withColumn("blocked", lit(True)).hint("merge"),
        )

    def about(self, registrations: DataFrame) -> ScoringLookups:
        """Filter the lookups to the users, devices and IP addresses in ``registrations``."""
        hashes = {name: xxhash64(key) for name, key in _LOOKUP_KEYS.items()}
        keys = registrations.select(explode(array(*hashes.values())).alias("key_hash"))
        key_filter = KeyFilter(keys, col("key_hash"))
        return ScoringLookups(
            **{n: key_filter.narrow(getattr(self, n), hashes[n]) for n in hashes}
        )


def get_picture_uploads(profile_pics: DataFrame) -> DataFrame:
    """Return distinct picture uploads by user and timestamp, marked with ``has_picture``."""
    return (
        profile_pics.select(*USER_EVENT_KEY)
        .distinct()
        .withColumn("has_picture", lit(True))
    )


def get_recent_signups(
    registrations: DataFrame, pictures: DataFrame, since: datetime, hot_keys: HotKeys
) -> DataFrame:
    """Return the timestamp and ``SIGNUP_COLUMNS`` of registrations at or after ``since``.

    Duplicates are retained. In the output, ``email`` is the login address. Only the digits of the
    contact address are kept, as ``email_nums``.
    """
    event_time = col("event_timestamp")
    recent_df = registrations.filter(event_time >= dates.timestamp_literal(since))
    derived_columns = {
        "registration_day": dates.utc_day(event_time),
        "registration_hour": dates.utc_hour(event_time),
        "email": col("username"),
        "email_nums": mail.digit_runs(col("email")),
        "added_profile_pic": flag(col("has_picture")),
    }
    return (
        hot_keys.join(recent_df, pictures, USER_EVENT_KEY)
        .withColumns(derived_columns)
        .drop("username", "has_picture")
    )


@cache
def _rule_inputs() -> dict[str, Column]:
    return {
        "registration_week": dates.week_start(col("registration_day")),
        "email_handle": mail.handle(col("email")),
        "count_email_nums": length_or_zero(col("email_nums")),
        **{name: flag(col(marker)) for name, marker in _MARKER_BY_FLAG.items()},
    }


def to_base_rows(joined: DataFrame) -> DataFrame:
    """Convert sign-ups joined with their lookups into compact base rows."""
    return joined.withColumns(_rule_inputs()).drop(*_MARKER_BY_FLAG.values())


def deduplicate_signups(signups: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate sign-ups on ``SIGNUP_COLUMNS``.

    Unless ``user_id`` is skewed, repartition by it so a subsequent join can reuse the shuffle.
    """
    partitioned_df = (
        signups if hot_keys.any_on("user_id") else signups.repartition("user_id")
    )
    return partitioned_df.drop("event_timestamp").dropDuplicates(list(SIGNUP_COLUMNS))


def enrich(
    registrations: DataFrame,
    lookup_tables: ScoringLookups,
    since: datetime,
    hot_keys: HotKeys,
) -> DataFrame:
    """Build distinct compact base rows for registrations at or after ``since``.

    Each sign-up yields one row per combination of its user's locations, listed domains and, if
    blocked, contact handles. This fan-out happens last, after all shuffles.
    """
    signups = get_recent_signups(registrations, lookup_tables.pictures, since, hot_keys)
    joined = hot_keys.join(signups, lookup_tables.devices, "device_id")
    joined = hot_keys.join(joined, lookup_tables.addresses, "ip_address")
    joined = hot_keys.join(
        deduplicate_signups(joined, hot_keys), lookup_tables.users, "user_id", "inner"
    )
    distinct_signups = deduplicate_signups(signups, hot_keys)
    joined = hot_keys.join_many(
        joined, lookup_tables.handles, "user_id", lit(True), distinct_signups
    )
    return to_base_rows(lookups.explode_locations_and_domains(joined))


@cache
def base_details(app_token: str) -> dict[str, Column]:
    """Return expressions for the ``BASE_COLUMNS`` omitted from compact base rows."""
    return {
        **user_agent.parse_client_fields(col("user_agent"), app_token),
        "registration_date": col("registration_day"),
        "length_email_handle": length("email_handle"),
        "top_level_domain": mail.top_level_domain(col("email")),
        "risky_origin": flag(lower("origin").isin(*RISKY_ORIGINS)),
        "disposable_domain_test": flag(col("email_domain").isNotNull()),
        "is_softblocked": when(col(LABEL) == 1, "softblocked").otherwise(
            "not_softblocked"
        ),
    }
