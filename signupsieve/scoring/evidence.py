"""Filters that identify activity, login, bounce and fraud events.

Input event tables must be flattened and contain only rows with a user ID and a timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from signupsieve.functions.text import parse_user_id, is_user_id
from signupsieve.operators.hot_keys import skew_aware_join
from signupsieve.sources.warehouse import Warehouse

# Flag types for email bounces and failed phone verification.
BOUNCE_FLAGS = ("emails_are_bouncing", "bouncing_email")
PHONE_FAILURE_FLAG = "restrict_all_access_phone_verify"


def with_numeric_user_id(df: DataFrame) -> DataFrame:
    """Parse the string ``user_id`` as a number, dropping rows with an invalid ID."""
    raw_id = col("user_id")
    return df.filter(is_user_id(raw_id)).withColumn("user_id", parse_user_id(raw_id))


def get_user_activity(active_metrics: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``activity_date`` for "Active User" rows with a valid ID and date."""
    day = col("activity_date_pacific_time")
    active_df = active_metrics.filter(
        (col("metric_name") == "Active User") & day.isNotNull()
    )
    return with_numeric_user_id(active_df).select("user_id", day.alias("activity_date"))


def get_successful_logins(logins: DataFrame) -> DataFrame:
    """Filter session events to logins."""
    return logins.filter(col("action") == "login")


def get_bounce_events(flags: DataFrame) -> DataFrame:
    """Return email bounce flag events, including both additions and removals."""
    return flags.filter(col("flag_type").isin(*BOUNCE_FLAGS))


def get_softblock_events(softblocks: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``event_timestamp`` for each softblock, even if later lifted."""
    softblock_events = softblocks.filter(
        col("user_softblock_change_type") == "softblocked"
    )
    return softblock_events.select("user_id", "event_timestamp")


def get_softblocked_users(softblocks: DataFrame) -> DataFrame:
    """Return the distinct users who have ever been softblocked."""
    return get_softblock_events(softblocks).select("user_id").distinct()


def blocks(softblocks: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the events that set the fraud label, with a ``reason``: softblock or phone_verify."""
    softblock_events = get_softblock_events(softblocks).withColumn(
        "reason", lit("softblock")
    )
    phone_failures = flags.filter(
        (col("flag_type") == PHONE_FAILURE_FLAG) & (lower("change_type") == "added")
    ).select("user_id", "event_timestamp", lit("phone_verify").alias("reason"))
    return softblock_events.unionByName(phone_failures)


def load_block_events(warehouse: Warehouse) -> DataFrame:
    """Load softblock and failed phone verification events from the warehouse."""
    return blocks(warehouse.events("softblocks"), warehouse.events("flags"))


def get_first_event_times(
    events: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    """Return the earliest event timestamp per user and ``group_cols`` as ``output_col``."""
    return events.groupBy("user_id", *group_cols).agg(
        F.min("event_timestamp").alias(output_col)
    )


def with_block_labels(signups: DataFrame, block_events: DataFrame) -> DataFrame:
    """Add ``is_blocked`` and ``blocked_at``, the time of the user's first block event."""
    joined = skew_aware_join(
        signups, get_first_event_times(block_events, "blocked_at"), "user_id"
    )
    return joined.withColumn("is_blocked", col("blocked_at").isNotNull())


def load_labelled_history(warehouse: Warehouse) -> DataFrame:
    """Load all valid registrations and label them using the full block history."""
    return with_block_labels(
        warehouse.events("registrations"), load_block_events(warehouse)
    )
