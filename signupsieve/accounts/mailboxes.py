"""Detect accounts whose login addresses normalize to the same mailbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, replace, trim

from signupsieve.functions.text import substring_after, ascii_lower, piece


def find_shared_mailboxes(registrations: DataFrame, min_users: int) -> DataFrame:
    """Find mailboxes shared by at least ``min_users`` users in registrations with ``is_blocked``.

    ``mailbox`` is the normalized login address: trimmed, ASCII-lowercased, and with dots and any
    ``+`` tag removed from the local part, since email providers ignore these differences.
    ``tagged_users`` counts the users who have used such a tag.
    """
    address = trim("username")
    local_part = piece(address, "@", 0)
    domain = substring_after(address, "@")
    base_local_part = replace(piece(local_part, "+", 0), lit("."))
    mailbox = ascii_lower(concat(base_local_part, lit("@"), domain))
    return (
        registrations.filter((base_local_part != "") & (domain != ""))
        .groupBy(mailbox.alias("mailbox"), "user_id", "is_blocked")
        .agg(
            F.max(local_part.contains("+")).alias("is_tagged"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
        .groupBy("mailbox")
        .agg(
            count("*").alias("users"),
            count_if("is_blocked").alias("blocked_users"),
            count_if("is_tagged").alias("tagged_users"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(col("users") >= min_users)
    )
