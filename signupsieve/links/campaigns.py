"""Detect campaigns: bursts of sign-ups from the same device or IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from signupsieve.functions import dates
from signupsieve.functions.conditions import flag
from signupsieve.links.uses import LINK_KEY, extract_valid_link_uses
from signupsieve.scoring import evidence


def detect_campaigns(
    registrations: DataFrame, softblocks: DataFrame, gap_minutes: int, min_signups: int
) -> DataFrame:
    """Sessionize each link's distinct sign-ups, splitting on gaps longer than ``gap_minutes``.

    A session window would send all sign-ups from a shared gateway to one task. Sign-ups in the same
    ``gap_minutes`` time bucket always share a session, so they are pre-aggregated and the window
    that detects gaps only processes one row per bucket.
    """
    labelled = evidence.with_block_labels(
        extract_valid_link_uses(registrations),
        evidence.get_softblock_events(softblocks),
    )
    event_time = col("event_timestamp")
    buckets = (
        labelled.distinct()
        .groupBy(*LINK_KEY, dates.period_number(event_time, 60 * gap_minutes))
        .agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            count("*").alias("signups"),
            count_if("is_blocked").alias("softblocked"),
        )
    )

    link_window = Window.partitionBy(*LINK_KEY).orderBy("first")
    gap_micros = dates.micros_between(lag("last").over(link_window), col("first"))
    return (
        buckets.withColumn(
            "after_pause", flag(gap_micros > gap_minutes * dates.MINUTE_MICROS)
        )
        .withColumn("campaign", F.sum("after_pause").over(link_window))
        .groupBy("link_type", "link_value", "campaign")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("signups").alias("signups"),
            F.sum("softblocked").alias("softblocked_signups"),
        )
        .filter(col("signups") >= min_signups)
        .drop("campaign")
    )
