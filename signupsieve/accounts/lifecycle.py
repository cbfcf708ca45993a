"""Account lifecycle metrics: first logins, blocks and unblocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    every,
    unix_micros,
    when,
)

from signupsieve.functions import dates
from signupsieve.functions.conditions import flag
from signupsieve.functions.ratios import integer_divide
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.operators.order_statistics import exact_medians
from signupsieve.operators.windows import with_running_totals
from signupsieve.scoring import evidence
from signupsieve.scoring.lookups import join_user_lookups
from signupsieve.sources.scratch import materialize

# Horizons for counting a cohort's blocks, in hours since sign-up.
COHORT_HORIZONS = {"within_hour": 1, "within_day": 24, "within_week": 168}


def compute_blocked_periods(softblocks: DataFrame) -> DataFrame:
    """Compute each user's contiguous blocked periods. A block overrides a simultaneous unblock.

    A period's block events and its closing unblock are all preceded by the same number of unblocks,
    so that running count serves as the period id.
    """
    change_type = col("user_softblock_change_type")
    event_time = col("event_timestamp")
    is_unblock = col("is_lift")

    def aggregate_by_timestamp(events: DataFrame) -> DataFrame:
        return (
            events.groupBy("user_id", event_time)
            .agg(every(change_type == "unsoftblocked").alias("is_lift"))
            .withColumns({"micros": unix_micros(event_time), "lifts": flag(is_unblock)})
        )

    changes = softblocks.filter(change_type.isin("softblocked", "unsoftblocked"))
    running_counts = with_running_totals(
        changes,
        ("user_id",),
        "micros",
        ["lifts"],
        hot=HotKeys.find(changes, "user_id"),
        stretch=dates.MINUTE_MICROS,
        prepare=aggregate_by_timestamp,
    )
    return (
        running_counts.groupBy(
            "user_id", (col("lifts") - flag(is_unblock)).alias("period")
        )
        .agg(
            F.min(event_time).alias("blocked_from"),
            F.max(when(is_unblock, event_time)).alias("blocked_until"),
            every(~is_unblock).alias("is_current"),
            count_if(~is_unblock).alias("block_events"),
        )
        .filter(col("block_events") > 0)
        .drop("period")
    )


def compute_login_delays(registrations: DataFrame, logins: DataFrame) -> DataFrame:
    """Compute each registered user's time to first login and whether that login had a captcha."""
    event_time = col("event_timestamp")
    first_logins = (
        evidence.get_successful_logins(logins)
        .groupBy("user_id")
        .agg(
            F.min(event_time).alias("first_login_at"),
            F.min(when(col("ou_captcha_session_id").isNotNull(), event_time)).alias(
                "captcha_at"
            ),
        )
    )
    delay = dates.micros_between(col("registered_at"), col("first_login_at"))
    return join_user_lookups(
        evidence.get_first_event_times(registrations, "registered_at"), first_logins
    ).select(
        "user_id",
        "registered_at",
        "first_login_at",
        integer_divide(delay, 1000).alias("delay_ms"),
        flag(col("captcha_at") == col("first_login_at")).alias("captcha_exists"),
    )


def compute_block_cohorts(
    registrations: DataFrame, block_events: DataFrame
) -> DataFrame:
    """Compute blocked-user counts and median time to block by week of first registration."""
    users = join_user_lookups(
        evidence.get_first_event_times(registrations, "registered_at"),
        evidence.get_first_event_times(block_events, "blocked_at"),
    )
    delay = dates.micros_between(col("registered_at"), col("blocked_at"))
    delays = users.select(
        dates.week_start(dates.utc_day(col("registered_at"))).alias(
            "registration_week"
        ),
        when(delay < 0, 0).otherwise(delay).alias("delay"),
    )
    delays = materialize(delays, "block-delays")

    horizon_counts = (
        count_if(col("delay") <= hours * dates.HOUR_MICROS).alias(name)
        for name, hours in COHORT_HORIZONS.items()
    )
    cohorts = delays.groupBy("registration_week").agg(
        count("*").alias("users"), *horizon_counts, count("delay").alias("ever_blocked")
    )
    # Small enough to broadcast: one row per calendar week.
    group_sizes = broadcast(cohorts.select("registration_week", "ever_blocked"))
    medians = exact_medians(
        delays.dropna(subset="delay"), group_sizes, "delay", dates.MINUTE_MICROS
    )
    return (
        cohorts.join(medians, "registration_week", "left")
        .withColumn("median_hours", col("median") / dates.HOUR_MICROS)
        .drop("median")
    )
