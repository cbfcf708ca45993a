"""Velocity and point-in-time features for each sign-up's device and IP address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
)

from signupsieve.functions.conditions import flag
from signupsieve.functions.dates import DAY_MICROS, HOUR_MICROS, MINUTE_MICROS
from signupsieve.links.uses import LINK_KEY, extract_link_uses
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.operators.order_statistics import smallest_n_per_key
from signupsieve.operators.repeats import without_repeats
from signupsieve.operators.unions import union_by_name
from signupsieve.operators.windows import with_group_totals, with_running_totals
from signupsieve.scoring import evidence

_SIGNUP_COLUMNS = ("user_id", "event_timestamp", "device_id", "ip_address")
_USER_DEVICE_KEY = ("user_id", "device_id")


def _build_count_deltas(uses: DataFrame) -> DataFrame:
    """Emit hourly and daily count deltas per distinct use: +1 at event time and -1 on expiry."""

    def make_delta(delay: int, last_hour: int, last_day: int) -> Column:
        return struct(
            lit(delay).cast("bigint").alias("delay"),
            lit(last_hour).alias("last_hour"),
            lit(last_day).alias("last_day"),
        )

    deltas = array(
        make_delta(0, 1, 1),
        make_delta(HOUR_MICROS, -1, 0),
        make_delta(DAY_MICROS, 0, -1),
    )
    return (
        uses.distinct()
        .select("*", inline(deltas))
        .withColumn("micros", unix_micros("event_timestamp") + col("delay"))
    )


def compute_velocity(registrations: DataFrame) -> DataFrame:
    """For each distinct link use, count that link's uses in the ``last_hour`` and ``last_day``.

    Both counts are running totals of +1/-1 deltas. A sliding window frame would instead recount
    an entire burst for each row in it.
    """
    uses = extract_link_uses(registrations)
    count_cols = ("last_hour", "last_day")
    totals = with_running_totals(
        uses,
        LINK_KEY,
        "micros",
        count_cols,
        hot=HotKeys.find(uses, LINK_KEY),
        stretch=MINUTE_MICROS,
        prepare=_build_count_deltas,
    )
    totals_at_signup = totals.filter(col("delay") == 0)
    return totals_at_signup.select(
        "link_type", "link_value", "user_id", "event_timestamp", *count_cols
    )


def _build_device_timeline(uses: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate sign-ups and add ``arrived``, the user's first sign-up time on the device.

    A user only counts as ``seen`` from the next microsecond, so their first sign-up on the device
    emits a second row at that time, with a ``delay`` of 1.
    """
    # Break ties between a user's simultaneous sign-ups by IP address.
    sort_key = struct("event_timestamp", "ip_address")
    signups = with_group_totals(
        uses,
        _USER_DEVICE_KEY,
        {"first": F.min(sort_key)},
        hot=hot_keys,
        prepare=without_repeats,
    )
    delays = sequence(lit(0), flag(sort_key == col("first")))
    return (
        signups.withColumn("delay", explode(delays))
        .withColumns(
            {
                "arrived": col("first.event_timestamp"),
                "micros": unix_micros("event_timestamp") + col("delay"),
                "seen": col("delay"),
            }
        )
        .drop("first")
    )


def _with_prior_accounts(registrations: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate sign-ups and add the count of other users seen on the device strictly earlier."""
    event_time = col("event_timestamp")
    has_device = col("device_id").isNotNull()
    timeline = _build_device_timeline(registrations.filter(has_device), hot_keys)
    totals = with_running_totals(
        timeline,
        ("device_id",),
        "micros",
        ["seen"],
        hot=hot_keys,
        stretch=MINUTE_MICROS,
    )
    other_user_count = col("seen") - flag(col("arrived") < event_time)
    with_device = totals.filter(col("delay") == 0).withColumn(
        "prior_device_accounts", other_user_count
    )
    without_device = registrations.filter(~has_device).distinct()
    return union_by_name(
        with_device, without_device.withColumn("prior_device_accounts", lit(0))
    )


def _find_first_offenders(softblocked_signups: DataFrame, link_col: str) -> DataFrame:
    """Return the first two users per link to have both used it and been softblocked.

    ``since`` is when both conditions first held. Two users are enough, because at least one of
    them differs from the user signing up.
    """
    per_user = (
        softblocked_signups.filter(col(link_col).isNotNull())
        .groupBy(link_col, "user_id")
        .agg(F.min(greatest("event_timestamp", "blocked_at")).alias("since"))
    )
    return smallest_n_per_key(
        per_user, link_col, struct("since", "user_id"), 2, f"{link_col}_offenders"
    )


def _has_prior_fraud(link_col: str) -> Column:
    def is_other_prior_offender(offender: Column) -> Column:
        return (offender.user_id != col("user_id")) & (
            offender.since < col("event_timestamp")
        )

    return flag(exists(f"{link_col}_offenders", is_other_prior_offender))


def compute_point_in_time_features(
    registrations: DataFrame, softblocks: DataFrame
) -> DataFrame:
    """Compute device and IP features for each distinct sign-up from other users' prior events."""
    registrations = registrations.select(*_SIGNUP_COLUMNS)
    hot_keys = HotKeys.find(
        registrations, "user_id", "device_id", "ip_address", _USER_DEVICE_KEY
    )
    softblocked = evidence.get_first_event_times(
        evidence.get_softblock_events(softblocks), "blocked_at"
    )
    softblocked_signups = hot_keys.join(registrations, softblocked, "user_id", "inner")

    signups = _with_prior_accounts(registrations, hot_keys).select(
        *_SIGNUP_COLUMNS, "prior_device_accounts"
    )
    for link_col, feature_col in (
        ("device_id", "device_known_fraud"),
        ("ip_address", "ip_known_fraud"),
    ):
        joined = hot_keys.join(
            signups, _find_first_offenders(softblocked_signups, link_col), link_col
        )
        signups = joined.select(
            *signups.columns, _has_prior_fraud(link_col).alias(feature_col)
        )
    return signups
