"""Point-in-time base rows, as of the end of each sign-up's hour.

Each lookup carries an effective-from timestamp, which is compared with the sign-up's own
``run_instant``. This processes any number of hours in a single pass instead of one run per hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    flatten,
    floor,
    greatest,
    lit,
    struct,
    unix_date,
)

from signupsieve.functions import dates
from signupsieve.functions.conditions import holds
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring import base, evidence, lookups
from signupsieve.settings import Settings
from signupsieve.sources.warehouse import Warehouse

_DEVICE_HOUR_KEY = ("device_id", "run_instant")


def day_ending_at_or_after(timestamp: datetime) -> date:
    """Return the timestamp's UTC date, assigning midnight to the previous day."""
    return (timestamp.astimezone(timezone.utc) - timedelta.resolution).date()


def get_full_days(settings: Settings) -> list[date]:
    """Return the UTC days fully inside the window, raising ``ValueError`` if there are none."""
    start = day_ending_at_or_after(settings.window_start) + timedelta(days=1)
    end = settings.run_instant.astimezone(timezone.utc).date()
    if end <= start:
        raise ValueError("the window holds no whole day")
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def _with_run_instant(events: DataFrame) -> DataFrame:
    return events.withColumn("run_instant", dates.end_of_hour(col("event_timestamp")))


def _is_known_at_run(since: str) -> Column:
    return holds(col(since) < col("run_instant"))


def _summarize_activity_dates(
    active_metrics: DataFrame, since: date, span: int
) -> DataFrame:
    """Collect each user's first and last active date per ``span``-day bucket into ``active_on``.

    These dates are enough to test for activity in any window of ``span`` consecutive days. Such a
    window covers the end of one bucket and the start of the next, so it contains an active date if
    and only if it contains the first or last active date of some bucket.
    """
    day = col("activity_date")
    return (
        evidence.get_user_activity(active_metrics)
        .filter(day >= since)
        .groupBy("user_id", floor(unix_date(day) / span))
        .agg(array(F.min(day), F.max(day)).alias("ends"))
        .groupBy("user_id")
        .agg(flatten(collect_list("ends")).alias("active_on"))
    )


def _build_user_timelines(
    warehouse: Warehouse, activity: DataFrame, blocked_users: DataFrame
) -> DataFrame:
    """Build one row per user with activity, ``homes``, ``domains`` and effective-from times."""
    history = warehouse.events("registrations")
    domain_signups = lookups.get_listed_domain_registrations(
        history, warehouse.table("domain_list")
    )
    domains = evidence.get_first_event_times(
        domain_signups, "since", "email_domain"
    ).groupBy("user_id")
    locations = lookups.get_user_locations(
        warehouse.table("user_zip"), warehouse.table("zip_state")
    )
    return lookups.join_user_lookups(
        activity,
        blocked_users,
        evidence.get_first_event_times(
            evidence.get_bounce_events(warehouse.events("flags")), "bouncing_since"
        ),
        locations.groupBy("user_id").agg(
            collect_set(struct("zip", "state_name")).alias("homes")
        ),
        domains.agg(collect_list(struct("email_domain", "since")).alias("domains")),
    )


def _resolve_user_state_as_of_run(joined: DataFrame, activity_days: int) -> DataFrame:
    """Resolve the ``_build_user_timelines`` columns as of ``run_instant``; drop inactive users."""
    run_day = dates.utc_day(col("run_instant"))
    was_active = exists(
        "active_on", lambda day: day.between(run_day - activity_days, run_day)
    )
    domains = F.filter("domains", lambda domain: domain.since < col("run_instant"))
    as_of_columns = {
        "blocked": _is_known_at_run("blocked_since"),
        "bouncing": _is_known_at_run("bouncing_since"),
        "domains": domains["email_domain"],
    }
    timeline_columns = ("active_on", "blocked_since", "bouncing_since")
    return joined.filter(was_active).withColumns(as_of_columns).drop(*timeline_columns)


def _hourly_account_counts(history: DataFrame) -> DataFrame:
    """Compute each device's cumulative ``count_accounts`` at the end of every hour it was used.

    Pre-aggregation limits the running sum to one row per device and hour, even for hot devices.
    """
    events = _with_run_instant(history.filter(col("device_id").isNotNull()))
    first_seen = events.groupBy("device_id", "user_id").agg(
        F.min("run_instant").alias("run_instant")
    )
    device_window = Window.partitionBy("device_id").orderBy("run_instant")
    return (
        union_by_name(first_seen, events.select(*_DEVICE_HOUR_KEY))
        .groupBy(*_DEVICE_HOUR_KEY)
        .agg(count("user_id").alias("arrivals"))
        .select(
            *_DEVICE_HOUR_KEY,
            F.sum("arrivals").over(device_window).alias("count_accounts"),
        )
    )


def _compute_fraud_start_times(
    warehouse: Warehouse, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Compute ``<key>_fraud_since`` for each value of the ``key`` column.

    This is the earliest time at which a user had both registered with it and been softblocked.
    """
    softblock_events = evidence.get_softblock_events(warehouse.events("softblocks"))
    first_softblocks = evidence.get_first_event_times(softblock_events, "blocked_at")
    registrations = warehouse.events("registrations").select(
        "user_id", key, "event_timestamp"
    )
    return (
        hot_keys.join(registrations, first_softblocks, "user_id", "inner")
        .groupBy(key)
        .agg(
            F.min(greatest("event_timestamp", "blocked_at")).alias(f"{key}_fraud_since")
        )
    )


def hourly_base(
    warehouse: Warehouse, days: Sequence[date], settings: Settings
) -> DataFrame:
    """Build compact base rows, including ``run_instant``, for sign-ups on the given UTC days.

    ``device_is_blacklisted`` is left null to avoid scanning logins, since no rule reads it.
    """
    history = warehouse.events("registrations")
    hot_keys = HotKeys.find(
        _with_run_instant(history), *base.JOIN_KEYS, _DEVICE_HOUR_KEY
    )

    pictures = base.get_picture_uploads(warehouse.events("profile_pics"))
    start = datetime.combine(min(days), time.min, timezone.utc)
    signups = base.get_recent_signups(history, pictures, start, hot_keys)
    signups = _with_run_instant(
        signups.filter(col("registration_day").isin(list(days)))
    )
    activity = _summarize_activity_dates(
        warehouse.table("active_metrics"),
        since=min(days) - timedelta(days=settings.activity_days),
        span=settings.activity_days + 1,
    )
    blocked_users = evidence.get_first_event_times(
        evidence.load_block_events(warehouse), "blocked_since"
    )
    users = _build_user_timelines(warehouse, activity, blocked_users).hint("merge")
    handles = lookups.join_contact_handles(
        history, blocked_users.select("user_id"), hot_keys
    ).hint("merge")
    devices = _hourly_account_counts(history).join(
        _compute_fraud_start_times(warehouse, "device_id", hot_keys).hint("merge"),
        "device_id",
        "left",
    )

    joined = hot_keys.join(signups, devices, _DEVICE_HOUR_KEY)
    joined = hot_keys.join(
        joined,
        _compute_fraud_start_times(warehouse, "ip_address", hot_keys),
        "ip_address",
    )
    markers = {
        "fraud_device": _is_known_at_run("device_id_fraud_since"),
        "fraud_address": _is_known_at_run("ip_address_fraud_since"),
        "device_is_blacklisted": lit(None).cast("boolean"),
    }
    joined = joined.withColumns(markers).drop(
        "device_id_fraud_since", "ip_address_fraud_since"
    )
    joined = hot_keys.join(
        base.deduplicate_signups(joined, hot_keys), users, "user_id", "inner"
    )
    joined = _resolve_user_state_as_of_run(joined, settings.activity_days)
    distinct_signups = base.deduplicate_signups(signups, hot_keys)
    joined = hot_keys.join_many(
        joined, handles, "user_id", col("blocked"), distinct_signups
    )
    as_of_df = joined.filter(~col("blocked") | _is_known_at_run("handle_since")).drop(
        "handle_since"
    )
    return base.to_base_rows(lookups.explode_locations_and_domains(as_of_df))
