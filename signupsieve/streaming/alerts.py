"""Streaming alerts for shared devices, IP sign-up bursts and accounts blocked soon after sign-up."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from signupsieve.functions import addresses, dates
from signupsieve.functions.ratios import integer_divide
from signupsieve.operators.hot_keys import HOT_PARTITION_FRACTION, HotKeys
from signupsieve.operators.order_statistics import smallest_n_per_key
from signupsieve.operators.partitioning import get_shuffle_partitions
from signupsieve.operators.repeats import deduplicate_best_effort
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring import evidence
from signupsieve.scoring.catalogue import SHARED_DEVICE_THRESHOLD
from signupsieve.sources.files import Folder
from signupsieve.sources.keyed_table import KeyedTable
from signupsieve.sources.scratch import materialize
from signupsieve.sources.store import Store
from signupsieve.sources.warehouse import Warehouse
from signupsieve.streaming.sinks import append_to_files, for_each_batch

BURST_WINDOW_MINUTES = 60
BURST_SLIDE_MINUTES = 15
_SLIDE_SECONDS = 60 * BURST_SLIDE_MINUTES
_SLIDES_PER_WINDOW = BURST_WINDOW_MINUTES // BURST_SLIDE_MINUTES
# Bounds on the fraction of all events that makes a user a hot key. Spark rejects a lower minimum.
_MIN_BUSY_SHARE, _MAX_BUSY_SHARE = 0.0001, 0.001


class DeviceAlertTracker:
    """Maintains the ``device_alerts`` table and the per-device summaries it is derived from.

    A summary holds the device's user count and its earliest users, up to the alert threshold. An
    evicted user can only re-enter with an earlier sign-up, which the incoming batch would contain.
    Summary size is therefore bounded regardless of how many accounts share the device.
    """

    def __init__(self, store: Store, threshold: int):
        self.store = store
        self.threshold = threshold
        base_schema = "device_id STRING, count_accounts BIGINT"
        self.summaries = KeyedTable(store, "device_summaries", ["device_id"]).create(
            f"{base_schema}, earliest ARRAY<STRUCT<arrived: TIMESTAMP_LTZ, user_id: BIGINT>>"
        )
        self.alerts = KeyedTable(store, "device_alerts", ["device_id"]).create(
            f"{base_schema}, reached_at TIMESTAMP_LTZ"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of sign-ups, where ``is_new`` marks a new device-user pair."""
        group_keys = ("device_id", "user_id")
        first_signup_at = F.min("arrived").alias("arrived")
        # A replayed batch must still be evaluated so that the stream can commit its own state.
        signups = batch_df.groupBy(*group_keys).agg(
            first_signup_at, F.max("is_new").alias("is_new")
        )
        signups = materialize(signups, "arrivals")
        if batch_id <= self.store.notes.get("device_batch", -1):
            return

        existing = self.summaries.read(only=signups.select("device_id").distinct())
        account_count = zeroifnull(F.max("count_accounts")) + count_if("is_new")
        counts = (
            union_by_name(signups, existing)
            .groupBy("device_id")
            .agg(account_count.alias("count_accounts"))
        )
        existing_signups = existing.select("device_id", inline("earliest"))
        candidates = (
            union_by_name(signups, existing_signups)
            .groupBy(*group_keys)
            .agg(first_signup_at)
        )
        earliest_signups = smallest_n_per_key(
            candidates,
            "device_id",
            struct("arrived", "user_id"),
            self.threshold,
            "earliest",
        )

        staged_summaries = self.summaries.stage(
            counts.join(earliest_signups, "device_id")
        )
        reached_at = array_max("earliest.arrived").alias("reached_at")
        shared_devices = (
            self.store.read_staged(*staged_summaries.values())
            .filter(col("count_accounts") >= self.threshold)
            .select("device_id", "count_accounts", reached_at)
        )
        self.store.commit(
            staged_summaries | self.alerts.stage(shared_devices), device_batch=batch_id
        )
        self.summaries.compact()
        self.alerts.compact()


def stream_device_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_accounts: int = SHARED_DEVICE_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track devices with at least ``min_accounts`` accounts and when they reached that threshold."""
    registrations = Warehouse(spark, data_dir).event_stream(
        "registrations", files_per_batch
    )
    signups = registrations.filter(col("device_id").isNotNull()).select(
        "device_id", "user_id", col("event_timestamp").alias("arrived")
    )
    new_pairs = (
        deduplicate_best_effort(signups.drop("arrived"))
        .distinct()
        .withColumn("is_new", lit(True))
    )
    events = union_by_name(new_pairs, signups)
    tracker = DeviceAlertTracker(Store.at(spark, output_dir), min_accounts)
    for_each_batch(events, tracker.store, "device_alerts", "append", tracker.absorb)
    return tracker.alerts.read()


def _explode_slide_offsets(df: DataFrame, first: int, last: int) -> DataFrame:
    """Replicate each row, shifting ``slide`` by every offset from ``first`` to ``last`` inclusive."""
    return df.withColumn("slide", explode(sequence(df.slide + first, df.slide + last)))


def _window_counts(
    uses: DataFrame, count_distinct: Callable[[str], Column] = F.count_distinct
) -> DataFrame:
    """Count distinct users and devices per IP address in each window containing an ``is_new`` row."""
    window_start = timestamp_seconds(col("slide") * _SLIDE_SECONDS)
    return (
        _explode_slide_offsets(uses, 1 - _SLIDES_PER_WINDOW, 0)
        .groupBy("ip_address", "slide")
        .agg(
            window_start.alias("window_start"),
            (window_start + timedelta(minutes=BURST_WINDOW_MINUTES)).alias(
                "window_end"
            ),
            count_distinct("user_id").alias("accounts"),
            count_distinct("device_id").alias("devices"),
            F.max("is_new").alias("is_touched"),
        )
        .filter("is_touched")
        .drop("slide", "is_touched")
    )


def _counts_by_address(uses: DataFrame, min_accounts: int) -> DataFrame:
    """Compute ``_window_counts`` in one shuffle, exact for windows that reach ``min_accounts``.

    Every row in such a window has at least ``min_accounts`` rows less than one window length away.
    Nearly all rows fail that check and are filtered out before being exploded into windows.
    """
    max_offset = _SLIDES_PER_WINDOW - 1
    nearby_window = (
        Window.partitionBy("ip_address")
        .orderBy("slide")
        .rangeBetween(-max_offset, max_offset)
    )
    with_counts = uses.withColumn("nearby", count("*").over(nearby_window))
    candidates = with_counts.filter(col("nearby") >= min_accounts)
    # Two count_distinct aggregates would hold four partition-sized hash tables in a single task.
    return _window_counts(
        candidates, lambda col_name: size(collect_set(col_name)).cast("bigint")
    )


def _find_updated_bursts(uses: DataFrame, min_accounts: int) -> DataFrame:
    """Return the ``_window_counts`` that reach ``min_accounts``, spreading hot IPs across tasks."""
    count_by_address = partial(_counts_by_address, min_accounts=min_accounts)
    hot_keys = HotKeys.find(uses, "ip_address")
    counts = hot_keys.each_its_way(
        uses, "ip_address", ordinary=count_by_address, crowded=_window_counts
    )
    return counts.filter(col("accounts") >= min_accounts)


def stream_ip_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_accounts: int = 5,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track sliding one-hour windows in which one IP registered at least ``min_accounts`` accounts.

    The ``ip_uses`` table stores each user-device pair once per IP address and 15-minute slide. Each
    micro-batch recomputes only the windows it affects, so replaying a batch is idempotent.
    """
    registrations = Warehouse(spark, data_dir).event_stream(
        "registrations", files_per_batch
    )
    slide = dates.period_number(col("event_timestamp"), _SLIDE_SECONDS).alias("slide")
    uses = registrations.filter(addresses.is_non_placeholder(col("ip_address"))).select(
        "ip_address", slide, "user_id", "device_id"
    )
    store = Store.at(spark, output_dir)
    uses_table = KeyedTable(store, "ip_uses", uses.columns).create(uses.schema.toDDL())
    is_new_flag = {"is_new": lit(True)}
    bursts_table = KeyedTable(
        store, "ip_bursts", ["ip_address", "window_start"]
    ).create(_window_counts(uses.withColumns(is_new_flag)).schema.toDDL())

    def update_bursts(batch_df: DataFrame, _: int) -> None:
        staged_uses = uses_table.stage(batch_df.distinct())
        new_uses = store.read_staged(*staged_uses.values()).select(*uses.columns)
        affected_windows = _explode_slide_offsets(
            new_uses.select("ip_address", "slide"), 1 - _SLIDES_PER_WINDOW, 0
        )
        required_slides = _explode_slide_offsets(
            affected_windows, 0, _SLIDES_PER_WINDOW - 1
        )
        existing_uses = materialize(
            uses_table.read(only=required_slides), "earlier-uses"
        )
        updates = _find_updated_bursts(
            union_by_name(new_uses.withColumns(is_new_flag), existing_uses),
            min_accounts,
        )
        store.commit(staged_uses | bursts_table.stage(updates))
        uses_table.compact()
        bursts_table.compact()

    for_each_batch(uses, store, "ip_bursts", "append", update_bursts)
    return bursts_table.read()


def _profile_backlog(warehouse: Warehouse, period: Column) -> dict[str, Any]:
    """Profile a new stream's backlog to find its hot keys (``busy_users``) and ``open_period``.

    The user list may have false positives but no false negatives, and its size does not grow with
    event volume. The open period is that of the latest registration that is not future-dated.
    """
    spark = warehouse.spark
    table_names = ("registrations", "softblocks")
    if not all(Folder(spark, warehouse.path(name)).exists() for name in table_names):
        return {}
    registrations, softblocks = map(warehouse.events, table_names)
    support = min(
        HOT_PARTITION_FRACTION / get_shuffle_partitions(spark), _MAX_BUSY_SHARE
    )
    hot_users = union_by_name(registrations, softblocks).freqItems(
        ["user_id"], max(support, _MIN_BUSY_SHARE)
    )
    past_registrations = registrations.filter(
        col("event_timestamp") <= current_timestamp()
    )
    return {
        "busy_users": hot_users.first()[0],
        "open_period": past_registrations.agg(F.max(period)).first()[0],
    }


def _salt_bucket_count(notes: dict[str, Any]) -> Column:
    """Return the number of salt buckets for the registrations of a ``user_id`` and ``period``."""
    is_closed_period = col("period") < notes.get("open_period")
    is_hot_user = col("user_id").isin(notes.get("busy_users", []))
    return when(is_closed_period & ~is_hot_user, 1).otherwise(notes["slices"])


def stream_fast_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    within_hours: int = 24,
    slices: int = 8,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Report every softblock that occurs at most ``within_hours`` after its user registered.

    Time is bucketed into periods of that length, and a softblock joins only to registrations in the
    same or previous period. To reduce skew from bot users, registrations are salted by timestamp
    into ``slices`` buckets per user and period, and each softblock is replicated to every bucket.

    Every replica stays in the join state, so periods that closed before the stream first started
    are salted only for hot users. Later periods are salted for all users, since any may become hot.
    An output folder keeps the salting configuration of its first run, which does not affect results.
    """
    warehouse = Warehouse(spark, data_dir)
    store = Store.at(spark, output_dir)
    period = dates.period_number(
        col("event_timestamp"), within_hours * dates.HOUR_SECONDS
    )
    if "slices" not in store.notes:
        store.commit({}, slices=slices, **_profile_backlog(warehouse, period))
    num_salt_buckets = _salt_bucket_count(store.notes)
    registrations = warehouse.event_stream("registrations", files_per_batch)
    softblocks = evidence.get_softblock_events(
        warehouse.event_stream("softblocks", files_per_batch)
    )

    salted_registrations = (
        deduplicate_best_effort(registrations.select("user_id", "event_timestamp"))
        .distinct()
        .withColumns(
            {
                "period": period,
                "slice": pmod(F.hash("event_timestamp"), num_salt_buckets),
            }
        )
        .withColumnRenamed("event_timestamp", "registered_at")
    )
    replicated_softblocks = (
        deduplicate_best_effort(softblocks)
        .distinct()
        .withColumn("period", explode(array(period - 1, period)))
        .withColumn("slice", explode(sequence(lit(0), num_salt_buckets - 1)))
        .withColumnRenamed("event_timestamp", "blocked_at")
    )
    delay_micros = dates.micros_between(col("registered_at"), col("blocked_at"))
    fast_blocks = (
        salted_registrations.join(replicated_softblocks, ["user_id", "period", "slice"])
        .filter(delay_micros.between(0, within_hours * dates.HOUR_MICROS))
        .withColumn("delay_seconds", integer_divide(delay_micros, dates.SECOND_MICROS))
        .drop("period", "slice")
    )
    return append_to_files(fast_blocks, store, "fast_blocks")
