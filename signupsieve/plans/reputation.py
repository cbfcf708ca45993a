"""Incrementally maintained account and softblock counts per device and IP address."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    xxhash64,
    zeroifnull,
)

from signupsieve.functions import dates
from signupsieve.functions.conditions import flag
from signupsieve.links.uses import LINK_KEY, extract_link_uses
from signupsieve.operators.hot_keys import skew_aware_join
from signupsieve.operators.key_filter import KeyFilter
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring import evidence
from signupsieve.sources.files import file_version
from signupsieve.sources.keyed_table import KeyedTable
from signupsieve.sources.scratch import materialize
from signupsieve.sources.store import Store
from signupsieve.sources.warehouse import Warehouse

LOAD_BOUNDARIES = (
    datetime(2023, 12, 1, tzinfo=timezone.utc),
    datetime(2024, 1, 1, tzinfo=timezone.utc),
)
_SCHEMA = """link_type STRING, link_value STRING, accounts BIGINT, softblocked_accounts BIGINT,
    first_seen TIMESTAMP_LTZ, last_seen TIMESTAMP_LTZ"""


class LinkReputation:
    """The reputation table and the two state tables that support incremental merges.

    ``members/<n>`` holds the (link, user) pairs first seen in load n, and ``softblocked/<n>`` the
    users first softblocked in it. A load counts only records missing from the state tables, so
    merges are idempotent and order-independent. Each merge scans the state and reputation tables,
    but shuffles only the rows for the load's users and their links.
    """

    def __init__(self, store: Store):
        self.store = store
        self.table = KeyedTable(store, "link_reputation", LINK_KEY).create(_SCHEMA)

    @property
    def finished_loads(self) -> list[str]:
        """The IDs of the loads that have been merged."""
        return self.store.notes.get("loads", [])

    def merge(
        self, load_id: str, registrations: DataFrame, softblocks: DataFrame
    ) -> None:
        """Merge one load of events, committing the table, state and load ID atomically."""
        uses = extract_link_uses(registrations)
        loaded = {
            "members": uses.drop("event_timestamp"),
            "softblocked": evidence.get_softblock_events(softblocks).select("user_id"),
        }
        existing = self._earlier_entries(loaded)
        staged = self.store.stage_all(
            {name: _filter_unseen(loaded[name], existing[name]) for name in loaded}
        )

        def read_combined_state(name: str, is_new_col: str) -> DataFrame:
            return union_by_name(
                self.store.read_staged(staged[name]).withColumn(is_new_col, lit(True)),
                existing[name].withColumn(is_new_col, lit(False)),
            )

        members = read_combined_state("members", "just_joined")
        softblocked = read_combined_state("softblocked", "just_blocked")
        increments = materialize(
            _compute_increments(uses, members, softblocked), "increments"
        )
        merged = _apply_increments(increments, self.table.read(only=increments))

        entries = {
            f"{name}/{len(self.finished_loads)}": part for name, part in staged.items()
        }
        self.store.commit(
            entries | self.table.stage(merged), loads=[*self.finished_loads, load_id]
        )
        self.table.compact()

    def _earlier_entries(self, loaded: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return each state table filtered to the load's users, possibly with false positives."""
        if not self.finished_loads:
            return {name: df.limit(0) for name, df in loaded.items()}
        user_hash = xxhash64("user_id")
        user_filter = KeyFilter(union_by_name(*loaded.values()), user_hash)
        state_tables = {
            name: self.store.read(*self.store.names(f"{name}/")) for name in loaded
        }
        return {
            name: user_filter.narrow(df, user_hash) for name, df in state_tables.items()
        }


def _filter_unseen(df: DataFrame, seen: DataFrame) -> DataFrame:
    # An anti join would be pushed below the distinct, where duplicate rows can cause skew.
    joined = df.distinct().join(seen.withColumn("seen", lit(True)), df.columns, "left")
    return joined.filter(col("seen").isNull()).drop("seen")


def _compute_increments(
    uses: DataFrame, members: DataFrame, softblocked: DataFrame
) -> DataFrame:
    """Compute the increments for each link affected by a load.

    A softblocked member is counted once both the membership and the softblock have arrived, i.e.
    in the later load, where ``just_joined`` or ``just_blocked`` is true.
    """
    joined = skew_aware_join(members, softblocked, "user_id")
    return (
        union_by_name(uses, joined.filter(col("just_joined") | col("just_blocked")))
        .groupBy(*LINK_KEY)
        .agg(
            count_if("just_joined").alias("new_accounts"),
            count("just_blocked").alias("new_softblocked"),
            F.min("event_timestamp").alias("first_in_load"),
            F.max("event_timestamp").alias("last_in_load"),
        )
    )


def _apply_increments(increments: DataFrame, existing: DataFrame) -> DataFrame:
    softblocked_count = zeroifnull("softblocked_accounts") + col("new_softblocked")
    return increments.join(existing, list(LINK_KEY), "left").select(
        "link_type",
        "link_value",
        (zeroifnull("accounts") + col("new_accounts")).alias("accounts"),
        softblocked_count.alias("softblocked_accounts"),
        least("first_seen", "first_in_load").alias("first_seen"),
        greatest("last_seen", "last_in_load").alias("last_seen"),
    )


def _filter_time_range(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start:
        events = events.filter(col("event_timestamp") >= dates.timestamp_literal(start))
    if end:
        events = events.filter(col("event_timestamp") < dates.timestamp_literal(end))
    return events


def _compute_interval_versions(
    warehouse: Warehouse, borders: Sequence[datetime]
) -> dict[int, int]:
    """Map each interval's index to a fingerprint of only the files that contain its events."""
    event_time = col("event_timestamp")
    interval_idx = sum(
        (flag(event_time >= dates.timestamp_literal(b)) for b in borders), lit(0)
    )
    version_cols = (interval_idx.alias("span"), file_version().alias("file"))
    files = (
        warehouse.raw(name).filter(event_time.isNotNull()).select(*version_cols)
        for name in ("registrations", "softblocks")
    )
    return dict(
        union_by_name(*files).distinct().groupBy("span").agg(bit_xor("file")).collect()
    )


def link_reputation_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    borders: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Upsert events into the reputation table, one load per time interval defined by ``borders``.

    On restart, completed loads are skipped unless the files containing events for their interval
    have changed.
    """
    warehouse = Warehouse(spark, data_dir)
    reputation = LinkReputation(Store.at(spark, output_dir))
    versions = _compute_interval_versions(warehouse, borders)
    registrations = warehouse.events("registrations")
    softblocks = warehouse.events("softblocks")
    for i, interval in enumerate(pairwise([None, *sorted(borders), None])):
        load_id = f"from {interval[0]} to {interval[1]} in files {versions.get(i)}"
        if load_id not in reputation.finished_loads:
            reputation.merge(
                load_id,
                _filter_time_range(registrations, *interval),
                _filter_time_range(softblocks, *interval),
            )
    return reputation.table.read()
