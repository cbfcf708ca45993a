"""Alerts on accounts whose device or IP address was clean at sign-up but later tainted by a softblock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, inline, struct

from signupsieve.links.uses import LINK_KEY, extract_link_uses
from signupsieve.operators.hot_keys import skew_aware_join
from signupsieve.operators.order_statistics import smallest_n_per_key
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring import evidence
from signupsieve.sources.keyed_table import KeyedTable
from signupsieve.sources.scratch import materialize
from signupsieve.sources.store import Store
from signupsieve.sources.warehouse import Warehouse
from signupsieve.streaming.sinks import for_each_batch

_LINK_SCHEMA = "link STRUCT<link_value: STRING, link_type: STRING>"


def _get_earliest_per_key(time_col: str, keys: list[str], *dfs: DataFrame) -> DataFrame:
    return (
        union_by_name(*dfs)
        .dropna(subset=time_col)
        .groupBy(*keys)
        .agg(F.min(time_col).alias(time_col))
    )


class SoftblockPropagator:
    """Maintains the ``block_fallout`` table and the three state tables it is derived from.

    A softblocked user taints a link at the later of ``joined_at`` and ``blocked_at``. Late data can
    only move that time earlier, so each link stores just its two earliest taint sources: for any
    member, one of them is the earliest source other than that member. A micro-batch re-evaluates its
    own users' memberships, and all members of a link only if those two sources change.
    """

    def __init__(self, store: Store):
        self.store = store
        self.members = KeyedTable(store, "link_members", ["link", "user_id"]).create(
            f"{_LINK_SCHEMA}, user_id BIGINT, joined_at TIMESTAMP_LTZ"
        )
        self.blocks = KeyedTable(store, "first_softblocks", ["user_id"]).create(
            "user_id BIGINT, blocked_at TIMESTAMP_LTZ"
        )
        self.tainters = KeyedTable(store, "link_tainters", ["link"]).create(
            f"{_LINK_SCHEMA}, tainters ARRAY<STRUCT<tainted_at: TIMESTAMP_LTZ, user_id: BIGINT>>"
        )
        self.alerts = KeyedTable(store, "block_fallout", ["user_id", *LINK_KEY]).create(
            """user_id BIGINT, link_type STRING, link_value STRING, joined_at TIMESTAMP_LTZ,
            tainted_at TIMESTAMP_LTZ, tainted_by BIGINT"""
        )

    def absorb(self, batch_df: DataFrame, _: int) -> None:
        """Merge a micro-batch of link memberships and softblocks in one idempotent commit."""
        events = materialize(batch_df, "events")
        members, blocks = (
            materialize(
                _get_earliest_per_key(
                    time_col, table.keys, events, table.read(events[["user_id"]])
                ),
                time_col,
            )
            for time_col, table in (
                ("joined_at", self.members),
                ("blocked_at", self.blocks),
            )
        )
        taint_sources = self._tainters(members, blocks)
        changed_links = taint_sources.filter("is_changed").drop("is_changed")

        affected = _get_earliest_per_key(
            "joined_at", self.members.keys, members, self.members.read(changed_links)
        )
        first_other_source = get(
            F.filter("tainters", lambda source: source.user_id != col("user_id")), 0
        )
        alert_candidates = skew_aware_join(
            materialize(affected, "affected"), taint_sources, "link", "inner"
        ).select(
            "user_id",
            "link.link_type",
            "link.link_value",
            "joined_at",
            first_other_source.tainted_at.alias("tainted_at"),
            first_other_source.user_id.alias("tainted_by"),
        )
        was_already_tainted = col("tainted_at") < col("joined_at")
        self.store.commit(
            self.members.stage(members)
            | self.blocks.stage(blocks)
            | self.tainters.stage(changed_links)
            | self.alerts.stage(
                alert_candidates.dropna(), delete_where=was_already_tainted
            )
        )
        for table in (self.members, self.blocks, self.tainters, self.alerts):
            table.compact()

    def _tainters(self, members: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return the two earliest taint sources of each member's link, with an ``is_changed`` flag."""
        existing_sources = materialize(
            self.tainters.read(only=members), "known-tainters"
        )
        blocked_members = skew_aware_join(members, blocks, "user_id", "inner")
        candidates = _get_earliest_per_key(
            "tainted_at",
            self.members.keys,
            blocked_members.withColumn(
                "tainted_at", greatest("joined_at", "blocked_at")
            ),
            existing_sources.select("link", inline("tainters")),
        )
        taint_sources = (
            smallest_n_per_key(
                candidates, "link", struct("tainted_at", "user_id"), 2, "tainters"
            )
            .join(existing_sources.toDF("link", "before"), "link", "left")
            .withColumn("is_changed", ~col("tainters").eqNullSafe(col("before")))
        )
        return materialize(taint_sources.drop("before"), "tainters")


def stream_block_fallout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain alerts for accounts whose device or IP was tainted by another user's softblock."""
    warehouse = Warehouse(spark, data_dir)
    link_uses = extract_link_uses(
        warehouse.event_stream("registrations", files_per_batch)
    )
    softblocks = evidence.get_softblock_events(
        warehouse.event_stream("softblocks", files_per_batch)
    )
    event_time = col("event_timestamp")
    events = union_by_name(
        link_uses.select(
            "user_id", struct(*LINK_KEY).alias("link"), event_time.alias("joined_at")
        ),
        softblocks.select("user_id", event_time.alias("blocked_at")),
    )
    propagator = SoftblockPropagator(Store.at(spark, output_dir))
    for_each_batch(
        events, propagator.store, "block_fallout", "append", propagator.absorb
    )
    return propagator.alerts.read()
