"""Build the stages of the rule-based scoring pipeline from the raw tables."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from signupsieve.concurrency import run_named_concurrently
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.scoring import drift
from signupsieve.scoring.base import (
    BASE_COLUMNS,
    JOIN_KEYS,
    ScoringLookups,
    base_details,
    enrich,
)
from signupsieve.scoring.catalogue import RULE_FLAGS
from signupsieve.scoring.first_layer import (
    LAYER_FLAGS,
    apply_first_layer,
    with_all_details,
)
from signupsieve.scoring.lists import RuleLists
from signupsieve.scoring.rules import apply_rules, rule_flags, with_score_details
from signupsieve.session import WIDE_ROWS_CONF, temporary_defaults
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.schemas import RAW_SOURCES
from signupsieve.sources.scratch import materialize
from signupsieve.sources.store import Store
from signupsieve.sources.warehouse import Warehouse


def _materialize_first_layer(first_layer: DataFrame) -> DataFrame:
    with temporary_defaults(first_layer.sparkSession, WIDE_ROWS_CONF):
        return materialize(first_layer, "first-layer")


class ScoringRun:
    """A scoring pipeline in which each stage adds columns to the rows of the previous stage.

    base -> scores -> first_layer -> final_scores() or published_scores()

    Select only the columns you need from a stage, so that Spark can prune the parsing, and even
    the lookups, for unused columns.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        self.warehouse = warehouse
        self.settings = settings

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> ScoringRun:
        """Create a run over the raw tables in ``data_dir``."""
        return cls(Warehouse(spark, data_dir), settings)

    @cached_property
    def hot_keys(self) -> HotKeys:
        """The skewed user, device and address keys whose registrations must be split over tasks."""
        return HotKeys.find(self.warehouse.events("registrations"), *JOIN_KEYS)

    @cached_property
    def lists(self) -> RuleLists:
        """The manually maintained rule lists."""
        return RuleLists(self.warehouse.table("rule_lists"))

    @cached_property
    def knowledge(self) -> ScoringLookups:
        """The full-history lookups. File listing runs concurrently with hot key detection."""
        other_sources = [name for name in RAW_SOURCES if name != "registrations"]
        setup_tasks = {
            "hot keys": lambda: self.hot_keys,
            "files": lambda: [self.warehouse.raw(name) for name in other_sources],
        }
        run_named_concurrently(self.warehouse.spark, setup_tasks)
        return ScoringLookups.gather(self.warehouse, self.settings, self.hot_keys)

    @cached_property
    def compact_base(self) -> DataFrame:
        """``base`` without detail columns, reused from ``settings.base_dir`` if cached there."""
        warehouse = self.warehouse
        settings = self.settings

        def join_sources() -> DataFrame:
            registrations = warehouse.events("registrations")
            return enrich(
                registrations, self.knowledge, settings.window_start, self.hot_keys
            )

        if settings.base_dir is None:
            return join_sources()
        cache_key = (
            warehouse.fingerprint(*RAW_SOURCES),
            settings.window_start,
            settings.active_since,
        )
        cache_dir = f"{settings.base_dir}/{hashlib.sha256(repr(cache_key).encode()).hexdigest()}"
        return Store(warehouse.spark, cache_dir).publish_once("base", join_sources)

    @cached_property
    def compact_scores(self) -> DataFrame:
        """``scores`` without detail columns."""
        return apply_rules(self.compact_base, self.lists, self.settings)

    @cached_property
    def compact_first_layer(self) -> DataFrame:
        """``first_layer`` without detail columns."""
        return apply_first_layer(self.compact_scores, self.settings)

    @property
    def base(self) -> DataFrame:
        """Recent sign-ups of active users, joined with the lookups."""
        detail_cols = base_details(self.settings.app_token)
        return self.compact_base.withColumns(detail_cols).select(*BASE_COLUMNS)

    @property
    def scores(self) -> DataFrame:
        """``base`` with the features, score, score band, signatures and flags added."""
        return with_score_details(self.compact_scores, self.settings)

    @property
    def first_layer(self) -> DataFrame:
        """``scores`` with gibberish scores added and the two first-layer rules applied."""
        return with_all_details(self.compact_first_layer, self.settings)

    def with_flags(self, compact_df: DataFrame) -> DataFrame:
        """Add a flag column for each rule to compact scored rows."""
        return compact_df.withColumns(rule_flags(self.settings.repair_bounce_flag))

    def flag_counts(self, *group_cols: str) -> DataFrame:
        """Compute ``drift.flag_counts`` on the compact first layer, grouped by ``group_cols``."""
        return drift.flag_counts(self.with_flags(self.compact_first_layer), *group_cols)

    def weekly_rates(self, counts: DataFrame) -> DataFrame:
        """Compute weekly fire rates from weekly or finer flag counts, using the run's settings."""
        weekly_counts = drift.roll_up_counts(counts, drift.WEEK)
        return drift.weekly_rates(weekly_counts, self.settings.repair_weekly_counts)

    def stored_first_layer(self, *extra_cols: str, **derived_cols: Column) -> DataFrame:
        """Materialize the first layer's drift inputs and the given columns to shared storage.

        Drift reads the rows twice, to count and to adjust, so this avoids recomputing the joins.
        """
        drift_cols = (drift.WEEK, "risk_score", "flag_pattern", *LAYER_FLAGS)
        columns = [
            name
            for name in dict.fromkeys((*drift_cols, *extra_cols))
            if name not in RULE_FLAGS
        ]
        df = self.first_layer.withColumns(derived_cols).select(*columns, *derived_cols)
        return self.with_flags(_materialize_first_layer(df))

    def final_scores(self, *extra_cols: str, **derived_cols: Column) -> DataFrame:
        """Return the drift-adjusted ``risk_score`` with the given first-layer columns."""
        return self._with_drift(self.stored_first_layer(*extra_cols, **derived_cols))

    def published_scores(self) -> DataFrame:
        """Return ``final_scores`` with all columns, materializing only the compact rows."""
        adjusted_df = self._with_drift(
            _materialize_first_layer(self.compact_first_layer)
        )
        return with_all_details(adjusted_df, self.settings)

    def final_score_counts(self, *group_cols: str) -> DataFrame:
        """Return the ``row_count`` of ``final_scores`` by week, score and ``group_cols``.

        The drift adjustment is the same for a whole week, so it can be applied after aggregation.
        Score distribution reports therefore never write or read a table with one row per sign-up.
        """
        counts = materialize(
            self.flag_counts(drift.WEEK, "risk_score", *group_cols), "score-counts"
        )
        return drift.apply_drift_adjustment(
            counts, drift.weekly_changes(self.weekly_rates(counts))
        )

    def _with_drift(self, materialized_df: DataFrame) -> DataFrame:
        counts = drift.flag_counts(self.with_flags(materialized_df), drift.WEEK)
        changes = drift.weekly_changes(self.weekly_rates(counts))
        return drift.apply_drift_adjustment(
            materialized_df, materialize(changes, "weekly-changes")
        )
