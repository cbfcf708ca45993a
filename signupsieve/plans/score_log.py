"""Incremental hourly updates and historical backfills for the score log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, floor, lit

from signupsieve.concurrency import run_concurrently
from signupsieve.functions import dates
from signupsieve.scoring.as_of_hour import (
    day_ending_at_or_after,
    hourly_base,
    get_full_days,
)
from signupsieve.scoring.focus import FilteredWarehouse
from signupsieve.scoring.rules import apply_rules, with_signatures
from signupsieve.scoring.run import ScoringRun
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.schemas import SCORING_SOURCES
from signupsieve.sources.store import Part, Store

LOG_COLUMNS = tuple(
    """run_instant user_id registration_day registration_hour email count_accounts
    is_softblocked_tf score risk_score rules_triggered risk_rules_triggered""".split()
)
# LOG_COLUMNS with the two long signature strings replaced by bitmasks of the triggered rules.
_COMPACT_COLUMNS = (*LOG_COLUMNS[:-2], "pattern", "flag_pattern")


class ScoreLog:
    """Scores by run timestamp, partitioned so that a single hour or day can be overwritten.

    Backfilled days are stored in partition ``<day>`` and hourly runs in ``<day>/<run_instant>``.
    """

    def __init__(self, store: Store):
        self.store = store

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the log, optionally limited to the runs that scored the given days."""
        prefixes = [""] if days is None else map(str, days)
        return self.store.read(
            *(name for prefix in prefixes for name in self.store.names(prefix))
        )

    def is_rebuilt(self, day: date, fingerprint: str) -> bool:
        """Check whether the day was backfilled with this fingerprint and has not changed since."""
        return self.store.notes.get("rebuilt", {}).get(str(day)) == fingerprint

    def replace_hour(self, run_instant: datetime, scores: DataFrame) -> DataFrame:
        """Overwrite the scores for ``run_instant`` and return the stored rows."""
        day = str(day_ending_at_or_after(run_instant))
        run_ts = dates.timestamp_literal(run_instant)
        hour_partition = f"{day}/{run_instant.astimezone(timezone.utc).isoformat()}"
        partitions = {
            hour_partition: scores.withColumn("run_instant", run_ts).select(
                *LOG_COLUMNS
            )
        }
        if day in self.store.parts:
            partitions[day] = self.store.read(day).filter(col("run_instant") != run_ts)
        self._commit(self.store.stage_all(partitions), (), {day: None})
        return self.store.read(hour_partition)

    def stage_days(self, days: Sequence[date], scores: DataFrame) -> dict[str, Part]:
        """Stage one partition per day for ``replace_days``, including days with no scores."""
        log_df = scores.select(*LOG_COLUMNS, col("registration_day").alias("day"))
        return self.store.stage_by(log_df, "day", map(str, days))

    def replace_days(self, staged: Mapping[str, Part], fingerprint: str) -> None:
        """Overwrite each staged day, dropping its existing daily and hourly partitions."""
        old_partitions = [name for day in staged for name in self.store.names(day)]
        self._commit(staged, old_partitions, dict.fromkeys(staged, fingerprint))

    def _commit(
        self, staged: Mapping[str, Part], drop: Iterable[str], fingerprints: dict
    ) -> None:
        self.store.commit(
            staged, drop, rebuilt=self.store.notes.get("rebuilt", {}) | fingerprints
        )


def last_hour_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    hours: int = 1,
) -> DataFrame:
    """Score sign-ups from the last ``hours`` hours against full history and log the scores."""
    run_settings = replace(settings, window=timedelta(hours=hours))
    run = ScoringRun(
        FilteredWarehouse(spark, data_dir, run_settings.window_start), run_settings
    )
    log_df = ScoreLog(Store.at(spark, output_dir)).replace_hour(
        run_settings.run_instant, run.scores
    )
    return log_df.drop("count_accounts", "is_softblocked_tf", "rules_triggered")


def _settings_fingerprint(settings: Settings) -> str:
    """Return a string identifying the settings that affect a backfilled day."""
    return f"active within {settings.activity_days} days, {settings.combo_slots} combination slots"


def _stage_daily_scores(
    run: ScoringRun, store: Store, days: Sequence[date], span: int
) -> Store:
    """Stage compact scores for ``days`` and return the store.

    Matching output from an interrupted run is reused. Days are bucketed into ranges of ``span``
    days, and all days in a bucket map to the same partition.
    """
    cache_key = f"scores, {_settings_fingerprint(run.settings)} on {run.warehouse.fingerprint(*SCORING_SOURCES)}"
    if store.notes.get("purpose") == cache_key and store.parts.keys() >= set(
        map(str, days)
    ):
        return store
    scores = apply_rules(
        hourly_base(run.warehouse, days, run.settings), run.lists, run.settings
    )
    bucket_by_day = {str(day): str((day - days[0]).days // span) for day in days}
    bucket_col = floor(datediff("registration_day", lit(days[0])) / span).alias(
        "stretch"
    )
    compact_df = scores.select(*_COMPACT_COLUMNS, bucket_col).hint(
        "rebalance", "registration_day"
    )
    staged = store.stage_by(compact_df, "stretch", bucket_by_day.values())
    partitions = {day: staged[bucket] for day, bucket in bucket_by_day.items()}
    store.commit(partitions, drop=store.names(), purpose=cache_key)
    return store


def hourly_score_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    days_per_commit: int = 7,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill the window's days with point-in-time scores as of the end of each hour.

    Unless ``rebuild`` is set, a day is skipped if it was backfilled with the same settings and no
    hourly run has modified it since. The remaining days are joined to history, scored in one pass
    and staged in compact form. Their signatures are then expanded without a shuffle and committed
    in batches of ``days_per_commit``, so a restart repeats neither the joins nor a committed batch.
    """
    days = get_full_days(settings)
    fingerprint = _settings_fingerprint(settings)
    log = ScoreLog(Store.at(spark, output_dir))
    run = ScoringRun.over(spark, data_dir, settings)
    pending_days = [
        day for day in days if rebuild or not log.is_rebuilt(day, fingerprint)
    ]
    if pending_days:
        staging_store = Store(spark, f"{log.store.path}/unfinished")
        checkpoint = _stage_daily_scores(
            run, staging_store, pending_days, days_per_commit
        )

        def stage_batch(batch: Sequence[date]) -> dict[str, Part]:
            buckets_df = checkpoint.read_staged(
                *{checkpoint.parts[str(day)] for day in batch}
            )
            scores = buckets_df.filter(col("registration_day").isin(*batch))
            return log.stage_days(batch, with_signatures(scores, settings))

        tasks = (
            partial(stage_batch, batch)
            for batch in batched(pending_days, days_per_commit)
        )
        for staged in run_concurrently(spark, tasks):
            log.replace_days(staged, fingerprint)
        checkpoint.commit({}, drop=checkpoint.names())
    return log.read(days).drop("risk_rules_triggered")
