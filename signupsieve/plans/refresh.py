"""Daily refresh of the table that stores one score per user."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from signupsieve.concurrency import run_named_concurrently
from signupsieve.scoring.run import ScoringRun
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.keyed_table import KeyedTable
from signupsieve.sources.scratch import materialize
from signupsieve.sources.store import Store
from signupsieve.sources.warehouse import Warehouse


def get_scores_table(store: Store) -> KeyedTable:
    """Return the table of ``score`` values, keyed by ``user_id``."""
    return KeyedTable(store, "user_scores", ["user_id"])


def user_scores(run: ScoringRun) -> DataFrame:
    """Return the maximum sum of rule weights for each scored user."""
    return run.scores.groupBy("user_id").agg(F.max("score").alias("score"))


def merge_scores(table: KeyedTable, scores: DataFrame) -> DataFrame:
    """Sync the table to ``scores`` by inserting, updating and deleting the rows that differ.

    A single commit applies the changes and publishes ``score_changes``, which is returned with one
    row per user on either side. The merge is idempotent: a rerun reports all scores as unchanged.
    """
    old_score = col("old_score")
    new_score = col("new_score")
    change_kind = (
        when(old_score.isNull(), "inserted")
        .when(new_score.isNull(), "expired")
        .when(old_score != new_score, "updated")
        .otherwise("unchanged")
    )
    existing = table.read().withColumnRenamed("score", "old_score")
    joined = existing.join(
        scores.withColumnRenamed("score", "new_score"), "user_id", "full"
    )

    store = table.store
    staged = store.stage(joined.withColumn("change_kind", change_kind), "score_changes")
    changed_scores = (
        store.read_staged(staged)
        .filter(col("change_kind") != "unchanged")
        .select("user_id", new_score.alias("score"))
    )
    is_expired = col("score").isNull()
    store.commit(
        {
            "score_changes": staged,
            **table.stage(changed_scores, delete_where=is_expired),
        }
    )
    table.compact()
    return store.read("score_changes")


def daily_score_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the run's scores into the score table and return each user's old and new score.

    If the table does not exist yet, it is first backfilled with the previous day's scores, using
    only the data available at that point in time.
    """
    table = get_scores_table(Store.at(spark, output_dir))

    def backfill_if_missing() -> None:
        if not table.exists():
            prev_settings = replace(
                settings, run_instant=settings.run_instant - timedelta(days=1)
            )
            prev_warehouse = Warehouse(
                spark, data_dir, known_before=prev_settings.run_instant
            )
            table.upsert(user_scores(ScoringRun(prev_warehouse, prev_settings)))

    def compute_scores() -> DataFrame:
        return materialize(
            user_scores(ScoringRun.over(spark, data_dir, settings)), "user-scores"
        )

    results = run_named_concurrently(
        spark, {"earlier": backfill_if_missing, "today": compute_scores}
    )
    return merge_scores(table, results["today"])
