"""Backtest the scores available at sign-up against subsequent block events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from signupsieve.functions import dates
from signupsieve.functions.ratios import ratio
from signupsieve.operators.order_statistics import exact_medians
from signupsieve.scoring import evidence
from signupsieve.scoring.base import LABEL
from signupsieve.scoring.drift import WEEK
from signupsieve.sources.scratch import materialize


def compute_backtest_outcomes(
    hourly_scores: DataFrame,
    block_events: DataFrame,
    horizon: timedelta,
    as_of: datetime,
) -> DataFrame:
    """Return the week, first ``score`` and lead time for each user not blocked when first scored.

    Only users whose horizon has elapsed by ``as_of`` are included. ``lead`` is the time to the
    user's block in microseconds, or null if no block occurred within the horizon.
    """
    first_score = F.min(
        struct("run_instant", (-col("score")).alias("negated"), LABEL, WEEK)
    )
    scored_at = col("run_instant")
    lead_time = dates.micros_between(scored_at, col("blocked_at"))
    return (
        hourly_scores.groupBy("user_id")
        .agg(first_score.alias("first"))
        .select("user_id", "first.*")
        .filter(
            (col(LABEL) == 0) & (scored_at <= dates.timestamp_literal(as_of - horizon))
        )
        .join(
            evidence.get_first_event_times(block_events, "blocked_at"),
            "user_id",
            "left",
        )
        .select(
            WEEK,
            (-col("negated")).alias("score"),
            when(lead_time < horizon // timedelta.resolution, lead_time).alias("lead"),
        )
    )


def compute_weekly_metrics(outcomes: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute precision, recall and exact median lead time per week and cutoff.

    ``outcomes`` is the output of ``compute_backtest_outcomes``.
    """
    outcomes_by_cutoff = (
        materialize(outcomes, "outcomes")
        .withColumn("cutoff", explode(lit(sorted(set(cutoffs)))))
        .withColumn("cell", struct(WEEK, "cutoff"))
    )
    is_flagged = col("score") >= col("cutoff")
    is_true_positive = is_flagged & col("lead").isNotNull()
    counts = outcomes_by_cutoff.groupBy("cell").agg(
        count("*").alias("users"),
        count("lead").alias("later_blocked"),
        count_if(is_flagged).alias("flagged"),
        count_if(is_true_positive).alias("caught"),
    )
    # Small enough to broadcast: one row per calendar week and cutoff.
    group_sizes = broadcast(counts.select("cell", "caught"))
    medians = exact_medians(
        outcomes_by_cutoff.filter(is_true_positive),
        group_sizes,
        "lead",
        dates.MINUTE_MICROS,
    )
    return counts.join(medians, "cell", "left").select(
        "cell.*",
        *counts.columns[1:],
        ratio(col("caught"), col("flagged")).alias("precision_rate"),
        ratio(col("caught"), col("later_blocked")).alias("recall_rate"),
        (col("median") / dates.HOUR_MICROS).alias("median_lead_hours"),
    )
