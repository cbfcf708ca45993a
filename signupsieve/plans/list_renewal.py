"""Watchlist updates learned from earlier sign-ups and backtested on later ones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from signupsieve.analysis.segments import WATCHLISTS, propose_watchlist_changes
from signupsieve.functions.conditions import flag
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring.base import LABEL
from signupsieve.scoring.catalogue import RULE_BITS, RULES, Rule
from signupsieve.scoring.lists import RuleLists
from signupsieve.scoring.rules import apply_rules, summed_weights
from signupsieve.scoring.run import ScoringRun
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.scratch import materialize
from signupsieve.sources.store import Store

# The watchlists that each scenario updates.
SCENARIOS = {"current": (), **{name: (name,) for name in WATCHLISTS}, "all": WATCHLISTS}


def _get_rule_watchlist(rule: Rule) -> str | None:
    return next((name for name in WATCHLISTS if f"in_{name}" in rule.condition), None)


def _explode_scenarios(df: DataFrame) -> DataFrame:
    """Explode each row per ``scenario``, adding its ``lists`` and their rule bitmask, ``bits``."""
    scenario_structs = (
        struct(
            lit(name).alias("scenario"),
            lit(list(lists)).cast("array<string>").alias("lists"),
            lit(
                sum(RULE_BITS[r] for r in RULES if _get_rule_watchlist(r) in lists)
            ).alias("bits"),
        )
        for name, lists in SCENARIOS.items()
    )
    return df.select("*", inline(array(*scenario_structs)))


def compare_scenarios(
    pattern_counts: DataFrame, changes: DataFrame, cutoff: int
) -> DataFrame:
    """Summarize how each scenario changes the watchlists and the rows flagged at ``cutoff``.

    ``pattern_counts`` counts ``rows`` by label and by the bitmasks of rules fired with the
    ``current`` and the fully ``renewed`` lists. Each rule reads at most one list, so any scenario's
    bitmask can be derived from those two.
    """
    # An all-null row affects no counts, but keeps every scenario in the result for empty input.
    combined = union_by_name(
        pattern_counts, changes, pattern_counts.sparkSession.range(1)
    )
    changed_bits = col("current").bitwiseXOR(col("renewed")).bitwiseAND(col("bits"))
    evaluated = (
        _explode_scenarios(combined.withColumn("pattern", col("current")))
        .withColumn("before", summed_weights() >= cutoff)
        .withColumn("pattern", col("current").bitwiseXOR(changed_bits))
        .withColumn("after", summed_weights() >= cutoff)
    )
    flagged_before = col("before")
    flagged_after = col("after")
    in_scenario = array_contains("lists", col("list_name"))
    metrics = {
        "judged_rows": lit(True),
        "flagged": flagged_after,
        "caught": flagged_after & (col(LABEL) == 1),
        "newly_flagged": flagged_after & ~flagged_before,
        "no_longer_flagged": flagged_before & ~flagged_after,
    }
    return evaluated.groupBy("scenario").agg(
        count_if(in_scenario & ~col("is_listed")).alias("entries_added"),
        count_if(in_scenario & col("is_listed")).alias("entries_dropped"),
        *(
            zeroifnull(F.sum(flag(c) * col("rows"))).alias(name)
            for name, c in metrics.items()
        ),
    )


def rule_list_renewal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    cut: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc),
    min_users: int = 5,
    min_lift: float = 2,
    cutoff: int = 200,
) -> DataFrame:
    """Publish ``rule_lists`` updated from the days before ``cut`` and backtest them on the rest."""
    run = ScoringRun.over(spark, data_dir, settings)
    base = materialize(run.compact_base.drop("device_is_blacklisted"), "base")
    is_training = col("registration_day") < cut.astimezone(timezone.utc).date()

    current = run.warehouse.table("rule_lists")
    changes = propose_watchlist_changes(
        base.filter(is_training), current, min_users, min_lift
    )
    changes = materialize(changes.select(*current.columns, "is_listed"), "list-changes")
    additions = changes.filter(~col("is_listed")).drop("is_listed")
    updated = (
        current.join(changes, current.columns, "left_anti")
        .unionByName(additions)
        .distinct()
    )
    updated_lists = RuleLists(
        Store.at(spark, output_dir).publish("rule_lists", updated)
    )

    scored = apply_rules(base.filter(~is_training), run.lists, settings)
    baseline = scored.select(*base.columns, col("pattern").alias("current"))
    pattern_counts = (
        apply_rules(baseline, updated_lists, settings)
        .groupBy("current", col("pattern").alias("renewed"), LABEL)
        .agg(count("*").alias("rows"))
    )
    return compare_scenarios(pattern_counts, changes, cutoff)
