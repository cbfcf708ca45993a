"""Fraud rates by sign-up segment, used to derive scoring rules and lists."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, grouping, lit, nullif, trim, when

from signupsieve.functions import mail, text, user_agent
from signupsieve.functions.conditions import holds
from signupsieve.functions.ratios import percent, ratio
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring.base import LABEL
from signupsieve.scoring.catalogue import LISTED_COLUMNS
from signupsieve.scoring.features import DOMAIN_LISTS
from signupsieve.scoring.lists import RuleLists, get_list_entries
from signupsieve.sources.scratch import materialize

WATCHLISTS = ("risky_zip", "risky_first_name", "risky_email_nums")


def _user_count_aggs() -> list[Column]:
    """Return user count and block rate aggregates. Assumes one row per user in each group."""
    user_count = count("user_id")
    blocked_count = count_if("is_blocked")
    return [
        user_count.alias("users"),
        blocked_count.alias("blocked_users"),
        ratio(blocked_count, user_count).alias("block_rate"),
    ]


def compute_state_hour_rates(base: DataFrame) -> DataFrame:
    """Compute fraud rate and ``lift`` per state and hour. The baseline includes null states."""
    # The unpartitioned window is small: it only holds one row per state and hour.
    window = Window.partitionBy()
    rate = percent(F.col("softblocked"), F.col("total_count"))
    overall_rate = percent(
        F.sum("softblocked").over(window), F.sum("total_count").over(window)
    )
    return (
        base.groupBy("state_name", "registration_hour")
        .agg(count("*").alias("total_count"), F.sum(LABEL).alias("softblocked"))
        .withColumns({"is_softblocked_rate": rate, "lift": ratio(rate, overall_rate)})
        .filter(F.col("state_name").isNotNull())
    )


def profile_domains(
    labelled: DataFrame, domain_list: DataFrame, rule_lists: DataFrame
) -> DataFrame:
    """Compute user counts, fraud rate and list membership for each normalised email domain."""

    def to_email_domain(raw_domain: Column) -> Column:
        return mail.normalise_domain(raw_domain).alias("email_domain")

    host = text.substring_after(F.col("username"), "@")
    users = (
        labelled.filter(trim(host) != "")
        .groupBy(to_email_domain(host), "user_id", "is_blocked")
        .agg(F.min("event_timestamp").alias("first_seen"))
    )
    listed = domain_list.select(
        to_email_domain(F.col("domain")), lit(True).alias("listed")
    )
    disposable = get_list_entries(rule_lists, "disposable_domain").select(
        to_email_domain(F.col("entry")), lit(True).alias("disposable")
    )
    return (
        union_by_name(users, listed, disposable)
        .groupBy("email_domain")
        .agg(
            *_user_count_aggs(),
            F.min("first_seen").alias("first_seen"),
            holds(F.max("listed")).alias("is_listed"),
            holds(F.max("disposable")).alias("is_disposable"),
        )
        .filter(F.col("users") > 0)
    )


def compute_client_rates(labelled: DataFrame, app_token: str) -> DataFrame:
    """Count distinct, blocked and emulator users per app version, per OS and overall."""
    agent = F.col("user_agent")
    clients = labelled.withColumns(
        {
            **user_agent.parse_client_fields(agent, app_token),
            "is_emulator": user_agent.is_emulator(agent),
        }
    )
    user_cols = ("user_id", "is_blocked")
    client_cols = ("os_type", "app_version")
    grain = (
        when(grouping("os_type") == 1, "all")
        .when(grouping("app_version") == 1, "system")
        .otherwise("version")
    )
    return (
        clients.groupingSets(
            [(*user_cols, *client_cols), (*user_cols, "os_type"), user_cols],
            *user_cols,
            *client_cols,
        )
        .agg(grain.alias("grain"), F.max("is_emulator").alias("is_emulator"))
        .groupBy("grain", *client_cols)
        .agg(*_user_count_aggs(), F.sum("is_emulator").alias("emulator_users"))
        .select(
            "grain",
            *client_cols,
            "users",
            "blocked_users",
            "emulator_users",
            "block_rate",
        )
    )


def _count_users_per_entry(
    base: DataFrame, entry_cols: Mapping[str, Column]
) -> DataFrame:
    """Apply ``_user_count_aggs`` per ``list_name`` and non-null ``entry`` in that list's column."""
    aliased_cols = (column.alias(list_name) for list_name, column in entry_cols.items())
    return (
        base.select("user_id", (F.col(LABEL) == 1).alias("is_blocked"), *aliased_cols)
        .unpivot(["user_id", "is_blocked"], list(entry_cols), "list_name", "entry")
        .filter(F.col("entry").isNotNull())
        .distinct()
        .groupBy("list_name", "entry")
        .agg(*_user_count_aggs())
    )


def compute_listed_entry_rates(base: DataFrame, rule_lists: DataFrame) -> DataFrame:
    """Compute the matched user count and fraud rate for each entry in the value lists."""
    list_cols = DOMAIN_LISTS | LISTED_COLUMNS
    entry_cols = {
        name: when(F.col(f"in_{name}"), F.col(col)) for name, col in list_cols.items()
    }
    match_counts = _count_users_per_entry(
        RuleLists(rule_lists).mark(base, **list_cols), entry_cols
    )
    return (
        rule_lists.filter(F.col("list_name").isin(*list_cols))
        .distinct()
        .join(match_counts, ["list_name", "entry"], "left")
        .fillna(0, ["users", "blocked_users"])
    )


def _compute_entry_lifts(
    base: DataFrame, rule_lists: DataFrame, min_users: int
) -> tuple[DataFrame, Fraction]:
    """Return lifts for ``WATCHLISTS`` values that meet ``min_users``, and the overall block rate."""
    entry_cols = {
        name: nullif(F.col(LISTED_COLUMNS[name]), lit("")) for name in WATCHLISTS
    }
    # A synthetic list that matches every user yields the overall counts in the same pass.
    counts = materialize(
        _count_users_per_entry(base, entry_cols | {"everybody": lit("*")}), "entries"
    )

    is_overall = F.col("list_name") == "everybody"
    totals = counts.filter(is_overall).first()
    overall_rate = (
        Fraction(totals.blocked_users, totals.users) if totals else Fraction(0)
    )
    listed_entries = rule_lists.distinct().withColumn("known", lit(True))
    lifts = (
        counts.withColumn("lift", ratio(F.col("block_rate"), lit(float(overall_rate))))
        .filter(~is_overall & (F.col("users") >= min_users) & F.col("lift").isNotNull())
        .join(listed_entries, ["list_name", "entry"], "left")
        .withColumn("is_listed", holds(F.col("known")))
        .drop("block_rate", "known")
    )
    return lifts, overall_rate


def _meets_min_lift(min_lift: float, overall_rate: Fraction) -> Column:
    """Check lift >= ``min_lift`` using integers, so float rounding cannot drop boundary values."""
    numerator, denominator = map(
        Decimal, (overall_rate * Fraction(str(min_lift))).as_integer_ratio()
    )
    return F.col("blocked_users") * denominator >= F.col("users") * numerator


def find_watchlist_candidates(
    base: DataFrame, rule_lists: DataFrame, min_users: int, min_lift: float
) -> DataFrame:
    """Find ``WATCHLISTS`` candidates with at least ``min_lift`` times the overall block rate."""
    lifts, overall_rate = _compute_entry_lifts(base, rule_lists, min_users)
    return lifts.filter(_meets_min_lift(min_lift, overall_rate))


def propose_watchlist_changes(
    base: DataFrame, rule_lists: DataFrame, min_users: int, min_lift: float
) -> DataFrame:
    """Propose adding unlisted candidates and dropping entries with a below-average fraud rate."""
    lifts, overall_rate = _compute_entry_lifts(base, rule_lists, min_users)
    to_drop = ~_meets_min_lift(1, overall_rate)
    to_add = _meets_min_lift(min_lift, overall_rate)
    return lifts.filter(when(F.col("is_listed"), to_drop).otherwise(to_add))
