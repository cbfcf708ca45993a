"""Queries that compute each lookup and rule-based scoring stage from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, length

from signupsieve.functions import bands, dates, mail, user_agent
from signupsieve.functions.text import length_or_zero
from signupsieve.operators.gibberish import with_gibberish
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.operators.partitioning import ensure_min_parallelism
from signupsieve.scoring import base, drift, evidence, lookups
from signupsieve.scoring.base import USER_TIME_COLUMNS
from signupsieve.scoring.catalogue import COMBO_RULE
from signupsieve.scoring.features import FEATURE_COLUMNS
from signupsieve.scoring.first_layer import GIBBERISH_SCORES, LAYER_FLAGS
from signupsieve.scoring.rules import RULE_SCORE_COLUMNS, explode_fired_rules
from signupsieve.scoring.run import ScoringRun
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.warehouse import Warehouse


def active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return users who were active in the past year. Only these users are scored."""
    active_metrics = Warehouse(spark, data_dir).table("active_metrics")
    return lookups.active_users(active_metrics, settings.active_since)


def user_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct postal codes and states."""
    warehouse = Warehouse(spark, data_dir)
    return lookups.get_user_locations(
        warehouse.table("user_zip"), warehouse.table("zip_state")
    ).distinct()


def device_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts ever registered from each device."""
    registrations = Warehouse(spark, data_dir).table("registrations")
    return lookups.count_accounts_per_device(
        registrations.filter("event_timestamp IS NOT NULL")
    )


def listed_domain_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct user and email domain pairs for registrations with a listed domain."""
    warehouse = Warehouse(spark, data_dir)
    registrations = warehouse.events("registrations")
    domain_list = warehouse.table("domain_list")
    return (
        lookups.get_listed_domain_registrations(registrations, domain_list)
        .drop("event_timestamp")
        .distinct()
    )


def latest_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest login, with the device status at login time."""
    return lookups.get_latest_logins(
        Warehouse(spark, data_dir).events("logins")
    ).select(
        "user_id",
        "last_login_at",
        "login_source",
        "device_is_blacklisted",
        "ou_captcha_session_id",
        "ip_address",
    )


def _load_fraud_links(warehouse: Warehouse, link_col: str) -> DataFrame:
    registrations = warehouse.events("registrations")
    hot_keys = HotKeys.find(registrations, "user_id")
    return lookups.get_fraud_links(
        registrations, warehouse.events("softblocks"), link_col, hot_keys
    )


def fraud_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses from which a softblocked user ever registered."""
    return _load_fraud_links(Warehouse(spark, data_dir), "ip_address")


def fraud_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices from which a softblocked user ever registered."""
    return _load_fraud_links(Warehouse(spark, data_dir), "device_id")


def bouncing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose email was ever flagged as bouncing."""
    return lookups.get_bouncing_users(Warehouse(spark, data_dir).events("flags"))


def blocked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud labels: registered users who were softblocked or failed phone verification."""
    warehouse = Warehouse(spark, data_dir)
    registrations = warehouse.events("registrations")
    hot_keys = HotKeys.find(registrations, "user_id")
    return lookups.blocked_users(
        registrations, evidence.load_block_events(warehouse), hot_keys
    )


def recent_registrations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return active users' in-window registrations, with date parts and a profile picture flag."""
    warehouse = Warehouse(spark, data_dir)
    registrations = warehouse.events("registrations")
    hot_keys = HotKeys.find(registrations, base.USER_EVENT_KEY, "user_id")
    pictures = base.get_picture_uploads(warehouse.events("profile_pics"))
    recent = base.get_recent_signups(
        registrations, pictures, settings.window_start, hot_keys
    )
    active = lookups.active_users(
        warehouse.table("active_metrics"), settings.active_since
    )
    return hot_keys.join(recent, active, "user_id", "left_semi").select(
        "user_id",
        "event_timestamp",
        "registration_day",
        dates.week_start(col("registration_day")).alias("registration_week"),
        "registration_hour",
        "added_profile_pic",
    )


def user_agent_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each registration's user agent into app, device, OS and language fields."""
    ua_col = col("user_agent")
    fields = {
        **user_agent.parse_client_fields(ua_col, settings.app_token),
        "ua_part1": user_agent.extract_product(ua_col),
        "is_emulator": user_agent.is_emulator(ua_col),
    }
    registrations = Warehouse(spark, data_dir).table("registrations")
    return registrations.select("user_id", "event_timestamp", "user_agent").withColumns(
        fields
    )


def email_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each registration's login email handle and TLD, and its contact email's digits."""
    username = col("username")
    handle_length = length("email_handle")
    fields = {
        "email_handle": mail.handle(username),
        "email_nums": mail.digit_runs(col("email")),
    }
    registrations = Warehouse(spark, data_dir).table("registrations")
    return registrations.withColumns(fields).select(
        "user_id",
        "event_timestamp",
        "username",
        "email_handle",
        handle_length.alias("length_email_handle"),
        bands.handle_length_bin(handle_length).alias("length_email_handle_bin"),
        mail.top_level_domain(username).alias("top_level_domain"),
        "email_nums",
        length_or_zero(col("email_nums")).alias("count_email_nums"),
    )


def registration_base(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent sign-ups of active users, enriched from all other sources."""
    return ScoringRun.over(spark, data_dir, settings).base


def registration_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the features of each base row, along with their input columns."""
    input_cols = (
        "first_name",
        "email",
        "email_domain",
        "sb_email_handle",
        "firewall_bot_score",
    )
    scores = ScoringRun.over(spark, data_dir, settings).scores
    return scores.select(*USER_TIME_COLUMNS, *input_cols, *FEATURE_COLUMNS)


def rule_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the audit trail, with one row per base row and fired rule."""
    scores = ScoringRun.over(spark, data_dir, settings).compact_scores
    return explode_fired_rules(scores).select(*USER_TIME_COLUMNS, "rule_number")


def rule_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each base row's summed rule weights, rule signature and score band name."""
    scores = ScoringRun.over(spark, data_dir, settings).scores
    return scores.select(*USER_TIME_COLUMNS, "score", "rules_triggered", "score_bin")


def rule_scoring_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full rule output for each base row: flags, scores, signatures and features."""
    return ScoringRun.over(spark, data_dir, settings).scores.select(*RULE_SCORE_COLUMNS)


def combo_override(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute scores with signatures truncated to the layout of the low-risk combination list."""
    scores = ScoringRun.over(
        spark, data_dir, settings.with_listed_combo_layout()
    ).scores
    output_cols = (
        "score",
        "signature",
        COMBO_RULE.flag,
        "final_score",
        "risk_scores",
        "risk_score",
    )
    return scores.select(*USER_TIME_COLUMNS, *output_cols)


def gibberish_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each registration's login email resembles random typing."""
    usernames = (
        Warehouse(spark, data_dir).table("registrations").select("user_id", "username")
    )
    return with_gibberish(ensure_min_parallelism(usernames), "username")


def gibberish_long_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gibberish scores for the full text of each document."""
    documents = Warehouse(spark, data_dir).table("documents")
    return with_gibberish(ensure_min_parallelism(documents), "text").drop("text")


def layer1_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cleaned sign-ups with gibberish scores, after applying the two first-layer rules."""
    input_cols = (
        "ip_address",
        "email",
        "email_handle",
        "email_domain",
        "length_email_handle",
    )
    output_cols = (
        *GIBBERISH_SCORES,
        *LAYER_FLAGS,
        "risk_rules_triggered",
        "risk_score",
    )
    first_layer = ScoringRun.over(spark, data_dir, settings).first_layer
    return first_layer.select(*USER_TIME_COLUMNS, *input_cols, *output_cols)


def corrected_drift_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the final score with and without the bounce flag and weekly count fixes.

    Neither fix affects the first-layer score, so both versions share one scoring pass.
    """
    run = ScoringRun.over(spark, data_dir, settings)
    scores = run.stored_first_layer(*USER_TIME_COLUMNS, "emails_are_bouncing")
    changes = drift.weekly_changes(
        run.weekly_rates(drift.flag_counts(scores, drift.WEEK))
    )

    corrected = scores.withColumn(
        "rule_emails_are_bouncing", col("emails_are_bouncing")
    )
    corrected_rates = drift.weekly_rates(
        drift.flag_counts(corrected, drift.WEEK), own_counts=True
    )
    corrected_points = drift.with_drift_points(
        drift.weekly_changes(corrected_rates)
    ).select(drift.WEEK, col("drift_points").alias("corrected_drift_points"))
    corrected_score = drift.adjust_score(
        col("layer1_score"), col("corrected_drift_points")
    )
    # The broadcast side has one row per calendar week.
    return (
        drift.apply_drift_adjustment(scores, changes)
        .join(broadcast(corrected_points), drift.WEEK)
        .select(
            *USER_TIME_COLUMNS,
            drift.WEEK,
            "layer1_score",
            "risk_score",
            "corrected_drift_points",
        )
        .withColumn("corrected_score", corrected_score)
    )
