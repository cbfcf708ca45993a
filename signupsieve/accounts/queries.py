"""Account analysis queries that run against a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col

from signupsieve.accounts import audience, handles, lifecycle, mailboxes, strangeness
from signupsieve.functions import mail
from signupsieve.scoring import evidence
from signupsieve.sources.warehouse import Warehouse


def block_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's softblock periods, flagging those that are still active."""
    return lifecycle.compute_blocked_periods(
        Warehouse(spark, data_dir).events("softblocks")
    )


def first_login_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from sign-up to first login. Scripted accounts log in within seconds."""
    warehouse = Warehouse(spark, data_dir)
    return lifecycle.compute_login_delays(
        warehouse.events("registrations"), warehouse.events("logins")
    )


def time_to_block_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to block per weekly cohort, which shows when its labels become reliable."""
    warehouse = Warehouse(spark, data_dir)
    return lifecycle.compute_block_cohorts(
        warehouse.events("registrations"), evidence.load_block_events(warehouse)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users for each day and for its trailing month and year."""
    active_metrics = Warehouse(spark, data_dir).table("active_metrics")
    return audience.estimate_rolling_active_users(
        evidence.get_user_activity(active_metrics)
    )


def blocked_handle_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share an email handle with another, blocked account on any domain."""
    return handles.find_reused_handles(
        evidence.load_labelled_history(Warehouse(spark, data_dir))
    )


def similar_blocked_handles(
    spark: SparkSession, data_dir: str, *, min_length: int = 6
) -> DataFrame:
    """Find email handles at edit distance 1 from a blocked account's handle."""
    history = evidence.load_labelled_history(Warehouse(spark, data_dir))
    return handles.find_near_blocked_handles(history, min_length)


def shared_mailboxes(
    spark: SparkSession, data_dir: str, *, min_users: int = 2
) -> DataFrame:
    """Find mailboxes shared by multiple accounts, ignoring dots, case and plus tags."""
    return mailboxes.find_shared_mailboxes(
        evidence.load_labelled_history(Warehouse(spark, data_dir)), min_users
    )


def handle_strangeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each distinct email handle relative to the document corpus."""
    warehouse = Warehouse(spark, data_dir)
    handle = mail.handle(col("username")).alias("email_handle")
    distinct_handles = (
        warehouse.table("registrations").select(handle).dropna().distinct()
    )
    scored_handles = strangeness.with_strangeness(
        distinct_handles, warehouse.table("documents")
    )
    return scored_handles.withColumn(
        "strangeness_handle_score", bround("strangeness", 1)
    )
