"""Link analysis queries that read from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signupsieve.links import (
    blocklist,
    distance,
    login_traffic,
    propagation,
    rings,
    timelines,
)
from signupsieve.links.campaigns import detect_campaigns
from signupsieve.scoring.queries import fraud_ip_addresses
from signupsieve.sources.warehouse import Warehouse


def _load_users(warehouse: Warehouse) -> DataFrame:
    registrations = warehouse.events("registrations")
    softblocks = warehouse.events("softblocks")
    return rings.get_users_with_status(registrations, softblocks)


def point_in_time_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device and IP features as of each sign-up, excluding the user's own softblock."""
    warehouse = Warehouse(spark, data_dir)
    registrations = warehouse.events("registrations")
    softblocks = warehouse.events("softblocks")
    return timelines.compute_point_in_time_features(registrations, softblocks)


def signup_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sign-up, count sign-ups from the same device or IP in the last hour and day."""
    return timelines.compute_velocity(
        Warehouse(spark, data_dir).events("registrations")
    )


def signup_campaigns(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30, min_signups: int = 3
) -> DataFrame:
    """Group bursts of sign-ups from one device or IP into campaigns to be evaluated together."""
    warehouse = Warehouse(spark, data_dir)
    registrations = warehouse.events("registrations")
    softblocks = warehouse.events("softblocks")
    return detect_campaigns(registrations, softblocks, gap_minutes, min_signups)


def ip_blocklist_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sign-up IP address with its matching blocklisted networks and feeds."""
    warehouse = Warehouse(spark, data_dir)
    return blocklist.check_addresses(
        warehouse.table("registrations"), warehouse.table("ip_blocklist")
    )


def fraud_ip_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users not yet softblocked who log in from IPs where softblocked users registered."""
    warehouse = Warehouse(spark, data_dir)
    return login_traffic.count_fraud_address_logins(
        warehouse.events("logins"),
        fraud_ip_addresses(spark, data_dir),
        warehouse.events("softblocks"),
    )


def approx_ip_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that log in from each IP address."""
    return login_traffic.estimate_accounts_per_address(
        Warehouse(spark, data_dir).events("logins")
    )


def heavy_login_ips(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter IPs: gateways with so many logins that sharing one is not a signal."""
    return login_traffic.find_heavy_hitter_addresses(
        Warehouse(spark, data_dir).table("logins"), share
    )


def account_rings(
    spark: SparkSession, data_dir: str, *, max_link_users: int = rings.MAX_LINK_USERS
) -> DataFrame:
    """Assign every user to a ring of accounts connected by shared devices and IP addresses."""
    warehouse = Warehouse(spark, data_dir)
    members = rings.get_link_memberships(
        warehouse.events("registrations"), max_link_users
    )
    return rings.describe_rings(
        _load_users(warehouse), rings.find_ring_components(members)
    )


def block_distance(
    spark: SparkSession, data_dir: str, *, max_link_users: int = rings.MAX_LINK_USERS
) -> DataFrame:
    """Compute each account's distance in links to the nearest softblocked account, if reachable."""
    warehouse = Warehouse(spark, data_dir)
    members = rings.get_link_memberships(
        warehouse.events("registrations"), max_link_users
    )
    return distance.distances(members, _load_users(warehouse).filter("is_softblocked"))


def risk_propagation(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Score every user by propagating risk from softblocked accounts through shared links."""
    warehouse = Warehouse(spark, data_dir)
    registrations = warehouse.events("registrations")
    return propagation.propagate_risk(registrations, _load_users(warehouse), iterations)
