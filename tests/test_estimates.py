"""Tests that approximate queries stay within their error bounds of the exact results."""

import pytest

from signupsieve.accounts.audience import estimate_rolling_active_users
from signupsieve.accounts.queries import approx_active_users
from signupsieve.analysis.queries import approx_score_quantiles
from signupsieve.links.login_traffic import (
    estimate_accounts_per_address,
    find_heavy_hitter_addresses,
)
from signupsieve.links.queries import approx_ip_accounts, heavy_login_ips
from tests.support import run_reference_query, run_sql


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_accounts_per_address_within_tolerance_for_dense_sketches(spark):
    logins = spark.range(800_000).selectExpr(
        "id % 400000 AS user_id", "STRING(id % 20) AS ip_address", "'login' AS action"
    )
    errors = [
        abs(row.accounts / 20_000 - 1)
        for row in estimate_accounts_per_address(logins).collect()
    ]
    assert max(errors) <= 0.1 and sum(errors) / 20 <= 0.03


def test_approx_active_users_within_tolerance(spark, data):
    exact = {
        day: users
        for day, *users in run_reference_query(data, "exact_active_users")
        .to_pandas()
        .values
    }
    estimates = {
        day: users for day, *users in approx_active_users(spark, data).collect()
    }
    assert estimates.keys() == exact.keys()
    assert all(
        estimates[day] == pytest.approx(exact[day], rel=0.05, abs=3) for day in exact
    )


@pytest.mark.parametrize("daily_users, tolerance", [(1, 0), (1000, 0.03)])
def test_rolling_window_boundaries_are_exact(spark, daily_users, tolerance):
    days = [day for day in range(-400, 500) if day % 7]
    activity = spark.range(daily_users).selectExpr(
        "id", f"explode(array{tuple(days)}) AS day"
    )
    columns = (
        "id * 1000 + day AS user_id",
        "date_from_unix_date(day) AS activity_date",
    )
    estimates = estimate_rolling_active_users(activity.selectExpr(*columns))
    for end_day, (_, *user_counts) in zip(
        days, sorted(estimates.collect()), strict=True
    ):
        exact = [
            daily_users * sum(end_day - n < day <= end_day for day in days)
            for n in (1, 31, 366)
        ]
        assert user_counts == pytest.approx(exact, rel=tolerance)


def assert_heavy_hitters(reported, exact_counts):
    total = sum(exact_counts.values())
    assert all(row.total_logins == total for row in reported)
    assert all(
        abs(row.login_count - exact_counts[row.ip_address]) <= 0.001 * total
        for row in reported
    )
    required, allowed = (
        {ip for ip in exact_counts if exact_counts[ip] >= threshold * total}
        for threshold in (0.005, 0.004)
    )
    assert required <= {row.ip_address for row in reported} <= allowed


def test_heavy_hitter_addresses_within_tolerance(spark, data):
    logins_sql = "SELECT header.* FROM logins WHERE action = 'login' AND event_timestamp IS NOT NULL"
    exact_counts = (
        run_sql(data, logins_sql).to_pandas().ip_address.value_counts().to_dict()
    )
    assert_heavy_hitters(heavy_login_ips(spark, data).collect(), exact_counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket_expr = "pmod(xxhash64(id), 100000)"
    address_expr = (
        f"CASE WHEN {bucket_expr} < 530 THEN 'in' WHEN {bucket_expr} < 900 THEN 'out'"
    )
    address_expr += (
        f" WHEN {bucket_expr} < 30000 THEN 'gateway' ELSE STRING(id) END AS ip_address"
    )
    logins = spark.range(0, 300_000, numPartitions=6).selectExpr(
        address_expr, "'login' AS action", "timestamp_seconds(id) AS event_timestamp"
    )
    reported = find_heavy_hitter_addresses(logins, 0.005).collect()
    assert_heavy_hitters(
        reported, logins.toArrow().to_pandas().ip_address.value_counts().to_dict()
    )
    assert {row.ip_address for row in reported} == {"in", "gateway"}
