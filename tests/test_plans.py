"""Tests for the output, failure recovery and idempotency of the publishing jobs."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest

from signupsieve import ScoringRun, Settings, Store, Warehouse
from signupsieve.plans import (
    export,
    monitoring,
    refresh,
    reputation,
    score_log,
    validation,
)
from signupsieve.scoring.focus import FilteredWarehouse
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_query,
    make_df,
    stopping_at_commit,
)
from tests.tables import add_file, at, make_registration, make_softblock, write_sources


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_cast_to_string_can_preserve_nulls(spark):
    df = make_df(spark, flag=[True, False, None])
    assert export.cast_to_string(df, ["flag"]).collect() == [
        ("True",),
        ("False",),
        ("None",),
    ]
    assert export.cast_to_string(df, ["flag"], missing=None).collect()[2] == (None,)


def test_weekly_rates_are_published_in_wide_format(spark, small_data, output):
    rates = monitoring.weekly_rule_rates(spark, small_data, output).filter(
        "rule = 'rule_origin'"
    )
    wide_df = Store(spark, output).read("weekly_rule_rates")
    suffixes = ("0", "1", "total", "1_sb_rate", "prev_wk_sb_rate", "sb_rate_pct_chg")
    origin_rates = wide_df.select(
        "registration_week", *(f"origin_{suffix}" for suffix in suffixes)
    )
    assert sorted(origin_rates.collect()) == sorted(rates.drop("rule").collect())


def test_invalid_rows_are_quarantined_unmodified(spark, awkward_data, output):
    report = validation.source_validation(spark, awkward_data, output).collect()
    store = Store(spark, output)
    warehouse = Warehouse(spark, awkward_data)
    for counts in report:
        invalid_rows = store.read(f"quarantine/{counts.source_table}").collect()
        assert len(invalid_rows) == counts.quarantined_rows > 0
        assert (
            sum("bad_key" in row.reason for row in invalid_rows) == counts.bad_key_rows
        )
        assert (
            sum("bad_time" in row.reason for row in invalid_rows)
            == counts.bad_time_rows
        )
        assert {row.source_table for row in invalid_rows} == {counts.source_table}
        assert {row[:-2] for row in invalid_rows} <= set(
            warehouse.raw(counts.source_table).collect()
        )


def test_daily_merge_is_atomic_and_idempotent(spark, awkward_data, output):
    def read_stored_scores():
        return sorted(refresh.get_scores_table(Store(spark, output)).read().collect())

    changes = run_reference_query(awkward_data, "daily_score_refresh").to_pylist()
    assert len({row["change_kind"] for row in changes}) == 4
    old_scores, new_scores = (
        sorted(
            (row["user_id"], row[score_col])
            for row in changes
            if row[score_col] is not None
        )
        for score_col in ("old_score", "new_score")
    )
    with stopping_at_commit(2):
        refresh.daily_score_refresh(spark, awkward_data, output)
    assert read_stored_scores() == old_scores

    merged_df = refresh.daily_score_refresh(spark, awkward_data, output)
    assert_matches_reference(merged_df, awkward_data, "daily_score_refresh")
    assert read_stored_scores() == new_scores

    rerun_df = refresh.daily_score_refresh(spark, awkward_data, output)
    assert {row.change_kind for row in rerun_df.collect()} == {"unchanged"}
    assert read_stored_scores() == new_scores


def test_reputation_upsert_resumes_from_first_incomplete_load(
    spark, small_data, output
):
    with stopping_at_commit(3):
        reputation.link_reputation_upsert(spark, small_data, output)
    first_load_parts = Store(spark, output).parts
    assert len(reputation.LinkReputation(Store(spark, output)).finished_loads) == 1

    reputation_df = reputation.link_reputation_upsert(spark, small_data, output)
    assert_matches_reference(reputation_df, small_data, "link_reputation_upsert")
    assert Store(spark, output).parts.items() >= first_load_parts.items()
    assert len(reputation.LinkReputation(Store(spark, output)).finished_loads) == 3


def test_new_source_file_reprocesses_only_affected_load(spark, tmp_path, output):
    days = ["2023-11-01", "2023-12-01", "2024-01-01", "2024-01-20"]
    signups = [
        make_registration(user, day, device_id="d") for user, day in enumerate(days)
    ]
    source = write_sources(tmp_path / "source", registrations=signups[:3])
    reputation.link_reputation_upsert(spark, source, output)
    add_file(source, "registrations", signups[3:])
    reputation_df = reputation.link_reputation_upsert(spark, source, output)
    assert reputation_df.filter("link_value = 'd'").first().accounts == 4
    assert len(reputation.LinkReputation(Store(spark, output)).finished_loads) == 3 + 1


def test_reputation_merge_handles_duplicate_overlapping_and_out_of_order_loads(
    spark, awkward_data, output
):
    warehouse = Warehouse(spark, awkward_data)
    link_reputation = reputation.LinkReputation(Store(spark, output))
    is_recent = "event_timestamp >= '2024-01-01'"
    for registration_filter, softblock_filter in (
        (is_recent, "false"),
        ("false", is_recent),
        ("true", "true"),
        (is_recent, is_recent),
    ):
        registrations, softblocks = map(
            warehouse.events, ("registrations", "softblocks")
        )
        link_reputation.merge(
            "any name",
            registrations.filter(registration_filter),
            softblocks.filter(softblock_filter),
        )
    assert_matches_reference(
        link_reputation.table.read(), awkward_data, "link_reputation_upsert"
    )


@pytest.mark.parametrize("max_keys", [0, 1000])
def test_filtering_sources_for_short_window_preserves_scores(
    spark, small_data, max_keys
):
    settings = Settings(window=timedelta(days=2))
    full_run = ScoringRun.over(spark, small_data, settings)
    filtered_warehouse = FilteredWarehouse(
        spark, small_data, settings.window_start, max_keys
    )
    assert_same_rows(ScoringRun(filtered_warehouse, settings).base, full_run.base)
    filtered_count, total_count = (
        w.events("registrations").distinct().count()
        for w in (filtered_warehouse, full_run.warehouse)
    )
    assert filtered_count < total_count / 2


@pytest.fixture
def two_days(tmp_path):
    """Write sources where users 1 and 2 share a device and user 1 is softblocked as user 2's signup hour ends."""
    return write_sources(
        tmp_path / "source",
        registrations=[
            make_registration(1, "2024-01-29 23:30", device_id="shared"),
            make_registration(2, "2024-01-30 22:00", device_id="shared"),
            make_registration(3, "2024-01-30 23:30"),
        ],
        softblocks=[make_softblock(1, "2024-01-30 23:00")],
    )


def read_logged_scores(spark, output):
    rows = score_log.ScoreLog(Store(spark, output)).read().toArrow().to_pylist()
    return sorted((row["user_id"], row["run_instant"], row["score"]) for row in rows)


THREE_DAY_SETTINGS = Settings(window=timedelta(days=3))
POINT_IN_TIME_SCORES = [
    (1, at("2024-01-30"), 10),
    (2, at("2024-01-30 23:00"), 10),
    (3, at("2024-01-31"), 10),
]


def test_interrupted_backfill_reuses_committed_weeks_and_join_results(
    spark, two_days, output
):
    eight_day_settings = Settings(window=timedelta(days=8))
    with stopping_at_commit(3):
        score_log.hourly_score_backfill(spark, two_days, output, eight_day_settings)
    assert read_logged_scores(spark, output) == POINT_IN_TIME_SCORES[:1]
    first_week_parts = Store(spark, output).parts

    with patch.object(score_log, "hourly_base", None):
        for _ in range(2):
            score_log.hourly_score_backfill(spark, two_days, output, eight_day_settings)
    assert read_logged_scores(spark, output) == POINT_IN_TIME_SCORES
    assert Store(spark, output).parts.items() > first_week_parts.items()
    assert Store(spark, output).version == 2


def test_interrupted_backfill_can_resume_with_smaller_batches(spark, two_days, output):
    with stopping_at_commit(2):
        score_log.hourly_score_backfill(spark, two_days, output, THREE_DAY_SETTINGS)
    with patch.object(score_log, "hourly_base", None):
        score_log.hourly_score_backfill(
            spark, two_days, output, THREE_DAY_SETTINGS, days_per_commit=1
        )
    assert read_logged_scores(spark, output) == POINT_IN_TIME_SCORES


def test_backfill_recomputes_days_when_settings_change(spark, two_days, output):
    score_log.hourly_score_backfill(spark, two_days, output, THREE_DAY_SETTINGS)
    recent_activity_settings = Settings(window=timedelta(days=3), activity_days=5)
    assert score_log.hourly_score_backfill(
        spark, two_days, output, recent_activity_settings
    ).isEmpty()


def test_score_log_overwrites_only_target_hour_or_day(spark, two_days, output):
    score_log.hourly_score_backfill(spark, two_days, output, THREE_DAY_SETTINGS)
    hourly_settings = Settings(run_instant=at("2024-01-30 23:00"))
    for _ in range(2):
        score_log.last_hour_scoring(spark, two_days, output, hourly_settings)
    lookahead_scores = [
        (2, hourly_settings.run_instant, 210),
        (3, hourly_settings.run_instant, 10),
    ]
    assert read_logged_scores(spark, output) == [
        POINT_IN_TIME_SCORES[0],
        *lookahead_scores,
        POINT_IN_TIME_SCORES[2],
    ]

    one_day_settings = Settings(window=timedelta(days=1))
    score_log.hourly_score_backfill(spark, two_days, output, one_day_settings)
    assert read_logged_scores(spark, output) == POINT_IN_TIME_SCORES


def test_backfill_includes_only_full_days():
    settings = Settings(run_instant=at("2024-01-31 12:00"), window=timedelta(days=3))
    assert score_log.get_full_days(settings) == [date(2024, 1, 29), date(2024, 1, 30)]
