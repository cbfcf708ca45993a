"""Tests for rule volumes, weekly rates and drift adjustments, using synthetic counts."""

from datetime import date, timedelta
from math import inf

import pytest

from signupsieve.scoring import drift
from tests.support import make_df

WEEK_COLUMN = "registration_week"


def make_week_starts(count):
    """Return Sundays with gaps between them, since changes compare weeks present in the data."""
    return [date(2023, 1, 1) + timedelta(weeks=n * n) for n in range(count)]


def counts(spark, **fired):
    num_weeks = len(next(iter(fired.values())))
    flag_counts = dict.fromkeys(drift.MONITORED_FLAGS, [0] * num_weeks) | fired
    return make_df(
        spark,
        **{WEEK_COLUMN: make_week_starts(num_weeks)},
        row_count=[10] * num_weeks,
        **flag_counts,
    )


def collect_weekly_values(df, rule, column):
    return [
        row[column]
        for row in df.filter(f"rule = '{rule}'").orderBy(WEEK_COLUMN).collect()
    ]


def test_volume_change_is_computed_across_flag_boundaries(spark):
    first_flag, second_flag = drift.MONITORED_FLAGS[:2]
    volumes = drift.rule_volumes(
        counts(spark, **{first_flag: [5, 10], second_flag: [20, 0]}), WEEK_COLUMN
    )
    assert collect_weekly_values(volumes, first_flag, "weekly_vol_pct_change") == [
        None,
        1.0,
    ]
    assert collect_weekly_values(volumes, second_flag, "weekly_vol_pct_change") == [
        1.0,
        -1.0,
    ]
    assert collect_weekly_values(
        volumes, second_flag, "prev_weekly_vol_pct_change"
    ) == [None, 1.0]


def test_rate_change_lags_by_one_week(spark):
    rates = drift.weekly_rates(counts(spark, rule_zip=[0, 0, 2, 4, 1, 9]))
    assert collect_weekly_values(rates, "rule_zip", "sb_rate_pct_chg") == [
        None,
        None,
        None,
        inf,
        1.0,
        -0.75,
    ]
    changes = drift.weekly_changes(rates).orderBy(WEEK_COLUMN).collect()
    assert [row.zip_sb_rate_pct_chg for row in changes] == [0, 0, 0, inf, 1.0, -0.75]


def test_weekly_rate_can_be_null_when_using_counts_from_another_rule(spark):
    weekly_counts = counts(
        spark, rule_is_emulator=[8, 10, 7, 0], rule_bot_score_bucket=[2, 0, 1, 0]
    )
    rates = drift.weekly_rates(weekly_counts)
    assert collect_weekly_values(rates, "rule_is_emulator", "sb_rate") == [
        0.5,
        None,
        0.25,
        0.0,
    ]
    assert collect_weekly_values(rates, "rule_is_emulator", "sb_rate_pct_chg") == [
        None,
        None,
        0.0,
        -0.5,
    ]
    own_count_rates = drift.weekly_rates(weekly_counts, own_counts=True)
    assert collect_weekly_values(own_count_rates, "rule_is_emulator", "sb_rate") == [
        0.8,
        1.0,
        0.7,
        0.0,
    ]


def test_pivoted_rates_have_six_columns_per_flag(spark):
    (row,) = drift.pivot_rates(
        drift.weekly_rates(counts(spark, rule_zip=[3]))
    ).collect()
    assert len(row) == 151
    assert (row.zip_0, row.zip_1, row.zip_total, row.zip_1_sb_rate) == (7, 3, 10, 0.3)
    assert (row.classify_handle_score_sb_rate, row.rule_fraud_dev_bot_reg_hr_0) == (
        0.0,
        10,
    )


@pytest.mark.parametrize("changed_flags", [1, 25])
def test_drift_adjustment_applies_to_moderate_increase_and_any_decrease(
    spark, changed_flags
):
    points_by_change = {0.0: 0, 0.005: 0, 0.01: 25, 0.99: 25, 1.5: 0, inf: 0, -0.2: -25}
    changes = dict.fromkeys(drift.CHANGE_COLUMNS, [0.0] * len(points_by_change))
    changes |= dict.fromkeys(
        drift.CHANGE_COLUMNS[:changed_flags], list(points_by_change)
    )
    weeks = make_week_starts(len(points_by_change))
    scores_df = make_df(
        spark,
        **{WEEK_COLUMN: weeks * 2},
        risk_score=[100] * len(weeks) + [None] * len(weeks),
    )
    changes_df = make_df(spark, **{WEEK_COLUMN: weeks}, **changes)
    adjusted = (
        drift.apply_drift_adjustment(scores_df, changes_df)
        .orderBy(WEEK_COLUMN)
        .collect()
    )
    banded_scores = [row.risk_score for row in adjusted if row.layer1_score is not None]
    assert banded_scores == [
        100 + changed_flags * points for points in points_by_change.values()
    ]
    assert [row.risk_score for row in adjusted if row.layer1_score is None] == [
        0
    ] * len(weeks)
