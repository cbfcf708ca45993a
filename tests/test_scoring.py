"""Tests for scoring rules, edge cases and first-layer scores, using one registration per case."""

import re
from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from signupsieve import ScoringRun, Settings, Warehouse
from signupsieve.scoring import queries
from signupsieve.scoring.as_of_hour import hourly_base
from signupsieve.scoring.catalogue import RULES
from signupsieve.scoring.drift import SCORED_COLUMNS
from signupsieve.scoring.lists import RuleLists
from signupsieve.scoring.rules import RULE_SCORE_COLUMNS
from tests.support import (
    NO_AQE_CONF,
    make_df,
    largest_partition_fraction,
    get_physical_plan,
    session_settings,
    get_shuffle_row_counts,
)
from tests.tables import (
    make_activity,
    add_file,
    make_event,
    make_rule_lists,
    make_login,
    make_registration,
    make_softblock,
    write_sources,
)

NOON = "2024-01-10 12:00"
EVENING = "2024-01-10 18:00"
BLOCKED_IDENTIFIERS = {"device_id": "tainted", "ip_address": "192.0.2.1"}

# Rules in slot order, with the weights that existing score thresholds depend on.
WEIGHTS = {
    "prev_blocked_email_handle": 200,
    "uncommon_domain": 10,
    "disposable_domain": 100,
    "bot_score_bucket": -25,
    "is_emulator": 25,
    "origin": 50,
    "likely_invalid_email": 100,
    "zip": 100,
    "signup_method": 10,
    "registration_hour": 10,
    "email_nums": 100,
    "count_email_nums": 200,
    "state_name": -50,
    "emails_are_bouncing": 200,
    "is_fraud_device_id": 200,
    "is_fraud_ip_address": 200,
    "fraud_ip_reg_hour": -200,
    "state_name_reg_hour": -200,
    "origin_fraud_ip": -50,
    "risky_first_name": 50,
    "fraud_dev_bot_reg_hr": 100,
    "device_linked_ge_15_accts": 200,
}

# One user per case: (registration field overrides, rules expected to trigger).
CASES = {
    "harmless": ({}, ""),
    "blocked": (
        {**BLOCKED_IDENTIFIERS, "email": "tala.mertal@else.example"},
        "prev_blocked_email_handle is_fraud_device_id is_fraud_ip_address",
    ),
    "failed phone check": ({}, ""),
    "uncommon": ({"username": "tala.mertal@firm.example"}, "uncommon_domain"),
    "unlisted": ({"username": "tala.mertal@unknown.co"}, ""),
    "disposable": (
        {"username": "tala.mertal@drop.invalid"},
        "uncommon_domain disposable_domain",
    ),
    "no bot score": ({"firewall_bot_score": None}, "bot_score_bucket"),
    "emulator": ({"user_agent": "Nox"}, "is_emulator"),
    "web": ({"origin": "WEB_mobile"}, "origin"),
    "alias": ({"username": "tala+mertal@mail.example"}, "likely_invalid_email"),
    "risky zip": ({}, "zip"),
    "by mail": ({"signup_method": "email"}, "signup_method"),
    "evening": ({"when": EVENING}, "registration_hour"),
    "risky digits": ({"email": "a76b56@x"}, "email_nums"),
    "many digits": ({"email": "a12b345@x"}, "count_email_nums"),
    "safe state": ({"username": "xkqzvwpt3@mail.example"}, "state_name"),
    "bouncing": ({}, "emails_are_bouncing"),
    "human at noon": ({"when": NOON, "firewall_bot_score": 61}, "fraud_ip_reg_hour"),
    "state at noon": ({"when": NOON}, "state_name_reg_hour"),
    "iphone": ({"origin": "iPhone"}, "origin_fraud_ip"),
    "tainted iphone": (
        {"origin": "iPhone", "ip_address": "192.0.2.1"},
        "is_fraud_ip_address",
    ),
    "tainted web": (
        {"origin": "web", "ip_address": "192.0.2.1"},
        "origin is_fraud_ip_address",
    ),
    "risky name": ({"first_name": "Zed"}, "risky_first_name"),
    "disguised": (
        {
            "when": NOON,
            "device_id": "tainted",
            "firewall_bot_score": 61,
            "signup_method": "email",
        },
        "signup_method is_fraud_device_id fraud_ip_reg_hour state_name_reg_hour"
        " fraud_dev_bot_reg_hr",
    ),
    "fifteenth": ({"device_id": "crowded"}, "device_linked_ge_15_accts"),
    "fourteenth": ({"device_id": "busy"}, ""),
    "gibberish": ({"username": "xkqzvwpt3@mail.example"}, ""),
    "one letter": ({"username": "a@mail.example"}, ""),
    "blank": ({"username": None, "device_id": None, "ip_address": None}, ""),
}
USER_ID_BY_CASE = {case: user_id for user_id, case in enumerate(CASES)}
TWO_HOMES, INACTIVE, TOO_EARLY = 100, 101, 102


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    zips = {"risky zip": "1", "safe state": "2", "state at noon": "3", "disguised": "3"}
    past_date = "2023-01-01"
    return write_sources(
        tmp_path_factory.mktemp("cases"),
        registrations=[
            *(
                make_registration(USER_ID_BY_CASE[case], **overrides)
                for case, (overrides, _) in CASES.items()
            ),
            make_registration(USER_ID_BY_CASE["harmless"]),
            make_registration(
                USER_ID_BY_CASE["web"], "2024-01-10 03:59", origin="WEB_mobile"
            ),
            *(
                make_registration(200 + n, past_date, device_id="crowded")
                for n in range(14)
            ),
            *(
                make_registration(200 + n, past_date, device_id="busy")
                for n in range(13)
            ),
            make_registration(TWO_HOMES, "2023-11-02"),
            make_registration(INACTIVE),
            make_registration(TOO_EARLY, "2023-11-01 23:59:59.999999"),
        ],
        active_metrics=[
            *(
                make_activity(user_id, date(2023, 1, 31))
                for user_id in [*USER_ID_BY_CASE.values(), TWO_HOMES, TOO_EARLY]
            ),
            make_activity(INACTIVE, date(2023, 1, 30)),
        ],
        softblocks=[make_softblock(USER_ID_BY_CASE["blocked"])],
        flags=[
            make_event(
                USER_ID_BY_CASE["bouncing"],
                past_date,
                flag_type="bouncing_email",
                change_type="removed",
            ),
            make_event(
                USER_ID_BY_CASE["failed phone check"],
                past_date,
                flag_type="restrict_all_access_phone_verify",
                change_type="Added",
            ),
        ],
        logins=[
            make_login(
                USER_ID_BY_CASE["harmless"], EVENING, device_is_blacklisted=True
            ),
            make_login(USER_ID_BY_CASE["harmless"], NOON, device_is_blacklisted=False),
        ],
        profile_pics=[make_event(USER_ID_BY_CASE["harmless"], "2024-01-10 03:00")] * 2
        + [make_event(USER_ID_BY_CASE["emulator"], "2024-01-10 03:00:00.000001")],
        user_zip=[
            {"user_id": str(USER_ID_BY_CASE[case]), "geoid10": code}
            for case, code in zips.items()
        ]
        + [{"user_id": str(TWO_HOMES), "geoid10": code} for code in "1289"],
        zip_state=[
            {"zip": code, "state_name": state} for code, state in zip("123", "ABC")
        ],
        domain_list=[
            {"domain": name}
            for name in ("mail.example", "firm.example", "drop.invalid")
        ],
        rule_lists=make_rule_lists(
            common_domain=["mail.example"],
            disposable_domain=["drop.invalid", "unknown.co"],
            risky_zip=["1"],
            risky_email_nums=["76,56"],
            risky_first_name=["Zed"],
            low_risk_state=["B"],
            hour_state=["C"],
            low_risk_combo=["," * 5 + "origin" + "," * 10 + "is_fraud_ip_address,"],
        ),
    )


@pytest.fixture(scope="module")
def rows(spark, cases):
    return ScoringRun.over(spark, cases).first_layer.collect()


def index_by_case(rows):
    rows_by_case = {
        case: [row for row in rows if row.user_id == USER_ID_BY_CASE[case]]
        for case in CASES
    }
    assert all(len(matches) == 1 for matches in rows_by_case.values())
    return {case: matches[0] for case, matches in rows_by_case.items()}


@pytest.fixture(scope="module")
def scored(rows):
    return index_by_case(rows)


@pytest.fixture(scope="module")
def repaired(spark, cases):
    settings = replace(Settings(), combo_slots=16, repair_bounce_flag=True)
    return index_by_case(ScoringRun.over(spark, cases, settings).scores.collect())


@pytest.mark.parametrize("case", CASES)
def test_signature_and_score_match_triggered_rules(scored, case):
    expected_rules = CASES[case][1].split()
    slots = [name if name in expected_rules else "" for name in WEIGHTS]
    assert scored[case].rules_triggered == ",".join(slots) + ","
    assert scored[case].score == sum(WEIGHTS[name] for name in expected_rules)


def test_cases_cover_all_rules():
    covered_rules = {
        name for _, rule_names in CASES.values() for name in rule_names.split()
    }
    assert covered_rules == {rule.name for rule in RULES}


def test_published_table_column_counts_are_stable():
    assert (len(set(RULE_SCORE_COLUMNS)), len(set(SCORED_COLUMNS))) == (81, 111)


def test_only_active_users_in_window_are_scored_once_per_location(rows):
    user_zips = [(row.user_id, row.zip) for row in rows if row.user_id >= TWO_HOMES]
    assert sorted(user_zips, key=str) == [
        (TWO_HOMES, "1"),
        (TWO_HOMES, "2"),
        (TWO_HOMES, None),
    ]


def test_profile_pic_and_latest_login_features(scored):
    assert (
        scored["harmless"].added_profile_pic,
        scored["emulator"].added_profile_pic,
    ) == (1, 0)
    assert scored["harmless"].device_is_blacklisted is True


def test_failed_phone_verification_sets_label_without_flagging_device(scored):
    row = scored["failed phone check"]
    assert (row.is_softblocked, row.is_fraud_device_id) == ("softblocked", 0)


def test_unlisted_email_domain_is_null(scored):
    assert scored["unlisted"].email_domain is None


def test_rule_flags_match_tags_by_prefix(scored):
    assert (scored["iphone"].rule_origin, scored["state at noon"].rule_state_name) == (
        1,
        1,
    )
    assert scored["many digits"].rule_email_nums == 0


def test_last_two_rules_are_tagged_without_prefix(scored):
    assert (
        scored["fifteenth"].risk_rules_triggered
        == "," * 22 + "device_linked_ge_15_accts,"
    )


def test_bounce_flag_is_set_only_when_repair_is_enabled(scored, repaired):
    assert scored["bouncing"].rule_emails_are_bouncing == 0
    assert repaired["bouncing"].rule_emails_are_bouncing == 1


def test_low_risk_combos_require_matching_slot_count(scored, repaired):
    def get_score_fields(row):
        return (
            row.rule_low_risk_rules_triggered,
            row.final_score,
            row.risk_scores,
            row.score_bin,
        )

    assert get_score_fields(scored["tainted web"]) == (0, 0, 250, "226-250")
    assert get_score_fields(repaired["tainted web"]) == (1, 50, 200, "226-250")


def test_gibberish_handle_increases_risk_score_unless_handle_score_is_100(scored):
    assert (
        scored["gibberish"].classify_handle_score,
        scored["gibberish"].risk_score,
    ) == (95, 75)
    assert (
        scored["gibberish"].risk_rules_triggered == "," * 23 + ", classify_handle_score"
    )
    assert (
        scored["one letter"].classify_handle_score,
        scored["one letter"].risk_score,
    ) == (100, 0)


def test_first_layer_risk_score_is_null_when_no_band_matches(scored):
    row = scored["safe state"]
    assert (row.score, row.classify_handle_score_rule, row.risk_score) == (-50, 1, None)


def test_fraud_device_with_low_risk_signals_increases_risk_score(scored):
    row = scored["disguised"]
    assert (row.score, row.rule_signup_state_dev_ip_hour, row.risk_score) == (
        -90,
        1,
        50,
    )


def test_nulls_are_filled_before_gibberish_scoring(scored):
    row = scored["blank"]
    assert (row.email, row.ip_address, row.length_email_handle) == (
        "None",
        "0.0.0.0",
        0,
    )
    assert row.classify_email_score > 0 and row.classify_handle_score == 0
    assert row.count_accounts is None


@pytest.mark.parametrize("max_inline", [0, 100])
def test_rule_lists_handle_special_characters_and_empty_lists(spark, max_inline):
    # Include synthetic entries that resemble SQL injection and variable substitution.
    entries = [
        "",
        "plain",
        "O'Neil",
        "') OR true --",
        "back\\n",
        "${env:HOME}",
        "Zoë\n😀",
    ]
    rule_lists = RuleLists(
        make_df(spark, list_name=["odd"] * len(entries), entry=entries), max_inline
    )
    flagged_df = rule_lists.mark(
        make_df(spark, x=[*entries, "other", None]), odd="x", empty="x"
    )
    expected = {(value, value in entries, False) for value in [*entries, "other", None]}
    assert set(flagged_df.select("x", "in_odd", "in_empty").collect()) == expected


def test_cached_base_is_reused_until_sources_or_windows_change(spark, tmp_path):
    source = write_sources(
        tmp_path / "in", registrations=[make_registration(1, first_name="Zed")]
    )
    cache_settings = Settings(base_dir=str(tmp_path / "base"))

    def collect_scores(settings):
        return [
            row.score for row in queries.rule_scores(spark, source, settings).collect()
        ]

    assert collect_scores(cache_settings) == [0]
    add_file(source, "rule_lists", make_rule_lists(risky_first_name=["Zed"]))
    with patch.object(ScoringRun, "knowledge", None):
        assert collect_scores(cache_settings) == [50]
    assert collect_scores(replace(cache_settings, window=timedelta(days=1))) == []
    add_file(source, "softblocks", [make_softblock(1)])
    assert collect_scores(cache_settings) == [450]


def test_scoring_prunes_scans_and_avoids_python_udfs(
    spark, awkward_data, as_on_a_cluster, capsys
):
    plan = get_physical_plan(
        ScoringRun.over(spark, awkward_data).first_layer.select("risk_score"), capsys
    )
    assert "logins.parquet" not in plan
    assert "GreaterThanOrEqual(event_timestamp" in plan
    header_schema = "header:struct<user_id:bigint,ip_address:string,device_id:string>"
    assert f"struct<{header_schema},event_timestamp:timestamp,email:string>" in plan
    assert "Python" not in plan


def test_history_is_combined_with_softblocks_in_one_shuffle(spark, small_data, capsys):
    with session_settings(
        spark, NO_AQE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = get_physical_plan(queries.rule_scores(spark, small_data), capsys)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= 15
    assert len(re.findall(r"Location: .*registrations", plan)) == 3


def backfilled_base(spark, source):
    return hourly_base(Warehouse(spark, source), [date(2024, 1, 10)], Settings())


@pytest.mark.parametrize("query", [queries.registration_base, backfilled_base])
def test_many_handles_per_user_cause_no_skew_or_row_explosion(
    spark, as_on_a_cluster, tmp_path, query
):
    history = [
        make_registration(1, "2022-11-01", email=f"old{n}@mail.example")
        for n in range(20_000)
    ]
    signups = [*history, *[make_registration(1)] * 50, make_registration(2)]
    source = write_sources(
        tmp_path, registrations=signups, softblocks=[make_softblock(1, "2023-01-01")]
    )
    with session_settings(spark, NO_AQE_CONF):
        base_df = query(spark, source)
        assert len(base_df.collect()) == 20_002
        assert max(get_shuffle_row_counts(base_df)) < 25_000
        assert largest_partition_fraction(base_df) < 0.25


@pytest.mark.parametrize(
    "query",
    [
        queries.registration_base,
        queries.rule_scores,
        queries.combo_override,
        queries.rule_scoring_job,
        queries.layer1_scores,
        lambda spark, source: ScoringRun.over(spark, source).compact_first_layer,
        lambda spark, source: ScoringRun.over(spark, source).flag_counts(
            "registration_week"
        ),
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, awkward_data, as_on_a_cluster, capsys, query
):
    with session_settings(spark, NO_AQE_CONF):
        query(spark, awkward_data).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
