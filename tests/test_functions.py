"""Edge-case tests for scalar column expressions. All addresses are synthetic."""

from datetime import date, datetime
from math import inf

import pytest
from pyspark.sql.functions import array, lit

from signupsieve.functions import (
    addresses,
    bands,
    dates,
    mail,
    ratios,
    text,
    user_agent,
)
from tests.support import evaluate_column_function
from tests.tables import at

USER_AGENT = "MarketApp/4.12.0 (build: 41200; iPhone12,1; iOS 14.6; en_US)"

CASES = {
    "readable ids": (
        text.is_user_id,
        dict.fromkeys([" 12 ", "+0012", "-7", "0" * 30 + "1", str(2**63 - 1)], True)
        | dict.fromkeys(
            ["", "12.0", "1e3", "\t12", "12\n", "1 2", "١٢", str(2**63), None], False
        ),
    ),
    "second piece": (
        lambda x: text.piece(x, "; ", 1),
        {"a; b; c": "b", "a; ": "", "; ; ": "", "a;b": None, "": None, None: None},
    ),
    "piece between delimiters that can overlap": (
        lambda x: text.piece(x, "/a/", 1),
        {"/a/a/b": "a/b", "/a/a/a/b": "a", "/a": None},
    ),
    "rest of the text": (
        lambda x: text.substring_after(x, "@"),
        {"😀@b@\nc": "b@\nc", "a@": "", "a": None},
    ),
    "ascii lower case": (text.ascii_lower, {"MÜLL.Example": "mÜll.example"}),
    "handle": (
        mail.handle,
        {"a.B+c-_9@x": "a.B+c-_9", "jöe@x": "j", "@x": None, "\na": None},
    ),
    "domain": (
        mail.domain,
        {"a@b@c": "b@c", "a@b\r\nc": "b\r", "a@\n@c": "c", "a@": ""},
    ),
    "ending": (
        mail.top_level_domain,
        {"a.b@c": ".b@c", "a@b.": ".", "a.b\n": ".b\n", "a": None},
    ),
    "digit runs": (mail.digit_runs, {"ab12cd34@x5": "12,34,5", "a٣@x": "", None: None}),
    "invalid address": (
        lambda x: mail.looks_invalid(x, mail.handle(x), mail.domain(x)),
        dict.fromkeys(
            ["a+b@c.d", "a.b@c", "a@b@c.d", "a..b@c.d", "a.@c.d", "a@.d", "a@b.cm"],
            True,
        )
        | {"a.b@c.com": False, "a@b\n.c": False, None: None},
    ),
    "emulator": (
        user_agent.is_emulator,
        {
            "Equinox": 1,
            "BLUE-stack": 1,
            "blue\nstack": 1,
            "android  studio": 0,
            USER_AGENT: 0,
            None: 0,
        },
    ),
    "bot score bucket": (
        bands.bot_score_bucket,
        {
            0: 5,
            5: 5,
            6: 10,
            91: 95,
            95: 95,
            96: 100,
            -1: 100,
            2**63 - 1: 100,
            None: 100,
        },
    ),
    "handle length": (
        bands.handle_length_bin,
        {1: 10, 10: 10, 11: 15, 16: 20, 20: 20, 21: 21, 900: 21, None: 0},
    ),
    "score band": (
        bands.score_band,
        {
            -55: -50,
            -50: None,
            -30: None,
            -25: 0,
            0: 0,
            5: 25,
            25: 25,
            30: 50,
            500: 500,
            505: 501,
        },
    ),
    "score band name": (
        bands.score_band_name,
        {-50: "lt-50", 0: "0-n25", 25: "0-25", 50: "26-50", 501: "gt501", None: None},
    ),
    "report band": (
        bands.lower_edge,
        {
            -100: None,
            -50: -100,
            0: -50,
            25: 0,
            201: 200,
            1050: 1000,
            2000: 1050,
            2001: None,
        },
    ),
    "steps toward zero": (
        lambda x: bands.truncate_to_multiple(x, 10),
        {-17: -10, -7: 0, 17: 10, None: None},
    ),
    "change from zero": (
        lambda x: ratios.relative_change(x, lit(0)),
        {0: None, 3: inf, None: None},
    ),
    "change from four": (
        lambda x: ratios.relative_change(x, lit(4)),
        {0: -1.0, 6: 0.5},
    ),
    "week": (
        dates.week_start,
        {date(2024, 1, 7): date(2024, 1, 7), date(2024, 1, 6): date(2023, 12, 31)},
    ),
    "utc day": (
        dates.utc_day,
        {
            at("2024-01-06 23:59:59.999999"): date(2024, 1, 6),
            at("1969-12-31 23:59:59.999999"): date(1969, 12, 31),
        },
    ),
    "utc hour": (
        dates.utc_hour,
        {at("2024-01-06 00:00"): 0, at("1969-12-31 23:30"): 23},
    ),
    "end of hour": (
        dates.end_of_hour,
        {at("2024-01-06 23:00"): at("2024-01-07 00:00")},
    ),
    "cleaned address": (
        addresses.cleaned,
        dict.fromkeys([None, " ", "nan", "NaN"], "0.0.0.0")
        | {"": "", "banana": "banana"},
    ),
    "address number": (
        addresses.ipv4_number,
        {"0.0.1.010": 266, "255.255.255.255": 2**32 - 1}
        | dict.fromkeys(["1.2.3.256", "1.2.3", "1.2.3.4\n", "0001.2.3.4", "::1"]),
    ),
    "network": (
        addresses.is_ipv4_network,
        {"1.2.3.4": True, "1.2.3.4/08": True, "1.2.3.4/33": False, "1.2.3.4/": False},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    expression, expected = CASES[case]
    assert (
        dict(zip(expected, evaluate_column_function(spark, expression, list(expected))))
        == expected
    )


def test_user_agent_fields_are_null_without_app_token(spark):
    def parse_fields(user_agent_col):
        return array(
            *user_agent.parse_client_fields(user_agent_col, "MarketApp/").values()
        )

    assert evaluate_column_function(
        spark, parse_fields, [USER_AGENT, "Mozilla/5.0 (X11)"]
    ) == [
        ["4.12.0", "41200", "iPhone12,1", "12.1", "iOS 14.6", "iOS", "14.6", "en_US"],
        [None] * 8,
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        dates.timestamp_literal(datetime(2024, 1, 1))
