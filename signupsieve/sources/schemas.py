"""Declared schemas of the raw tables.

No table has a primary key: rows may be duplicated, and any value outside ``rule_lists`` may be null.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import StructType

SCHEMAS = {
    "registrations": """
        header STRUCT<user_id: BIGINT, user_agent: STRING, origin: STRING, ip_address: STRING,
                      firewall_bot_score: BIGINT, device_id: STRING>,
        event_timestamp TIMESTAMP_LTZ, first_name STRING, signup_method STRING,
        email_verified BOOLEAN, username STRING, email STRING""",
    "logins": """
        header STRUCT<user_id: BIGINT, ip_address: STRING>, login_source STRING, action STRING,
        device_is_blacklisted BOOLEAN, ou_captcha_session_id STRING,
        event_timestamp TIMESTAMP_LTZ""",
    "profile_pics": "header STRUCT<user_id: BIGINT>, event_timestamp TIMESTAMP_LTZ",
    "softblocks": """
        header STRUCT<user_id: BIGINT>, event_timestamp TIMESTAMP_LTZ,
        user_softblock_change_type STRING""",
    "flags": """
        header STRUCT<user_id: BIGINT>, event_timestamp TIMESTAMP_LTZ, flag_type STRING,
        change_type STRING""",
    "active_metrics": "user_id STRING, metric_name STRING, activity_date_pacific_time DATE",
    "user_zip": "user_id STRING, geoid10 STRING",
    "zip_state": "zip STRING, state_name STRING",
    "domain_list": "domain STRING",
    "rule_lists": "list_name STRING, entry STRING",
    "ip_blocklist": "network STRING, feed STRING",
    "documents": "doc_id BIGINT, text STRING",
}

EVENT_TABLES = ("registrations", "logins", "profile_pics", "softblocks", "flags")
RAW_SOURCES = (*EVENT_TABLES, "active_metrics", "user_zip", "zip_state", "domain_list")
SCORING_SOURCES = (*RAW_SOURCES, "rule_lists")

# (stored, declared) type pairs that the Parquet reader converts losslessly.
_COMPATIBLE_TYPES = {("int", "bigint"), ("timestamp_ntz", "timestamp")}


class SourceSchemaError(ValueError):
    """A source table is missing, lacks a declared column or has an incompatible column type."""


def find_schema_mismatches(
    expected_schema: StructType, actual_schema: StructType, prefix: str = ""
) -> Iterator[str]:
    """Yield a message for each missing or mistyped column. Extra columns are ignored."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    for field in expected_schema:
        name = prefix + field.name
        expected = field.dataType
        actual = actual_types.get(field.name)
        if actual is None:
            yield f"column {name} is missing"
        elif isinstance(expected, StructType) and isinstance(actual, StructType):
            yield from find_schema_mismatches(expected, actual, f"{name}.")
        elif (
            actual != expected
            and (actual.simpleString(), expected.simpleString())
            not in _COMPATIBLE_TYPES
        ):
            yield f"column {name} is {actual.simpleString()}, not {expected.simpleString()}"
