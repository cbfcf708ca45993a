"""Fields of an app's user agent: ``App/7.1.0 (build: 62100; iPhone12,1; iOS 14.6; en_US)``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, replace

from signupsieve.functions.conditions import any_of, flag
from signupsieve.functions.text import piece

# Android emulators. When matching, each space stands for zero or one arbitrary character.
EMULATOR_NAMES = ("blue stack", "nox", "memu", "android studio")


def parse_client_fields(agent: Column, app_token: str) -> dict[str, Column]:
    """Parse the app, device, OS and language fields, keyed by name. Missing fields are null."""
    app_part = piece(agent, app_token, 1)
    device, os_part, locale = (piece(app_part, "; ", index) for index in (1, 2, 3))
    return {
        "app_version": piece(app_part, " ", 0),
        "app_build": piece(piece(agent, "build: ", 1), ";", 0),
        "device_type": device,
        "iphone_type": replace(piece(device, "iPhone", 1), lit(","), lit(".")),
        "os": os_part,
        "os_type": piece(os_part, " ", 0),
        "os_version": piece(os_part, " ", 1),
        "lang": piece(locale, ")", 0),
    }


def extract_product(agent: Column) -> Column:
    """Extract the text before the first opening parenthesis."""
    return piece(agent, "(", 0)


def is_emulator(agent: Column) -> Column:
    """Return 1 if the user agent contains a known emulator name, otherwise 0.

    A substring check on the name's last word short-circuits the slower regex for nearly all rows.
    """
    agent_lower = lower(agent)
    return flag(
        any_of(
            agent_lower.contains(words[-1])
            & agent_lower.rlike("(?s)" + ".?".join(words))
            for words in map(str.split, EMULATOR_NAMES)
        )
    )
