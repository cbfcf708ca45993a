"""Represent devices and IP addresses uniformly as links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from signupsieve.functions.addresses import PLACEHOLDER_ADDRESSES
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.operators.repeats import without_repeats
from signupsieve.operators.windows import with_group_totals

# Composite key of a link. Spark sorts fastest with the highest-cardinality column first.
LINK_KEY = ("link_value", "link_type")
# Placeholder values that clients send when the IP address or device ID is missing.
PLACEHOLDER_LINKS = (*PLACEHOLDER_ADDRESSES, "0000000000000000")


def extract_link_uses(registrations: DataFrame) -> DataFrame:
    """Unpivot each registration into a device row and an IP row, keeping user and timestamp.

    ``link_type`` is ``device`` or ``ip``. Null values are dropped; other values are not normalized.
    """
    return (
        registrations.withColumnsRenamed({"device_id": "device", "ip_address": "ip"})
        .unpivot(
            ["user_id", "event_timestamp"], ["device", "ip"], "link_type", "link_value"
        )
        .filter(col("link_value").isNotNull())
    )


def extract_valid_link_uses(registrations: DataFrame) -> DataFrame:
    """Return the ``extract_link_uses`` rows, excluding ``PLACEHOLDER_LINKS``."""
    return extract_link_uses(registrations).filter(
        ~col("link_value").isin(*PLACEHOLDER_LINKS)
    )


def get_link_members(uses: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return distinct link-user pairs with the link's user count (``users``) and ``hub``.

    The hub is the link's smallest user ID.
    """
    aggregations = {"users": count("*"), "hub": F.min("user_id")}
    pairs = uses.select(*LINK_KEY, "user_id")
    return with_group_totals(
        pairs, LINK_KEY, aggregations, hot=hot_keys, prepare=without_repeats
    )
