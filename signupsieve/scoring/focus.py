"""Pre-filter history to the rows needed to score a short window of sign-ups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, xxhash64

from signupsieve.functions import dates
from signupsieve.functions.text import parse_user_id
from signupsieve.operators.key_filter import MAX_FILTER_KEYS, KeyFilter
from signupsieve.sources.scratch import materialize
from signupsieve.sources.warehouse import Warehouse, filter_valid_events

_FILTER_KEYS = ("user_id", "device_id", "ip_address")


class FilteredWarehouse(Warehouse):
    """A warehouse filtered to the users, devices and IPs with a sign-up at or after ``since``.

    Those sign-ups get the same scores as on the full tables, but the lookups shuffle far less data.
    A registration appears once per matching key; these duplicates do not affect any lookup. Up to
    ``max_keys`` keys are broadcast, and larger key sets fall back to a join.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        since: datetime,
        max_keys: int = MAX_FILTER_KEYS,
    ):
        super().__init__(spark, data_dir)
        history = filter_valid_events(super().table("registrations"))
        key_hash = col("key_hash")
        keyed_df = history.withColumn(
            "key_hash", explode(array(*map(xxhash64, _FILTER_KEYS)))
        )
        recent_df = keyed_df.filter(
            col("event_timestamp") >= dates.timestamp_literal(since)
        )
        key_filter = KeyFilter(recent_df, key_hash, max_keys)

        filtered_history = key_filter.narrow(keyed_df, key_hash).drop("key_hash")
        self._focused = {
            "registrations": materialize(filtered_history, "focused-history")
        }
        user_hash = xxhash64(parse_user_id(col("user_id")))
        for name in ("active_metrics", "user_zip"):
            self._focused[name] = key_filter.narrow(super().table(name), user_hash)

    def table(self, name: str) -> DataFrame:
        """Return the filtered table if there is one, otherwise the full table."""
        return self._focused[name] if name in self._focused else super().table(name)
