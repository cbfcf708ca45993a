"""Semi-join filtering of large tables by the keys of a small one, ahead of any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from signupsieve.sources.scratch import materialize

# Maximum number of key hashes to broadcast, at eight bytes each.
MAX_FILTER_KEYS = 5_000_000


class KeyFilter:
    """A semi-join filter on 64-bit key hashes, broadcast if there are at most ``max_keys``.

    There are no false negatives, but hash collisions can cause false positives, so correctness
    must not depend on the filter.
    """

    def __init__(
        self, df: DataFrame, key_hash: Column, max_keys: int = MAX_FILTER_KEYS
    ):
        hashes = materialize(df.select(key_hash.alias("_wanted")).distinct(), "keys")
        self._hashes = broadcast(hashes) if hashes.count() <= max_keys else hashes

    def narrow(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key hash is in the filter."""
        return df.join(self._hashes, key_hash == col("_wanted"), "left_semi")
