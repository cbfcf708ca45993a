"""Expressions for binning scores and lengths into bands."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import ceil, concat, lit, when

from signupsieve.functions.ratios import integer_divide

# Band edges for the final report.
REPORT_EDGES = (-100, -50, *range(0, 200, 25), *range(200, 1051, 50), 2000)


def _ceil_to_multiple(value: Column, step: int) -> Column:
    return (ceil(value / step) * step).cast("int")


def bot_score_bucket(bot_score: Column) -> Column:
    """Bucket the firewall's bot score from 5 to 95 in steps of 5; null or other values give 100."""
    return (
        when(bot_score == 0, 5)
        .when(bot_score.between(1, 95), _ceil_to_multiple(bot_score, 5))
        .otherwise(100)
    )


def handle_length_bin(length: Column) -> Column:
    """Bin handle lengths by upper bound (10, 15 or 20), using 21 if longer and 0 if null."""
    return (
        when(length.isNull(), 0)
        .when(length <= 10, 10)
        .when(length <= 20, _ceil_to_multiple(length, 5))
        .otherwise(21)
    )


def score_band(score: Column) -> Column:
    """Return the upper bound of the score's 25-point band, from -50 to 501.

    Scores from -50 to -26 get a null band and are not adjusted by later scoring layers.
    """
    return (
        when(score > 500, 501)
        .when(score > 0, _ceil_to_multiple(score, 25))
        .when(score >= -25, 0)
        .when(score < -50, -50)
    )


def score_band_name(band: Column) -> Column:
    """Return the label for a ``score_band`` value, such as ``26-50``."""
    return (
        when(band == -50, "lt-50")
        .when(band == 0, "0-n25")
        .when(band == 25, "0-25")
        .when(band == 501, "gt501")
        .otherwise(concat(band - 24, lit("-"), band))
    )


def lower_edge(value: Column, edges: Sequence[int] = REPORT_EDGES) -> Column:
    """Return the lower edge of the value's ``(lower, upper]`` band, or null if out of range."""
    band = when(value <= edges[0], None)
    for lower, upper in pairwise(edges):
        band = band.when(value <= upper, lower)
    return band


def truncate_to_multiple(value: Column, step: int) -> Column:
    """Truncate toward zero to a multiple of ``step``. For example, -7 becomes 0 with step 10."""
    return integer_divide(value.cast("bigint"), step) * step
