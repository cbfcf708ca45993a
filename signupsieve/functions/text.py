"""Lenient string parsing helpers. Malformed input yields null instead of failing the job."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    instr,
    length,
    lit,
    split,
    substr,
    substring_index,
    translate,
    when,
)


def is_user_id(text: Column) -> Column:
    """Check for a valid 64-bit ID, allowing surrounding spaces, a sign and leading zeros."""
    return text.rlike(r"\A *[+-]?[0-9]+ *\z") & parse_user_id(text).isNotNull()


def parse_user_id(text: Column) -> Column:
    """Parse a user ID from a string that is assumed to pass ``is_user_id``."""
    return text.try_cast("bigint")


def length_or_zero(text: Column) -> Column:
    """Return the number of characters, or 0 for null."""
    return coalesce(length(text), lit(0))


def piece(text: Column, delimiter: str, index: int) -> Column:
    """Split on ``delimiter`` and return the part at zero-based ``index``, or null if out of range.

    ``split`` compiles a regex for every row. ``substring_index`` only compares bytes, and gives
    the same result unless occurrences of the delimiter can overlap.
    """
    if any(
        delimiter.startswith(delimiter[start:]) for start in range(1, len(delimiter))
    ):
        return get(split(text, re.escape(delimiter)), index)
    prefix = substring_index(text, delimiter, index + 1)
    if index == 0:
        return prefix
    has_part = substring_index(text, delimiter, index) != text
    return when(has_part, substring_index(prefix, delimiter, -1))


def substring_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first delimiter, or null if the delimiter is not found."""
    start = instr(text, delimiter) + len(delimiter)
    return when(text.contains(delimiter), substr(text, start))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
