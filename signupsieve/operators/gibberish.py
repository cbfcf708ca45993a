"""Score how closely text resembles random typing, from 1 to 100.

Ordinary prose has typical ratios of distinct characters, vowels and words. The more a text
deviates from these three ranges, the higher it scores. Null and empty strings score 0.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    greatest,
    lit,
    log,
    log10,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rint,
    size,
    split,
    when,
)

from signupsieve.functions.ratios import integer_divide

CHUNK_LENGTH = 35
MIN_LAST_CHUNK_LENGTH = 10
VOWELS = "aeiouAEIOU"
# Expected percentage ranges for ordinary prose.
NORMAL_RANGES = {"unique_pct": (45, 50), "vowel_pct": (35, 45), "word_pct": (15, 20)}

# A short remainder is merged into the last chunk. This pattern splits a text in one linear-time
# pass, whereas each substring() call would rescan the UTF-8 text from the start.
_CHUNK_PATTERN = (
    rf"(?s).{{1,{CHUNK_LENGTH}}}+(?:.{{1,{MIN_LAST_CHUNK_LENGTH - 1}}}+\z)?"
)


def _distinct_char_ratio(chunk: Column) -> Column:
    return size(array_distinct(split(chunk, ""))) / F.length(chunk)


def _mean_distinct_char_ratio(text: Column) -> Column:
    chunk_count = integer_divide(
        F.length(text) + (CHUNK_LENGTH - MIN_LAST_CHUNK_LENGTH), CHUNK_LENGTH
    )
    chunks = regexp_extract_all(text, lit(_CHUNK_PATTERN), 0)
    ratio_sum = aggregate(
        chunks, lit(0.0), lambda acc, chunk: acc + _distinct_char_ratio(chunk)
    )
    # Nearly every email address fits in one chunk, where skipping the split halves the run time.
    return when(chunk_count <= 1, _distinct_char_ratio(text)).otherwise(
        ratio_sum / chunk_count
    )


def _vowel_count(text: Column) -> Column:
    # Ten single-byte searches are faster than translate(), which allocates a string per character.
    without_vowels = text
    for vowel in VOWELS:
        without_vowels = replace(without_vowels, lit(vowel))
    return octet_length(text) - octet_length(without_vowels)


@cache
def _percentages(column: str, prefix: str) -> dict[str, Column]:
    """Return the distinct character, vowel and word percentages, keyed by prefixed column name."""
    text = col(column)
    length = F.length(text)
    letter_count = length - regexp_count(text, lit(r"\P{L}"))
    word_count = regexp_count(text, lit(r"[\p{L}\p{N}]+"))
    ratios = {
        "unique_pct": _mean_distinct_char_ratio(text),
        "vowel_pct": _vowel_count(text) / greatest(letter_count, lit(1)),
        "word_pct": word_count / length,
    }
    return {
        prefix + name: when(text != "", ratio * 100) for name, ratio in ratios.items()
    }


def _range_deviation(percentage: Column, low: float, high: float) -> Column:
    """Return how far a percentage falls outside its range, on a log scale from 1 to 100."""
    below = log(float(low), low - percentage)
    above = log(100.0 - high, percentage - high)
    # The logarithm of a non-positive distance is null, and ``greatest`` skips nulls.
    return greatest(100 * below, 100 * above, lit(1))


@cache
def _score(prefix: str) -> Column:
    """Compute the gibberish score from the ``_percentages`` columns with the given prefix."""
    log_deviation_sum = sum(
        log10(_range_deviation(col(prefix + name), low, high))
        for name, (low, high) in NORMAL_RANGES.items()
    )
    has_text = col(prefix + "word_pct").isNotNull()
    return when(has_text, greatest(log_deviation_sum / 6 * 100, lit(1))).otherwise(0)


def with_gibberish(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``unique_pct``, ``vowel_pct``, ``word_pct`` and the unrounded ``gibberish`` score."""
    return df.withColumns(_percentages(text_col, "")).withColumn(
        "gibberish", _score("")
    )


def with_gibberish_scores(df: DataFrame, text_cols: Mapping[str, str]) -> DataFrame:
    """Add an integer score, rounded half to even, for each (output name, text column) pair."""
    percentages: dict[str, Column] = {}
    for name, text_col in text_cols.items():
        percentages |= _percentages(text_col, f"{name}_")
    scores = {name: rint(_score(f"{name}_")).cast("int") for name in text_cols}
    return df.withColumns(percentages).withColumns(scores).drop(*percentages)
