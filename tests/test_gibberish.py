"""Tests for gibberish scoring on synthetic strings."""

import pytest

from signupsieve.operators.gibberish import with_gibberish, with_gibberish_scores
from tests.support import make_df


def compute_gibberish_metrics(spark, *texts):
    return with_gibberish(make_df(spark, text=list(texts)), "text").collect()


def test_integer_gibberish_scores(spark):
    expected = {"xkqzvwpt3": 95, "jo": 92, "user12": 60, "a": 100, "": 0, None: 0}
    scored_df = with_gibberish_scores(
        make_df(spark, text=list(expected)), {"score": "text"}
    )
    assert dict(scored_df.collect()) == expected


@pytest.mark.parametrize("character", ["x", "😀", "\n"])
def test_last_chunk_under_ten_characters_merges_into_previous_chunk(spark, character):
    chunk_lengths = [
        [9],
        [35],
        [36],
        [44],
        [35, 10],
        [35, 35],
        [35, 44],
        [35, 35, 10],
        [35] * 3000 + [40],
    ]
    rows = compute_gibberish_metrics(
        spark, *(character * sum(lengths) for lengths in chunk_lengths)
    )
    expected = [
        sum(100 / length for length in lengths) / len(lengths)
        for lengths in chunk_lengths
    ]
    assert [row.unique_pct for row in rows] == pytest.approx(expected)


def test_counts_unicode_letters_but_only_ascii_vowels(spark):
    mixed_row, digits_row = compute_gibberish_metrics(spark, "aéЖx_½ 7!!", "1234")
    assert (mixed_row.vowel_pct, mixed_row.word_pct) == pytest.approx((25, 30))
    assert digits_row.vowel_pct == 0


def test_text_within_all_normal_ranges_scores_one(spark):
    (row,) = compute_gibberish_metrics(spark, "tala mert tala merta")
    assert (row.vowel_pct, row.word_pct) == pytest.approx((700 / 17, 20))
    (row,) = compute_gibberish_metrics(spark, "tala mers tola merta")
    assert (row.unique_pct, row.gibberish) == pytest.approx((45, 1))


def test_null_and_empty_text_have_null_percentages(spark):
    assert [row[1:] for row in compute_gibberish_metrics(spark, "", None)] == [
        (None, None, None, 0.0)
    ] * 2
