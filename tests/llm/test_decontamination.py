"""Test that spaced seeds find every qualifying benchmark overlap, with no false positives."""

from itertools import combinations

import pytest

from signupsieve.llm import decontamination, queries
from signupsieve.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    random_words,
)
from tests.support import assert_matches_reference

BENCHMARK_ITEM = [f"item{i}" for i in range(30)]


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_tolerates_at_most_two_substitutions_at_any_position(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        ["other" if i in positions else BENCHMARK_ITEM[5 + i] for i in range(13)]
        for positions in substitutions
    ]
    rows = collect_sorted(
        flag_contaminated(
            make_documents(spark, texts), make_benchmark(spark, [BENCHMARK_ITEM])
        )
    )
    expected = [
        13 - len(positions) if len(positions) <= 2 else 0 for positions in substitutions
    ]
    assert [row.matched_words for row in rows] == expected


def test_locates_passage_at_any_offset_in_long_text(spark):
    starts = [0, 1, *range(240, 260), 200_000]
    passage = ", ".join(BENCHMARK_ITEM[4:15]).upper().split()
    docs = make_documents(
        spark,
        [
            random_words(0, start) + passage + random_words(1, start % 2)
            for start in starts
        ],
    )
    overlaps = find_benchmark_overlaps(docs, make_benchmark(spark, [BENCHMARK_ITEM]))
    overlaps = overlaps.select("doc_id", "first_word", "last_word", "item_first_word")
    assert collect_sorted(overlaps) == [
        (doc_id, start, start + 10, 4) for doc_id, start in enumerate(starts)
    ]


def test_short_items_match_only_in_full_at_any_offset(spark):
    items = [[f"short{length}word{i}" for i in range(length)] for length in range(12)]
    cases = [(length, start) for length in range(1, 12) for start in (0, 1, 253, 256)]
    exact_matches = [
        random_words(0, start) + items[length] + random_words(1, start % 2)
        for length, start in cases
    ]
    near_misses = [item[:-1] + ["other"] for item in items]
    overlaps = find_benchmark_overlaps(
        make_documents(spark, exact_matches + near_misses), make_benchmark(spark, items)
    )
    overlaps = overlaps.select("doc_id", "item_id", "first_word", "matched_words")
    assert collect_sorted(overlaps) == [
        (doc_id, length, start, length) for doc_id, (length, start) in enumerate(cases)
    ]


def test_repetitive_texts_match_brute_force_alignment(
    spark, without_broadcasts, monkeypatch, tmp_path
):
    monkeypatch.setattr(decontamination, "FILTER_CELLS", 2)
    texts = [
        random_words(i, i % 50, vocabulary=2) for i in range(100)
    ] + EDGE_CASE_TEXTS
    items = [random_words(-length, length, vocabulary=2) for length in range(6, 17)] + [
        None,
        "",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark(spark, items + items[:4]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    flagged = queries.benchmark_contamination(spark, str(tmp_path))
    assert_matches_reference(flagged, tmp_path, "benchmark_contamination")
    assert 20 < flagged.filter("contaminated").count() < 90


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    contaminated_text = " ".join(BENCHMARK_ITEM)
    clean_rows = [(None, "clean"), (1, "clean"), (2, None), (2, None)]
    docs = spark.createDataFrame(
        [
            *clean_rows,
            (None, contaminated_text),
            (1, contaminated_text),
            (1, contaminated_text),
        ],
        DOCUMENTS_SCHEMA,
    )
    items = spark.createDataFrame(
        [(None, contaminated_text)], "item_id BIGINT, text STRING"
    )
    assert collect_sorted(drop_contaminated(docs, items)) == clean_rows


@pytest.mark.parametrize(
    "lossy", [{"masks": ("111111",)}, {"substitutions": 3}, {"min_item_words": 6}]
)
def test_rejects_masks_that_could_miss_an_overlap(lossy):
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(**lossy)


def test_benchmark_contamination_matches_reference(spark, small_data):
    flagged = queries.benchmark_contamination(spark, small_data)
    assert_matches_reference(flagged, small_data, "benchmark_contamination")
    assert not flagged.filter("contaminated").isEmpty()
