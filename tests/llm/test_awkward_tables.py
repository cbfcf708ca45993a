"""Test every operator on empty tables, nulls, duplicate rows and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from signupsieve.llm import decontamination, urls
from signupsieve.llm.jaccard import JaccardJoin
from signupsieve.llm.language import fit_languages, identify_languages
from signupsieve.llm.main_text import extract_main_text, fit_block_tree
from signupsieve.llm.pieces import load_piece_model
from signupsieve.llm.quality_classifier import fit_neighbours, score_quality
from signupsieve.llm.quality_rules import apply_thresholds, calibrate, with_counts
from signupsieve.llm.tokenizer import encode
from signupsieve.llm.toxicity import fit_toxicity, score_toxicity
from signupsieve.llm.warc import read_warc, write_warc
from signupsieve.sources.scratch import materialize, create_scratch_folder
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import get_physical_plan

# Names the operators use internally. Input columns with these names must pass through unchanged.
INTERNAL_COLUMN_NAMES = (
    """key row row_key id size packed rare blocks cutoffs stratum_key label word words
    seed digest source target count _salt""".split()
)
# Output column names. Input columns with these names are overwritten.
RESULT_COLUMN_NAMES = (
    """score grade lang_pred kept n_words host verdict trust item_id piece_ids
    n_chars""".split()
)


def quality_rules(rows, labels):
    counts_df = with_counts(rows)
    return apply_thresholds(counts_df, calibrate(counts_df, labels))


def round_trip_warc(rows):
    folder = create_scratch_folder(rows.sparkSession, "archives")
    write_warc(rows, folder)
    return read_warc(rows.sparkSession, folder)


def contamination(rows, _):
    return decontamination.flag_contaminated(
        rows, rows.selectExpr("doc_id AS item_id", "text")
    )


# Operators that add columns, keyed by one of their output columns.
ANNOTATORS = {
    "grade": lambda rows, labels: score_toxicity(
        rows, fit_toxicity(rows, labels, "quality")
    ),
    "lang_pred": lambda rows, _: identify_languages(
        rows, fit_languages(rows, load_piece_model())
    ),
    "verdict": lambda rows, _: urls.classify_urls(
        rows, [urls.UrlRule("block", "test")], iterations=2
    ),
    "kept": quality_rules,
    "n_chars": lambda rows, _: extract_main_text(rows, fit_block_tree(rows)),
    "contaminated": contamination,
    "score": lambda rows, labels: score_quality(rows, fit_neighbours(rows, labels)),
    "decodes_back": lambda rows, _: encode(
        rows, load_piece_model(), max_dictionary_bytes=100
    ),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic rows with both document and page columns."""
    edge_cases = [
        (
            None if i == 4 else i % 9,
            text,
            ["en", None][i % 2],
            "http://a.b.c/" if i % 3 else text,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records = edge_cases + [edge_cases[-2]] * 30 + [(None,) * 4]
    df = spark.createDataFrame(
        records, "doc_id INT, text STRING, lang STRING, url STRING"
    )
    colliding_columns = dict.fromkeys(
        INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES, lit("mine")
    )
    extra_columns = {
        "page_id": col("doc_id"),
        "html": col("text"),
        "a.b": lit(1).cast("long"),
    }
    return materialize(df.withColumns(colliding_columns | extra_columns), "awkward")


@pytest.fixture(scope="module")
def labels(spark):
    records = [(i, i % 2) for i in range(12)] + [(1, 0), (2, None), (None, 1)]
    return spark.createDataFrame(records * 2, "doc_id BIGINT, quality INT")


@pytest.mark.parametrize("result", ANNOTATORS)
def test_annotates_every_row_and_preserves_input_columns(
    rows, labels, without_broadcasts, result
):
    output_df = ANNOTATORS[result](rows, labels)
    assert len(set(output_df.columns)) == len(output_df.columns) and set(
        output_df.columns
    ) >= set(rows.columns)
    annotated = output_df.collect()
    assert Counter(row.doc_id for row in annotated) == Counter(
        row.doc_id for row in rows.collect()
    )
    for row in annotated:
        assert row[result] not in (None, "mine")
        assert {row[name] for name in INTERNAL_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize("result", ANNOTATORS)
def test_empty_input_returns_no_rows(rows, labels, result):
    output_df = ANNOTATORS[result](materialize(rows.limit(0), "empty"), labels.limit(0))
    assert output_df.select(result).collect() == []


@pytest.mark.parametrize("limit, records, members", [(0, 0, 0), (100, 42, 8 + 2)])
def test_warc_round_trip_and_jaccard_component_row_counts(
    rows, limit, records, members
):
    assert (
        round_trip_warc(rows.limit(limit)).where("problem IS NULL").count() == records
    )
    assert JaccardJoin(rows.limit(limit)).components().count() == members


@pytest.mark.parametrize(
    "module, result", [(urls, "verdict"), (decontamination, "contaminated")]
)
def test_url_and_decontamination_plans_avoid_python_udfs_and_cross_joins(
    rows, capsys, monkeypatch, module, result
):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df, capsys))
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    monkeypatch.setattr("signupsieve.llm.frames.materialize", materialize_spy)
    materialize_spy(ANNOTATORS[result](rows, None), "result")
    for forbidden_node in (
        "Python",
        "Arrow",
        "Pandas",
        "CartesianProduct",
        "NestedLoop",
    ):
        assert not any(forbidden_node in plan for plan in plans)
