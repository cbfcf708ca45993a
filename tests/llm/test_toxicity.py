"""Tests for ordinal regression: parameter recovery, held-out accuracy and degenerate labels."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from signupsieve.llm import queries, toxicity
from signupsieve.llm.frames import read_table
from signupsieve.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    random_words,
)
from tests.support import make_df

# Synthetic insults, indexed by toxicity grade.
INSULTS = [[], ["grumbix"], ["vexmurk"], ["zorkhag"]]


@pytest.fixture(scope="module")
def graded(spark):
    grades = random.Random(0).choices(range(4), [5, 1, 1, 1], k=600)
    docs = make_documents(
        spark, [random_words(n, 30) + INSULTS[grade] for n, grade in enumerate(grades)]
    )
    return (
        docs,
        grades,
        fit_toxicity(docs, make_df(spark, doc_id=range(400), grade=grades[:400])),
    )


def test_predicts_held_out_grades_with_shared_weights(graded):
    docs, grades, model = graded
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    for row, grade in zip(
        collect_sorted(score_toxicity(docs, model))[400:], grades[400:]
    ):
        assert (row.grade, row.is_toxic) == (grade, grade > 0)
        assert row.expected_severity == pytest.approx(grade, abs=0.3)


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    x = rng.random((20_000, 3))
    weights = [3, 1, -2]
    thresholds = [0, 1, 2.5]
    grades = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    rows = pa.array(
        [[{"column": n, "value": v} for n, v in enumerate(row)] for row in x]
    )
    estimates = toxicity._maximise_likelihood(toxicity._SparseMatrix(rows, 3), grades)
    assert np.concatenate(estimates) == pytest.approx(weights + thresholds, abs=0.15)


def test_detects_insult_variants_and_insults_at_end_of_long_text(spark, graded):
    texts = [
        "You ZORKHAG!",
        "those zorkhagish people",
        random_words(1, 200_000) + ["zorkhag"] * 40,
    ]
    assert all(
        row.is_toxic
        for row in score_toxicity(make_documents(spark, texts), graded[2]).collect()
    )


def test_every_predictive_term_gets_a_weight(spark):
    # Synthetic insults, too short to share a stem. Each appears in eight distinct texts.
    insults = ["".join(letters) for letters in product("bcdfghjkmpq", repeat=3)][:1100]
    toxic_texts = [f"{insult} {n}" for insult in insults for n in range(8)]
    texts = toxic_texts + [f"fine {n}" for n in range(2 * len(toxic_texts))]
    grades = [int(n < len(toxic_texts)) for n in range(len(texts))]
    labels = make_df(spark, doc_id=range(len(texts)), grade=grades)
    model = fit_toxicity(make_documents(spark, texts), labels)
    flagged = score_toxicity(make_documents(spark, [*insults, "fine"]), model).where(
        "is_toxic"
    )
    assert [row.text for row in collect_sorted(flagged)] == insults


@pytest.mark.parametrize("max_examples", [401, toxicity.MAX_EXAMPLES])
def test_fit_deduplicates_training_texts(spark, graded, max_examples):
    grades = graded[1][:400]
    texts = [random_words(n, 30) + INSULTS[grade] for n, grade in enumerate(grades)]

    def fit_with_copies(n_copies):
        docs = make_documents(
            spark, texts + [random_words(1000, 900) + INSULTS[3]] * n_copies
        )
        labels = make_df(
            spark, doc_id=range(400 + n_copies), grade=grades + [3] * n_copies
        )
        return fit_toxicity(docs, labels, max_examples=max_examples)

    baseline = fit_with_copies(1)
    model = fit_with_copies(300)
    assert set(model.terms) >= set(sum(INSULTS, []))
    assert model.terms == baseline.terms and model.weights == pytest.approx(
        baseline.weights
    )


def test_edge_case_texts_are_not_toxic(spark, graded):
    scored = score_toxicity(make_documents(spark, EDGE_CASE_TEXTS), graded[2]).collect()
    assert [row.grade for row in scored] == [0] * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "grade, is_toxic", [(0, False), (None, False), (-1, False), (2, True)]
)
def test_single_class_labels_give_constant_prediction(spark, grade, is_toxic):
    docs = make_documents(spark, ["some words", None])
    labels = spark.createDataFrame(
        [(0, grade), (1, grade), (None, 1)], "doc_id BIGINT, grade INT"
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    assert [row.is_toxic for row in scored.collect()] == [is_toxic] * 2


def test_binary_labels_split_into_grades_generalise_to_held_out_documents(
    spark, sample_data
):
    docs, labels = (
        read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.where("doc_id % 4 > 0"), "toxic", split_into=3)
    assert len(model.thresholds) == 3
    pdf = (
        score_toxicity(docs, model)
        .join(labels.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
    )
    assert pdf.is_toxic[pdf.toxic == 0].mean() < 0.03
    assert (pdf.is_toxic == pdf.toxic).mean() > (pdf.toxic == 0).mean()


def test_job_grades_every_document(spark, sample_data):
    pdf = queries.toxicity_grades(spark, sample_data).toPandas()
    assert sorted(pdf.doc_id) == list(range(1000))
    assert pdf.expected_severity.between(0, 3).all() and set(pdf.grade) == {0, 1, 2, 3}
