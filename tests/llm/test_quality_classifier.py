"""Tests for k-NN scoring against a brute-force reference, and for held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from signupsieve.llm import quality_classifier, queries
from signupsieve.llm.frames import read_table
from signupsieve.llm.quality_classifier import (
    fit_neighbours,
    score_quality,
    compute_term_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    read_source_table,
)
from tests.support import make_df


def is_held_out(doc_ids):
    return np.array([zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in doc_ids])


def test_blockwise_scores_match_brute_force_knn(spark, small_data, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_PRODUCTS_PER_BLOCK", 500)
    docs, labels = (
        read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    model = fit_neighbours(docs, labels, max_examples=60, dimensions=16)
    assert model.vectors.shape == (60, 16)
    for row in score_quality(docs, model, neighbours=5).collect():
        (embedding,) = compute_term_weights(pa.array([row.text])) @ model.projection
        similarities = model.vectors @ embedding / np.linalg.norm(embedding)
        is_neighbour = similarities >= sorted(similarities)[-5] - 1e-12
        expected = np.average(
            model.labels[is_neighbour], weights=similarities[is_neighbour]
        )
        assert row.score == pytest.approx(expected, abs=1e-8)


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    scored = queries.quality_scores(spark, sample_data).orderBy("doc_id").toPandas()
    assert len(scored) == 1000 and (scored.held_out == is_held_out(scored.doc_id)).all()
    assert (scored.predicted == (scored.score >= 0.5)).all()
    labels = read_source_table(sample_data, "labels")
    positive_rate = (
        scored[scored.held_out].merge(labels).groupby("quality").predicted.mean()
    )
    assert positive_rate[0] < 0.15 and positive_rate[1] > 0.97

    flipped_labels = labels.assign(quality=labels.quality ^ is_held_out(labels.doc_id))
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    docs_without_metadata = read_source_table(sample_data, "documents").assign(
        lang="", source=""
    )
    docs_without_metadata[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    rescored = queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert np.allclose(rescored.score, scored.score)


def test_all_tied_neighbours_vote(spark):
    docs = make_documents(spark, ["the same words"] * 4)
    model = fit_neighbours(
        docs, make_df(spark, doc_id=[0, 1, 2, 3, 3], quality=[0, 0, 1, 1, None])
    )
    assert {row[2:] for row in score_quality(docs, model, neighbours=1).collect()} == {
        (0.5, 1)
    }


@pytest.mark.parametrize("label, score", [(1, 1), (0, 0), (None, 0.5)])
def test_edge_case_texts_with_single_class_or_null_labels(spark, label, score):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "many words " * 500_000])
    labels = docs.selectExpr(
        "doc_id", f"INT({'NULL' if label is None else label}) AS quality"
    )
    rows = collect_sorted(
        score_quality(docs, fit_neighbours(docs, labels)).drop("text")
    )
    assert [row.score for row in rows] == [0] * 3 + [score] * (len(rows) - 3)
