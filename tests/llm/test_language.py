"""Test language identification: the lattice against brute force, and held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from signupsieve.llm import language, queries
from signupsieve.llm.frames import read_table
from signupsieve.llm.language import fit_languages, identify_languages
from signupsieve.llm.pieces import load_piece_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    read_source_table,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_model()


@pytest.fixture(scope="module")
def model(spark, small_data, vocabulary):
    return fit_languages(read_table(spark, small_data, "documents"), vocabulary)


def segmentations(text, piece_to_id):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in piece_to_id:
            yield from (
                [piece_to_id[text[:end]], *rest]
                for rest in segmentations(text[end:], piece_to_id)
            )


def test_lattice_sums_over_all_segmentations(vocabulary):
    piece_to_id = {
        piece: i for i, piece in enumerate(sorted(set(vocabulary.spellings()) - {b""}))
    }
    log_weights = np.log(np.random.default_rng(0).random((len(piece_to_id), 2)))
    words = ["a", "thereafter", "größe", "日本語", "qzxjk", "ꙮa"]
    lattice = language._Lattice(
        language._PieceTrie(vocabulary.spellings()), pa.array(words)
    )

    expected_counts = np.zeros(len(piece_to_id))
    for word, actual in zip(words, lattice.log_likelihoods(log_weights[lattice.piece])):
        paths = list(segmentations(f" {word}".encode(), piece_to_id))
        likelihoods = np.array(
            [np.exp(log_weights[path].sum(axis=0)) for path in paths]
        )
        assert actual == pytest.approx(np.log(likelihoods.sum(axis=0)))
        for path, path_posterior in zip(
            paths, likelihoods[:, 0] / likelihoods[:, 0].sum()
        ):
            np.add.at(expected_counts, path, path_posterior)
    posteriors = lattice.posteriors(log_weights[lattice.piece, 0])
    assert np.allclose(
        np.bincount(lattice.piece, posteriors, len(piece_to_id)), expected_counts
    )


def test_piece_probabilities_sum_to_one_per_language(model):
    assert model.languages == ["de", "en", "es", "fr"]
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)


def test_cached_word_scores_match_uncached_scores(model, monkeypatch):
    monkeypatch.setattr(language, "_REMEMBERED_SCORES", 3 * 4)
    score_cache = language._WordScores(model.trie, 4)
    for words in (["the", "und"], ["que", "the", "les"], ["les", "und", "que", "of"]):
        uncached = language._WordScores(model.trie, 4).of(
            pa.array(words), model.log_probabilities
        )
        assert np.array_equal(
            score_cache.of(pa.array(words), model.log_probabilities), uncached
        )


def test_predicts_language_of_held_out_documents(spark, sample_data):
    predictions = queries.document_languages(spark, sample_data).toPandas()
    predictions = predictions.merge(read_source_table(sample_data, "documents"))
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert len(predictions) == 1000 and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_prediction_uses_full_text(spark, small_data, model):
    texts = (
        read_source_table(small_data, "documents").groupby("lang").text.agg(" ".join)
    )
    (row,) = identify_languages(
        make_documents(spark, [texts.fr + texts.de * 60]), model
    ).collect()
    assert (row.lang_pred, row.score) == ("de", 1)


def test_texts_without_letters_are_undetermined_and_unseen_languages_score_low(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "Это совсем другой язык"]
    rows = collect_sorted(identify_languages(make_documents(spark, texts), model))
    for text, row in zip(texts, rows):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")
    assert rows[-1].score < 0.01


def test_breaks_ties_alphabetically(spark, vocabulary):
    docs = make_df(
        spark, text=["same words"] * 3 + [None, "12"], lang=["b", "a", None, "c", "d"]
    )
    row = identify_languages(docs, fit_languages(docs, vocabulary)).first()
    assert row.lang_pred == "a" and math.isclose(row.score, 0.5, abs_tol=1e-3)


def test_rejects_too_many_languages(spark, vocabulary):
    docs = spark.range(501).select(col("id").alias("lang"), lit("word").alias("text"))
    with pytest.raises(ValueError, match="more than 500"):
        fit_languages(docs, vocabulary)
