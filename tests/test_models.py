"""Tests for classifier holdout performance, reproducibility and degenerate input."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from signupsieve.models import health, queries
from signupsieve.scoring.base import LABEL
from tests.support import run_reference_query, make_df
from tests.tables import at, make_registration, make_softblock, write_sources


def compute_holdout_f1(pdf, prediction_col):
    pdf = pdf[~pdf.is_train]
    return (
        2
        * (pdf[prediction_col] & pdf[LABEL]).sum()
        / (pdf[prediction_col] + pdf[LABEL]).sum()
    )


def compute_roc_auc(scores, labels):
    pairwise_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return np.mean(np.sign(pairwise_diffs)) / 2 + 0.5


@pytest.fixture(scope="module")
def diagonal(spark):
    """Return points labelled by an oblique decision boundary that a shallow tree cannot fit."""
    points = np.random.default_rng(0).integers(0, 20, (3, 900))
    labels = (points.sum(axis=0) > 28).astype(int)
    return make_df(
        spark, **dict(zip("xyz", points)), fraud=labels, is_train=np.arange(900) < 600
    )


def test_feature_drift_is_total_variation_distance(spark):
    weeks = [date(2024, 1, day) for day in (7, 7, 14, 14, 28, 28, 28, 28)]
    df = make_df(spark, registration_week=weeks, x=[0, 1, 0, 1, 0, 2, 2, 2])
    drift_rows = (
        health.compute_weekly_feature_drift(df, ["x"])
        .orderBy("registration_week")
        .collect()
    )
    expected = [(2, 0.5, None, None), (2, 0.5, 0.5, 0), (4, 1.5, 0.5, 0.75)]
    assert [row[2:] for row in drift_rows] == expected


def test_leak_free_model_has_higher_auc_than_bot_score(spark, sample_data):
    predictions = queries.leak_free_model(spark, sample_data).toArrow().to_pandas()
    signups = (
        run_reference_query(sample_data, "labelled_signups")
        .to_pandas()
        .drop_duplicates()
    )
    holdout = signups[signups.event_timestamp >= pd.Timestamp(at("2024-01-01"))]
    assert (len(predictions), predictions.is_blocked.sum()) == (
        len(holdout),
        holdout.is_blocked.sum(),
    )
    bot_score_auc = compute_roc_auc(
        -predictions.firewall_bot_score.fillna(100), predictions.is_blocked
    )
    assert (
        compute_roc_auc(predictions.fraud_probability, predictions.is_blocked)
        > bot_score_auc
    )


def test_softblocks_at_or_after_cutoff_do_not_affect_predictions(spark, tmp_path):
    rng = random.Random(4)
    bot_scores = [rng.randrange(99) for _ in range(400)]
    signups = [
        make_registration(
            n, at("2023-12-20") + timedelta(hours=n), firewall_bot_score=bot_score
        )
        for n, bot_score in enumerate(bot_scores)
    ]
    known_softblocks = [
        make_softblock(n, "2023-12-31") for n in range(200) if bot_scores[n] < 30
    ]
    future_softblocks = [make_softblock(n, "2024-01-01") for n in range(0, 400, 3)]
    before_df, after_df = (
        queries.leak_free_model(
            spark,
            write_sources(
                tmp_path / name, registrations=signups, softblocks=softblocks
            ),
        ).select("user_id", "fraud_probability")
        for name, softblocks in (
            ("before", known_softblocks),
            ("after", known_softblocks + future_softblocks),
        )
    )
    probabilities = dict(before_df.collect())
    assert (
        probabilities == dict(after_df.collect())
        and len(set(probabilities.values())) > 1
    )


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.learned_rule_weights, 23),
        (queries.leak_free_model, 0),
    ],
)
def test_empty_tables(spark, empty_data, query, rows):
    assert len(query(spark, empty_data).collect()) == rows
