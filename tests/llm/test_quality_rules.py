"""Tests for quality counts against brute force, and the false rejection bound on unseen data."""

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from signupsieve.llm import queries
from signupsieve.llm.quality_rules import (
    Rule,
    apply_thresholds,
    binomial_cdf,
    calibrate,
    clopper_pearson_upper_bound,
    with_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    random_words,
    read_source_table,
)
from tests.support import assert_matches_reference

RULES = [
    Rule(name, f"n_{name}", "n_words", 2.0, 0.02)
    for name in ("symbols", "shouted_words")
]


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    texts = EDGE_CASE_TEXTS + ["a b c d", "e a b c d e", "<a>|#1 && $5%*", "x " * 6]
    texts += [" ".join(random_words(n, n * 7, vocabulary=3)) for n in range(30)]
    texts.append(" ".join(random_words(0, 1_000_000, vocabulary=30)))
    rows = collect_sorted(with_counts(make_documents(spark, texts)).drop("text"))
    assert [row[1:6] for row in rows] == [
        reference_counts(text or "") for text in texts
    ]


def test_base_rules_at_boundary_values(spark):
    repeated = list("abcde") * 2
    texts = [
        random_words(0, 9),
        random_words(0, 10),
        repeated + random_words(0, 39),
        repeated + random_words(0, 40),
    ]
    rows = collect_sorted(with_counts(make_documents(spark, texts)))
    assert [row.base_failed for row in rows] == [True, False, True, False]


@pytest.mark.parametrize(
    "failures, trials", [(0, 0), (0, 59), (3, 200), (60, 900), (900, 900)]
)
def test_binomial_cdf_matches_exact_sum(failures, trials):
    rate = Fraction(1, 20)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert binomial_cdf(failures, trials, 0.05) == pytest.approx(
        float(sum(terms)), rel=1e-9
    )


def test_bounds_for_zero_failures_and_large_trial_counts():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert binomial_cdf(10**8, 2 * 10**9, 0.05) == pytest.approx(0.5, abs=1e-3)


def generate_counts(spark, seed, stratum_sizes):
    """Generate synthetic counts with overlapping quality classes and stratum-dependent scales."""
    rng = np.random.default_rng(seed)
    lang = np.repeat(np.arange(len(stratum_sizes)), stratum_sizes)
    pdf = pd.DataFrame({"lang": lang, "quality": rng.integers(0, 2, len(lang))})
    for rule in RULES:
        pdf[rule.counted] = rng.exponential(20 * (1 + lang % 3) * (6 - 5 * pdf.quality))
    return spark.createDataFrame(
        pdf.assign(doc_id=pdf.index, n_words=1000, base_failed=False)
    )


def test_false_rejection_rate_is_bounded_in_every_stratum(spark, without_broadcasts):
    labelled = generate_counts(spark, 0, [3000] * 20 + [100])
    thresholds = calibrate(labelled.union(labelled), labelled, rules=RULES)
    strata = thresholds.strata.toPandas().set_index("stratum")
    assert (strata.risk_bound <= 0.05).all() and strata.good_docs.max() < 1500
    for stratum in strata.drop("20").itertuples():
        assert (
            binomial_cdf(stratum.false_rejections, stratum.good_docs, 0.05) <= 0.05 / 21
        )

    held_out = apply_thresholds(
        generate_counts(spark, 1, [10_000] * 22), thresholds
    ).toPandas()
    pass_rate = held_out.groupby(["quality", "lang"]).kept.mean()
    assert (pass_rate[1] >= 0.95).all() and (pass_rate[0][:20] < 0.5).all()
    few_labels_rate, no_labels_rate = pass_rate[0][20:]
    assert few_labels_rate == no_labels_rate == 1


def test_null_stratum_is_calibrated_and_cutoff_is_inclusive(spark):
    labelled = generate_counts(spark, 0, [3000]).replace(0, None, "lang")
    thresholds = calibrate(labelled, labelled, rules=RULES)
    max_symbols = round(thresholds.strata.first().cutoffs[0] * 10_000)
    df = spark.createDataFrame(
        [
            (max_symbols, 0, 10_000, None, False),
            (max_symbols + 1, 0, 10_000, None, False),
        ],
        "n_symbols INT, n_shouted_words INT, n_words INT, lang STRING, base_failed BOOLEAN",
    )
    rows = collect_sorted(apply_thresholds(df, thresholds))
    assert [(row.kept, row.broken_rules) for row in rows] == [
        (True, []),
        (False, ["symbols"]),
    ]


def test_job_keeps_good_documents_and_rejects_more_than_base_rules(spark, sample_data):
    verdicts = queries.quality_verdicts(spark, sample_data)
    assert_matches_reference(
        verdicts.drop("kept", "broken_rules"), sample_data, "quality_counts"
    )
    pdf = verdicts.toPandas().merge(read_source_table(sample_data, "labels"))
    assert not pdf.kept[pdf.base_failed].any()
    pass_rate = pdf[~pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.98 and pass_rate[0] < 0.6
