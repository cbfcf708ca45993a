"""Grade toxicity using cumulative-link ordinal regression on sparse word features.

With one weight per term and increasing thresholds,
``P(grade > k) = sigmoid(dot(weights, x) - threshold_k)`` (McCullagh, "Regression models for ordinal
data", 1980). The expected severity is the sum of these probabilities. Terms are words and their
prefixes, so that inflected forms share features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, log, when, xxhash64

from signupsieve.llm.frames import (
    resolve_labels,
    sample_labelled_docs,
    with_struct_fields,
)
from signupsieve.llm.texts import (
    DictionaryEncodedWords,
    lengths_to_offsets,
    apply_batched_udf,
    map_text_slices,
)
from signupsieve.sources.scratch import materialize

MAX_EXAMPLES = 30_000
STEM_LENGTHS = (4, 5, 6, 7)

# Minimum G statistic for a term's association with toxic texts to be considered significant.
_MIN_G_STATISTIC = 12.0
# A term is a toxicity marker if at least this fraction of the examples containing it are toxic.
_MARKER_PRECISION = 0.8
_LASSO, _RIDGE = 1.0, 0.02
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted terms, feature weights (one per term, then text length) and grade thresholds."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return each word and its hyphen-terminated prefixes, which are empty if it is too short."""
    lengths = pc.utf8_length(words)
    term_arrays = [words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "", "-"
        )
        term_arrays.append(pc.if_else(pc.greater_equal(lengths, length), stems, ""))
    interleaved_indices = (
        np.arange(len(term_arrays) * len(words)).reshape(len(term_arrays), -1).T.ravel()
    )
    return pa.concat_arrays(term_arrays).take(interleaved_indices)


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, tuple]:
    """Return the distinct terms in the texts and their ``DictionaryEncodedWords.counts``.

    If ``vocabulary`` is given, only those terms are counted.
    """
    words = DictionaryEncodedWords.of_letters(texts)
    terms = _extract_terms(words.vocabulary)
    if vocabulary is not None:
        terms = pc.if_else(pc.is_in(terms, vocabulary), terms, "")
    offsets = np.arange(0, len(terms) + 1, len(STEM_LENGTHS) + 1)
    encoded_terms = words.replaced(pa.ListArray.from_arrays(offsets, terms))
    return encoded_terms.vocabulary, encoded_terms.counts()


def _extract_features(texts: pa.Array, terms: list[str]) -> pa.ListArray:
    """Build sparse (``column``, ``value``) features: log-scaled term counts, then text length."""
    vocabulary = pa.array(terms, pa.string())
    matched_terms, (rows, codes, counts) = _count_terms(texts, vocabulary)
    kilobytes = pc.binary_length(texts).fill_null(0).to_numpy() / 1000
    columns = np.append(
        pc.index_in(matched_terms, vocabulary).to_numpy()[codes],
        [len(terms)] * len(texts),
    )
    rows = np.append(rows, np.arange(len(texts)))
    values = np.log1p(np.append(counts, kilobytes))
    entries = pa.record_batch({"column": columns.astype(np.int32), "value": values})
    sorted_entries = entries.to_struct_array().take(np.lexsort((columns, rows)))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows)), sorted_entries
    )


class _SparseMatrix:
    """Sparse matrix in coordinate (COO) format, built from the output of ``_extract_features``."""

    def __init__(self, features: pa.ListArray, num_features: int):
        self.height = len(features)
        self.width = num_features
        self.rows = pc.list_parent_indices(features).to_numpy()
        self.columns, self.values = (
            field.to_numpy() for field in features.flatten().flatten()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample distinct labelled texts, using each text's hash as its id and its most severe label.

    Texts are deduplicated before sampling, so duplicates neither dominate the sample nor inflate
    term statistics.
    """
    text_id = xxhash64("text")
    text_ids_df = docs.select("doc_id", text_id.alias("text_id")).distinct()
    text_labels_df = (
        resolve_labels(labels, label_col)
        .join(text_ids_df, "doc_id")
        .select("text_id", "label")
    )
    texts_df = docs.select(text_id.alias("doc_id"), "text")
    return sample_labelled_docs(
        texts_df, text_labels_df.toDF("doc_id", "label"), "label", limit
    )


def _select_toxic_terms(
    examples_df: DataFrame, num_toxic: int, num_clean: int
) -> list[str]:
    """Select terms significantly associated with toxic examples, by a G-test on term presence."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms, (rows, codes, _) = _count_terms(batch["text"])
        is_toxic = batch["label"].to_numpy()[rows] > 0
        class_counts = [
            np.bincount(codes[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([terms, *class_counts], ["term", "toxic", "clean"])

    def entropy(*counts: Column) -> Column:
        return sum(when(n > 0, n * log(sum(counts) / n)).otherwise(0) for n in counts)

    toxic_freq = col("toxic")
    clean_freq = col("clean")
    conditional_entropy = entropy(toxic_freq, clean_freq) + entropy(
        num_toxic - toxic_freq, num_clean - clean_freq
    )
    significant_terms = (
        map_text_slices(
            examples_df,
            count_doc_frequencies,
            "term STRING, toxic BIGINT, clean BIGINT",
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(toxic_freq * num_clean > 2 * clean_freq * num_toxic)
        .withColumn(
            "evidence",
            2 * (entropy(lit(num_toxic), lit(num_clean)) - conditional_entropy),
        )
        .filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "term")
        .collect()
    )
    return [row.term for row in significant_terms]


def _assign_grades(
    features: _SparseMatrix, is_toxic: np.ndarray, num_grades: int
) -> np.ndarray:
    """Bin toxic examples into grades by quantiles of their log-scaled marker term counts."""
    toxic_totals, overall_totals = map(
        features.transposed_times, (is_toxic, np.ones(features.height))
    )
    marker_scores = features.times(toxic_totals >= _MARKER_PRECISION * overall_totals)
    bin_edges = np.quantile(
        marker_scores[is_toxic], np.arange(1, num_grades) / num_grades
    )
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, marker_scores), 0)


def _maximise_likelihood(
    features: _SparseMatrix, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds using projected Adam with an elastic-net penalty.

    Thresholds are parameterised as cumulative sums, with positive increments to keep them ordered.
    Term weights are constrained to be non-negative, so no term can offset a toxic one.
    """
    num_features = features.width
    max_grade = grades.max()
    parameters = np.concatenate([np.zeros(num_features), np.ones(max_grade)])
    lower_bounds = np.concatenate(
        [np.zeros(num_features - 1), [-np.inf, -np.inf], np.full(max_grade - 1, 1e-3)]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        weights, thresholds = (
            parameters[:num_features],
            np.r_[-np.inf, parameters[num_features:].cumsum(), np.inf],
        )
        latent_scores = features.times(weights)
        lower_cdf, upper_cdf = (
            _sigmoid(thresholds[grades + offset] - latent_scores) for offset in (0, 1)
        )
        gap_term = 1 / np.expm1(np.diff(thresholds)[grades])
        threshold_grad = np.bincount(grades, lower_cdf + gap_term, max_grade + 2)
        threshold_grad += np.bincount(
            grades + 1, upper_cdf - 1 - gap_term, max_grade + 2
        )
        weight_grad = (
            features.transposed_times(1 - lower_cdf - upper_cdf) + _RIDGE * weights
        )
        weight_grad[:-1] += _LASSO
        gradient = np.concatenate(
            [weight_grad, threshold_grad[max_grade:0:-1].cumsum()[::-1]]
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(0.01, 1 / step) * (gradient**2 - second_moment)
        learning_rate = 0.2 * (1 - step / (_TRAINING_STEPS + 1))
        parameters = np.maximum(
            parameters - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    return parameters[:num_features], parameters[num_features:].cumsum()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "grade",
    *,
    split_into: int | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model on labelled documents. With no toxic examples, it predicts grade 0.

    Args:
        docs: The documents.
        labels: ``doc_id`` and a small integer grade, where 0 is non-toxic. Null and negative grades
            are ignored. Identical texts are deduplicated, keeping the most severe grade.
        label_col: Name of the grade column.
        split_into: For binary labels, the number of grades to split toxic examples into, based on
            how many toxicity marker terms they contain.
        max_examples: Maximum number of distinct labelled texts to train on.
    """
    valid_labels_df = labels.filter(col(label_col).cast("int") >= 0)
    examples_df = materialize(
        _sample_distinct_examples(docs, valid_labels_df, label_col, max_examples),
        "examples",
    )
    is_toxic = col("label") > 0
    num_toxic, num_clean = examples_df.agg(
        count_if(is_toxic), count_if(~is_toxic)
    ).first()
    if not num_toxic:
        return ToxicityModel([], np.zeros(1), np.array([np.inf]))

    terms = _select_toxic_terms(examples_df, num_toxic, num_clean)
    feature_entries = apply_batched_udf(
        lambda texts: _extract_features(texts, terms),
        "ARRAY<STRUCT<column: INT, value: DOUBLE>>",
        "text",
    )
    table = (
        examples_df.select("doc_id", "label", feature_entries.alias("entries"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = _SparseMatrix(table["entries"].combine_chunks(), len(terms) + 1)
    grades = table["label"].to_numpy()
    if split_into:
        grades = _assign_grades(features, grades > 0, split_into)
    return ToxicityModel(terms, *_maximise_likelihood(features, grades))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` and ``is_toxic``.

    A text is toxic if ``P(grade > 0)`` exceeds 0.5; ties resolve to the lower grade. A text without
    words is scored from the thresholds alone. Scoring requires no shuffle.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        latent_scores = _SparseMatrix(
            _extract_features(texts, model.terms), len(model.weights)
        ).times(model.weights)
        exceedance_probs = _sigmoid(latent_scores[:, None] - model.thresholds)
        grade = (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32)
        return pa.StructArray.from_arrays(
            [exceedance_probs.sum(axis=1), grade, exceedance_probs[:, 0], grade > 0],
            field_names,
        )

    field_names = ["expected_severity", "grade", "toxic_probability", "is_toxic"]
    schema = "expected_severity DOUBLE, grade INT, toxic_probability DOUBLE, is_toxic BOOLEAN"
    return with_struct_fields(
        docs, apply_batched_udf(score_batch, schema, "text"), field_names
    )
