"""Document quality scoring with a k-nearest-neighbours classifier in a latent space.

Each text is represented as a TF-IDF vector of hashed words, word shapes and repetition features.
Latent semantic analysis (Deerwester et al., 1990) reduces its dimensionality. A bounded set of
labelled vectors is broadcast to the executors, which run an exact nearest-neighbour search on one
block of documents at a time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signupsieve.llm.frames import sample_labelled_docs
from signupsieve.llm.texts import (
    DictionaryEncodedWords,
    apply_batched_udf,
    map_text_slices,
    strings_to_buffers,
    hash_strings,
)

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NEIGHBOURS = 9

# A word's shape is a bitmask of the character classes it contains.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_SHAPE_OF_BYTE = np.array(
    [
        sum(1 << n for n, chars in enumerate(_CHARACTER_CLASSES) if chr(b) in chars)
        for b in range(256)
    ]
)
# Word bigrams are bucketed by their frequency in the text (1, 2, 3 or 4+) and by whether the two
# words are identical.
_PAIR_COLUMNS = 8
_SHAPE_COLUMNS = 2 ** len(_CHARACTER_CLASSES)
_COLUMNS = 2048
_WORD_COLUMNS = _COLUMNS - _SHAPE_COLUMNS - _PAIR_COLUMNS
_PRODUCTS_PER_BLOCK = 500_000
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeighbourModel:
    """The latent projection for ``compute_term_weights`` output, and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative word, shape and bigram-bucket frequencies."""
    words = DictionaryEncodedWords.between_spaces(texts)
    doc_idx = words.owners
    codes = words.codes
    vocab_size = len(words.vocabulary)

    def compute_tf(
        rows: np.ndarray, columns: np.ndarray, width: int, counts=None
    ) -> np.ndarray:
        matrix = np.bincount(
            rows * width + columns, counts, len(texts) * width
        ).reshape(-1, width)
        return (matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )

    data, offsets = strings_to_buffers(words.vocabulary)
    shapes = np.bitwise_or.reduceat(_SHAPE_OF_BYTE[data], offsets[:-1])
    normalised = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    hashes = hash_strings(
        pc.if_else(pc.equal(normalised, ""), words.vocabulary, normalised)
    )

    bigrams = ((doc_idx[1:] * vocab_size + codes[:-1]) * vocab_size + codes[1:])[
        np.diff(doc_idx) == 0
    ]
    bigrams, bigram_counts = np.unique(bigrams, return_counts=True)
    buckets = 2 * np.minimum(bigram_counts - 1, 3) + (
        bigrams // vocab_size % vocab_size == bigrams % vocab_size
    )
    feature_blocks = [
        compute_tf(doc_idx, (hashes % _WORD_COLUMNS).astype(int)[codes], _WORD_COLUMNS),
        compute_tf(doc_idx, shapes[codes], _SHAPE_COLUMNS),
        compute_tf(bigrams // vocab_size**2, buckets, _PAIR_COLUMNS, bigram_counts),
    ]
    return np.sqrt(np.hstack(feature_blocks))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency over all documents."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = np.append(
            np.count_nonzero(compute_term_weights(batch["text"]), axis=0),
            batch.num_rows,
        )
        yield pa.record_batch({"column": np.arange(_COLUMNS + 1), "docs": counts})

    partial_counts = map_text_slices(
        docs.select("text"), count_doc_frequencies, "column BIGINT, docs BIGINT"
    )
    counts = np.zeros(_COLUMNS + 1, np.float32)
    for column, total in partial_counts.groupBy("column").sum("docs").collect():
        counts[column] = total
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _compute_top_singular_vectors(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` right singular vectors as columns, using seeded subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], k + 16), np.float32
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, rotation = np.linalg.svd(matrix @ basis, full_matrices=False)
    return basis @ rotation[:k].T


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> NeighbourModel:
    """Compute IDF over all documents, then fit a latent space to the labelled ones and embed them.

    Args:
        docs: The input documents.
        labels: ``doc_id`` and a label, 1 for good and 0 for bad. Nulls are ignored, and a document
            with conflicting labels is treated as good.
        column: The name of the label column.
        max_examples: The maximum number of labelled documents to keep; bounds the broadcast size.
        dimensions: The number of latent dimensions.
    """

    def featurise(texts: pa.Array) -> pa.Array:
        weights = compute_term_weights(texts).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(weights) + 1, _COLUMNS), weights
        )

    sample = sample_labelled_docs(docs, labels, column, max_examples)
    weights = apply_batched_udf(featurise, "ARRAY<FLOAT>", "text").alias("weights")
    examples = sample.select("doc_id", "label", weights).toArrow().sort_by("doc_id")
    if not examples.num_rows:
        return NeighbourModel(np.zeros((_COLUMNS, 1)), np.zeros((1, 1)), np.zeros(1))

    idf = _compute_idf(docs)
    matrix = pc.list_flatten(examples["weights"]).to_numpy().reshape(-1, _COLUMNS)
    matrix = _normalise_rows(matrix * idf)
    components = _compute_top_singular_vectors(matrix, dimensions)
    return NeighbourModel(
        (idf[:, None] * components).astype(float),
        _normalise_rows((matrix @ components).astype(float)),
        (examples["label"].to_numpy() > 0).astype(float),
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add ``score``, the cosine-weighted fraction of good neighbours, and a ``predicted`` label.

    ``predicted`` is 1 when the score is at least 0.5. Examples tied with the k-th neighbour also
    vote. A text with no words scores 0, and one with no similar examples (including when the model
    has none) scores 0.5. No shuffle is required.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.projection, model.vectors, model.labels))
    k = min(neighbours, len(model.labels))
    block_rows = max(1, _PRODUCTS_PER_BLOCK // len(model.labels))

    def score_block(latent: np.ndarray) -> np.ndarray:
        _, vectors, labels = broadcast_model.value
        cosines = latent @ vectors.T
        kth_cosine = np.partition(cosines, -k)[:, -k, None]
        indices = np.flatnonzero(
            cosines >= np.maximum(kth_cosine - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        rows, cols = np.divmod(indices, len(labels))
        total_weight = np.bincount(rows, cosines[rows, cols], len(latent))
        good_weight = np.bincount(rows, cosines[rows, cols] * labels[cols], len(latent))
        return np.divide(
            good_weight,
            total_weight,
            out=np.full(len(latent), 0.5),
            where=total_weight > 0,
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        weights = compute_term_weights(texts)
        latent = _normalise_rows(weights @ broadcast_model.value[0])
        scores = [
            score_block(latent[i : i + block_rows])
            for i in range(0, len(latent), block_rows)
        ]
        return pa.array(np.concatenate(scores).round(9) * weights.any(axis=1))

    scored = docs.withColumn("score", apply_batched_udf(score_batch, "DOUBLE", "text"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
