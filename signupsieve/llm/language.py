"""Language identification using unigram models over a shared, fixed subword vocabulary.

Each language has its own piece probabilities, estimated from its documents' word counts by
expectation maximization (Kudo, "Subword regularization", 2018). A word's likelihood is the sum over
all its segmentations, computed with the forward algorithm. A text's likelihood is the product over
its words, which are lowercased runs of letters, each prefixed with a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from signupsieve.llm.frames import with_struct_fields
from signupsieve.llm.pieces import PieceModel
from signupsieve.llm.texts import (
    DictionaryEncodedWords,
    lengths_to_offsets,
    apply_batched_udf,
    map_text_slices,
    find_indices,
    strings_to_buffers,
    slices,
)
from signupsieve.sources.scratch import materialize

UNDETERMINED = "und"
# Together with the vocabulary size, this bounds the size of the model broadcast to executors.
MAX_LANGUAGES = 500

# Fraction of each language's probability mass that is distributed uniformly over all pieces.
_SMOOTHING = 0.01
# Size limits for one lattice (word bytes * languages) and a task's score cache (words * languages).
_LATTICE_CELLS = 120_000
_REMEMBERED_SCORES = 3_000_000


class _PieceTrie:
    """Byte trie of the distinct vocabulary pieces, for vectorized matching across many words.

    All children are stored in one table, indexed by the parent's base offset plus the child's byte.
    Nodes reserve only the byte range they use, so a lookup is valid only if the parent matches.
    """

    def __init__(self, piece_bytes: list[bytes]):
        piece_ids = {
            piece: index for index, piece in enumerate(sorted(set(piece_bytes) - {b""}))
        }
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        )
        nodes = {prefix: index for index, prefix in enumerate(prefixes)}
        parents, last_bytes = np.array(
            [(nodes[prefix[:-1]], prefix[-1]) for prefix in prefixes[1:]]
        ).T
        min_byte = np.full(len(nodes), 255)
        max_byte = np.zeros(len(nodes), int)
        np.minimum.at(min_byte, parents, last_bytes)
        np.maximum.at(max_byte, parents, last_bytes)
        offsets = lengths_to_offsets(np.maximum(max_byte - min_byte + 1, 0))

        self.size = len(piece_ids)
        self._piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._parent = np.append(-1, parents).astype(np.int32)
        self._base = (offsets[:-1] - min_byte).astype(np.int32)
        self._children = np.zeros(offsets[-1], np.int32)
        self._children[self._base[parents] + last_bytes] = np.arange(1, len(nodes))

    def occurrences(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece index of every match contained in a single word."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        start, node, matches = np.arange(len(data)), np.zeros(len(data), int), []
        while len(start):
            end = start + len(matches) + 1
            child = self._children.take(
                self._base.take(node) + data.take(end - 1), mode="clip"
            )
            node = child * (self._parent.take(child) == node)
            piece = self._piece_at.take(node)
            match_indices = np.flatnonzero(piece >= 0)
            matches.append(
                [values.take(match_indices) for values in (start, end, piece)]
            )
            active_indices = np.flatnonzero((node > 0) & (end < word_end.take(start)))
            start, node = start.take(active_indices), node.take(active_indices)
        return [np.concatenate(values) for values in zip(*matches)]


def _forward(
    start: np.ndarray, end: np.ndarray, weights: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Compute each position's forward log probability over all paths from the preceding boundary.

    Positions at the same distance from their boundary are processed in one vectorized step.
    """
    positions = np.arange(len(is_boundary))
    depth = end - np.maximum.accumulate(positions * is_boundary).take(start)
    source = start * ~is_boundary.take(start)
    # Break ties so that a word's sums are bitwise identical regardless of the rest of the batch.
    order = np.argsort(
        (depth * len(positions) + end) * np.max(end - start) + end - start
    )
    log_sums = np.zeros((len(positions), *weights.shape[1:]))
    for edges in np.split(order, np.bincount(depth).cumsum()[1:-1]):
        ends = end.take(edges)
        group_starts = np.flatnonzero(np.diff(ends, prepend=-1))
        path_scores = log_sums.take(source.take(edges), axis=0) + weights.take(
            edges, axis=0
        )
        log_sums[ends.take(group_starts)] = np.logaddexp.reduceat(
            path_scores, group_starts
        )
    return log_sums


class _Lattice:
    """Segmentation lattice for a batch of words.

    Every path passes through the boundaries (``is_border``), the positions that no piece spans. The
    segments between them are therefore independent, so even a very long word takes few steps.
    """

    def __init__(self, trie: _PieceTrie, words: pa.Array):
        data, self.offsets = strings_to_buffers(
            pc.binary_join_element_wise("", words, " ")
        )
        self.start, self.end, self.piece = trie.occurrences(data, self.offsets)
        opened, closed = (
            np.bincount(pos, None, len(data) + 1) for pos in (self.start + 1, self.end)
        )
        self.is_border = np.cumsum(opened - closed) == 0

    def words(self) -> np.ndarray:
        """Return the word index of each edge."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))[
            self.start
        ]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return a row of log likelihoods per word, given a row of log probabilities per edge."""
        forward = _forward(self.start, self.end, weights, self.is_border)
        return np.add.reduceat(
            forward[1:] * self.is_border[1:, None], self.offsets[:-1]
        )

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability with the forward-backward algorithm."""
        last = self.offsets[-1]
        forward = _forward(self.start, self.end, weights, self.is_border)
        backward = _forward(
            last - self.end, last - self.start, weights, self.is_border[::-1]
        )[::-1]
        log_alpha = (forward * ~self.is_border)[self.start]
        log_beta = (backward * ~self.is_border)[self.end]
        log_normalizer = forward[self.is_border][np.cumsum(self.is_border)[self.start]]
        return np.exp(log_alpha + weights + log_beta - log_normalizer)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by piece (row) and language (column), with languages in ascending order."""

    languages: list[str]
    trie: _PieceTrie
    log_probabilities: np.ndarray


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lang in pc.unique(batch["lang"]):
            words = DictionaryEncodedWords.of_letters(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            columns = [pa.repeat(lang, len(words.vocabulary)), words.vocabulary]
            yield pa.record_batch(
                [*columns, np.bincount(words.codes)], ["lang", "word", "uses"]
            )

    labelled_docs = docs.select("text", col("lang").cast("string")).dropna()
    partial_counts = map_text_slices(
        labelled_docs, count_batch, "lang STRING, word STRING, uses BIGINT"
    )
    return partial_counts.groupBy("word", "lang").agg(F.sum("uses").alias("uses"))


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one expectation maximization (EM) iteration over all words."""
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = pa.array(model.languages)
    trie = model.trie

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(broadcast_log_probs.value.size)
        for batch in batches:
            for chunk in slices(
                pc.binary_length(batch["word"]).to_numpy(), _LATTICE_CELLS
            ):
                lattice = _Lattice(trie, batch["word"][chunk])
                word_indices = lattice.words()
                lang_indices = pc.index_in(batch["lang"][chunk], languages).to_numpy()[
                    word_indices
                ]
                flat_indices = lattice.piece * len(languages) + lang_indices
                posteriors = lattice.posteriors(
                    broadcast_log_probs.value.ravel()[flat_indices]
                )
                np.add.at(
                    totals,
                    flat_indices,
                    posteriors * batch["uses"][chunk].to_numpy()[word_indices],
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell BIGINT, uses DOUBLE"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.put(total_counts["cell"].to_numpy(), total_counts["uses"].to_numpy())
    smoothed = (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / trie.size
    return LanguageModel(model.languages, trie, np.log(smoothed))


def fit_languages(
    docs: DataFrame, vocabulary: PieceModel, iterations: int = 3
) -> LanguageModel:
    """Fit a model on all rows with non-null ``text`` and ``lang``, including duplicates.

    Raises:
        ValueError: If the training data has more than ``MAX_LANGUAGES`` languages.
    """
    word_counts = materialize(_count_words(docs), "language-words")
    lang_rows = word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    trie = _PieceTrie(vocabulary.spellings())
    uniform_log_probs = np.full((trie.size, len(lang_rows)), -np.log(trie.size))
    model = LanguageModel(
        sorted(row.lang for row in lang_rows), trie, uniform_log_probs
    )
    for _ in range(iterations if lang_rows else 0):
        model = _run_em_step(model, word_counts)
    return model


class _WordScores:
    """Word log-likelihood scorer with a per-task cache.

    The cache keeps the first words a task sees, which in practice include all frequent words.
    """

    def __init__(self, trie: _PieceTrie, num_columns: int):
        self._trie = trie
        self._words = pa.array([], pa.string())
        self._scores = np.zeros((0, num_columns))

    def of(self, words: pa.Array, log_probabilities: np.ndarray) -> np.ndarray:
        indices = find_indices(self._words, words)
        num_columns = log_probabilities.shape[1]
        uncached = words.filter(indices < 0)
        score_chunks = [self._scores]
        for chunk in slices(
            pc.binary_length(uncached).to_numpy(), _LATTICE_CELLS // num_columns
        ):
            lattice = _Lattice(self._trie, uncached[chunk])
            score_chunks.append(
                lattice.log_likelihoods(log_probabilities.take(lattice.piece, axis=0))
            )
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        scores = np.concatenate(score_chunks)
        capacity = _REMEMBERED_SCORES // num_columns
        self._words, self._scores = (
            pa.concat_arrays([self._words, uncached])[:capacity],
            scores[:capacity],
        )
        return scores[indices]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its posterior probability as ``score``.

    The posterior is normalized over the languages plus a uniform background model, so text in an
    unknown language scores near 0. Ties resolve to the first language in ascending order. The result
    is ``und`` with score 0 if the text has no letters or the model has no languages. No shuffle is
    required.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    background = np.full((model.trie.size, 1), -np.log(model.trie.size))
    log_probabilities = np.hstack([model.log_probabilities, background])
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(log_probabilities)
    languages = pa.array(model.languages)
    scorer = _WordScores(model.trie, len(languages) + 1)

    def predict_batch(texts: pa.Array) -> pa.Array:
        words = DictionaryEncodedWords.of_letters(texts)
        word_scores = scorer.of(words.vocabulary, broadcast_log_probs.value)
        totals = np.array([words.totals(column) for column in word_scores.T.copy()])
        posterior = np.exp(totals[:-1].max(axis=0) - np.logaddexp.reduce(totals)).round(
            9
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        predictions = pc.if_else(
            has_letter, languages.take(totals[:-1].argmax(axis=0)), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [predictions, pc.if_else(has_letter, posterior, 0.0)], fields
        )

    fields = ["lang_pred", "score"]
    return with_struct_fields(
        docs,
        apply_batched_udf(predict_batch, "lang_pred STRING, score DOUBLE", "text"),
        fields,
    )
