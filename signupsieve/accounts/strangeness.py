"""Anomaly scoring of email handles with a character trigram language model.

Handles use only 66 characters. All other characters can map to one symbol, so the model has a fixed
size of 70 x 70 x 70 counts regardless of corpus size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

ALPHABET = (string.ascii_letters + string.digits + "_.+- \n").encode()
_OTHER, _BORDER = len(ALPHABET), len(ALPHABET) + 1
_NUM_SYMBOLS = len(ALPHABET) + 2
# The byte 0xFF never occurs in UTF-8, so it serves as the separator between texts.
_SYMBOL_OF_BYTE = bytes(
    [ALPHABET.index(byte) if byte in ALPHABET else _OTHER for byte in range(0xFF)]
    + [_BORDER]
)
# Removing UTF-8 continuation bytes leaves one byte per character.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PADDING_TEMPLATE = b"  %b\n"
_SYMBOLS_PER_SLICE = 1 << 22

# Unigram, bigram and trigram weights in a character's interpolated probability.
INTERPOLATION_WEIGHTS = (0.001, 0.01, 0.989)


def count_trigrams(texts: DataFrame) -> np.ndarray:
    """Count the symbol trigrams that start within the padded values of the ``text`` column.

    Each task computes partial counts for its partition, and Spark sums them.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS**3, np.int64)
        for batch in batches:
            joined = b"".join(
                _PADDING_TEMPLATE % text + b"\xff\xff"
                for text in batch["text"].to_pylist()
            )
            encoded = joined.translate(_SYMBOL_OF_BYTE, _CONTINUATION_BYTES)
            symbols = np.frombuffer(encoded, np.uint8)
            for start in range(0, len(symbols), _SYMBOLS_PER_SLICE):
                chunk = symbols[start : start + _SYMBOLS_PER_SLICE + 2].astype(np.int32)
                trigrams = (
                    chunk[:-2] * _NUM_SYMBOLS + chunk[1:-1]
                ) * _NUM_SYMBOLS + chunk[2:]
                counts += np.bincount(trigrams, minlength=len(counts))
        observed_ids = np.flatnonzero(counts)
        yield pa.record_batch({"trigram": observed_ids, "n": counts[observed_ids]})

    totals = (
        texts.select(col("text").cast("binary"))
        .dropna()
        .mapInArrow(count_partition, "trigram BIGINT, n BIGINT")
        .groupBy("trigram")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((_NUM_SYMBOLS,) * 3)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    counts[_BORDER] = 0
    return counts


def compute_surprisals(trigram_counts: np.ndarray) -> np.ndarray:
    """Return an array whose ``[a, b, c]`` entry is the surprisal ``-log P(c | a, b)``."""
    bigram_counts = trigram_counts.sum(axis=2)
    unigram_counts = bigram_counts.sum(axis=1)
    w1, w2, w3 = INTERPOLATION_WEIGHTS
    weighted_counts = w1 * unigram_counts + w2 * bigram_counts + w3 * trigram_counts
    context_totals = (
        w1 * unigram_counts.sum() + w2 * unigram_counts + w3 * bigram_counts
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        return -np.log(weighted_counts / context_totals[:, :, np.newaxis])


def with_strangeness(handles: DataFrame, corpus: DataFrame) -> DataFrame:
    """Score each non-null ``email_handle`` with ``strangeness``, its mean surprisal per character.

    The score is infinite if a character is missing from the corpus, and null for an empty corpus.
    """
    model = handles.sparkSession.sparkContext.broadcast(
        compute_surprisals(count_trigrams(corpus))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = [
                _PADDING_TEMPLATE % handle.encode()
                for handle in batch["email_handle"].to_pylist()
            ]
            lengths = np.array([len(text) for text in padded])
            symbols = np.frombuffer(
                b"".join(padded).translate(_SYMBOL_OF_BYTE), np.uint8
            )
            row_indices = np.repeat(np.arange(len(padded)), lengths)
            is_same_row = row_indices[:-2] == row_indices[2:]
            surprisals = model.value[symbols[:-2], symbols[1:-1], symbols[2:]]
            means = np.bincount(
                row_indices[2:][is_same_row], surprisals[is_same_row]
            ) / (lengths - 2)
            yield batch.append_column(
                "strangeness", pa.array(means, mask=np.isnan(means))
            )

    schema = "email_handle STRING, strangeness DOUBLE"
    return handles.select("email_handle").mapInArrow(score_partition, schema)
