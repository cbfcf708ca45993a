"""Executor-side text utilities: size-bounded batch slicing and dictionary encoding of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

# Target bytes of text a task processes at a time. Longer texts are not split and exceed it.
SLICE_BYTES = 4 << 20
# Minimum size counted for each row, which bounds the number of rows in a slice.
_MIN_ROW_BYTES = 1024


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return contiguous slices whose total size, excluding the last item, is below ``limit``."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def _row_slices(sizes: pa.Array) -> Iterator[slice]:
    """Yield the row slices of a batch, releasing unused memory after each one.

    Arrow and NumPy allocate from different pools, and neither can reuse what the other has freed.
    """
    for row_slice in slices(
        np.maximum(sizes.fill_null(0).to_numpy(), _MIN_ROW_BYTES), SLICE_BYTES
    ):
        yield row_slice
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def apply_batched_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column | str,
    size: Column | None = None,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of the input columns.

    ``size`` is the row size in bytes and defaults to the byte length of the first input.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for sizes, *columns in batches:
            for row_slice in _row_slices(sizes):
                yield func(*(column[row_slice] for column in columns))

    size = octet_length(inputs[0]) if size is None else size
    return arrow_udf(process_batches, return_type)(size, *inputs)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in _row_slices(pc.binary_length(batch["text"]))
        )


def map_text_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over size-bounded slices of a DataFrame with a ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield from func(batch)

    return docs.mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and offsets of an array of non-null strings."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    data = pa.concat_arrays([strings]).buffers()[2]
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from a data buffer and offsets. Inverse of ``strings_to_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit tabulation hash of each non-empty string, stable across processes."""
    data, offsets = strings_to_buffers(strings)
    byte_positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    byte_hashes = mix64((byte_positions << 8 | data).astype(np.uint64))
    return mix64(np.add.reduceat(byte_hashes, offsets[:-1]))


def find_indices(values: pa.Array, targets: pa.Array) -> np.ndarray:
    """Return the indices of distinct ``targets`` in a much larger array, or -1 where missing."""
    target_indices = pc.index_in(values, targets).fill_null(-1).to_numpy()
    indices = np.full(len(targets), -1)
    indices[target_indices[target_indices >= 0]] = np.flatnonzero(target_indices >= 0)
    return indices


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed only once.

    Attributes:
        vocabulary: The distinct, non-empty words.
        codes: The vocabulary index of every word of every text, in order.
        offsets: The start offset of each text in ``codes``, followed by the final end offset.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> DictionaryEncodedWords:
        """Dictionary-encode lists of words, dropping empty strings."""
        encoded = pc.dictionary_encode(word_lists.flatten())
        vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(word_lists).fill_null(0).to_numpy()
        )
        empty_code = pc.index(vocabulary, "").as_py()
        if empty_code < 0:
            return cls(vocabulary, codes, offsets)
        empty_indices = np.flatnonzero(codes == empty_code)
        codes = np.delete(codes, empty_indices)
        return cls(
            pa.concat_arrays([vocabulary[:empty_code], vocabulary[empty_code + 1 :]]),
            codes - (codes > empty_code),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split texts into lowercase sequences of Unicode letters and combining marks."""
        words = cls.between_spaces(texts)
        lowercased = pc.utf8_lower(words.vocabulary)
        return words.replaced(pc.split_pattern_regex(lowercased, r"[^\p{L}\p{M}]+"))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry of ``codes`` belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def totals(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values`` (one value per vocabulary entry) over the words of each text."""
        values = np.asarray(word_values)[self.codes]
        has_words = self.lengths > 0
        sums = np.zeros(len(has_words), np.result_type(values, np.int64))
        sums[has_words] = np.add.reduceat(
            values, self.offsets[:-1][has_words], dtype=sums.dtype
        )
        return sums

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and count for each distinct (text, word) pair."""
        vocab_size = max(len(self.vocabulary), 1)
        pair_keys, occurrences = np.unique(
            self.owners * vocab_size + self.codes, return_counts=True
        )
        return *np.divmod(pair_keys, vocab_size), occurrences

    def concatenated(self, lists_by_word: pa.ListArray) -> pa.ListArray:
        """Look up the list for each word and concatenate the lists within each text."""
        gathered = lists_by_word.take(self.codes)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.offsets), gathered.values
        )

    def replaced(self, replacements: pa.ListArray) -> DictionaryEncodedWords:
        """Return the texts with each word replaced by the non-empty strings in its list."""
        encoded = self.of_lists(replacements)
        codes_by_text = self.concatenated(
            pa.ListArray.from_arrays(encoded.offsets, encoded.codes)
        )
        return type(self)(
            encoded.vocabulary,
            codes_by_text.values.to_numpy(),
            codes_by_text.offsets.to_numpy(),
        )
