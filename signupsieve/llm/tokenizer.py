"""Lossless SentencePiece encoding and decoding of documents.

Texts are pre-tokenized by splitting between byte pairs that occur in no piece, so words can be
segmented independently. Each distinct word in the corpus is segmented once, by ``piece_lattice``
or, if it is very long, by ``long_words``. The ids of frequent words are broadcast to all executors,
up to a size limit. Rare words are attached to their documents with a shuffle join, for which the
document text is compressed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    floor,
    log2,
    octet_length,
    struct,
)

from signupsieve.functions.names import make_unique_column_name
from signupsieve.llm.frames import row_key, use_small_batches, with_struct_fields
from signupsieve.llm.long_words import segment_long_words
from signupsieve.llm.piece_lattice import segment_words
from signupsieve.llm.pieces import PieceModel
from signupsieve.llm.texts import (
    DictionaryEncodedWords,
    buffers_to_strings,
    lengths_to_offsets,
    apply_batched_udf,
    map_text_slices,
    find_indices,
    strings_to_buffers,
    slices,
    slice_text_batches,
)
from signupsieve.sources.scratch import materialize

# Longer words bypass the lattice. This only selects the algorithm and never affects the result.
MAX_WORD_BYTES = 256
MAX_DICTIONARY_BYTES = 32 << 20

# Bytes of words per task, sized so that their lattice edges fit in memory.
_LATTICE_BYTES_PER_TASK = 250_000
_SLICES_PER_SUM = 4
# Chunk size, in bytes or ids, for operations with a high memory overhead per element.
_STEP = 1 << 17


class _PreTokenizer:
    """Splits texts into words at boundaries that no piece in the model can span."""

    def __init__(self, model: PieceModel):
        self._prefix = model.prefix
        piece_bytes = model.spellings()
        byte_pairs = list(
            {a << 8 | b for piece in piece_bytes for a, b in zip(piece, piece[1:])}
        )
        self._separates = np.arange(1 << 16) & 0xC0 != 0x80
        self._separates[byte_pairs] = False

    def words(self, texts: pa.Array) -> DictionaryEncodedWords:
        texts = texts.fill_null("")
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        data, text_starts = strings_to_buffers(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_word_start = np.ones(len(data) + 1, bool)
        for start in range(1, len(data), _STEP):
            chunk = data[start - 1 : start + _STEP].astype(np.uint16)
            is_word_start[start : start + len(chunk) - 1] = self._separates.take(
                chunk[:-1] << 8 | chunk[1:]
            )
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)
        list_offsets = np.searchsorted(word_starts, text_starts)
        return DictionaryEncodedWords.of_lists(
            pa.ListArray.from_arrays(
                list_offsets, buffers_to_strings(data, word_starts)
            )
        )


class _Decoder:
    """Decodes lists of token ids into texts."""

    def __init__(self, model: PieceModel):
        self._prefix = model.prefix
        self._spellings = pa.array(
            [*model.spellings(), "\N{REPLACEMENT CHARACTER}".encode()]
        )

    def texts(self, id_lists: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = slices(lengths, _STEP)
        return pa.concat_arrays(
            [self._spelled(id_lists[chunk], lengths[chunk]) for chunk in chunks]
        )

    def _spelled(self, id_lists: pa.ListArray, lengths: np.ndarray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        replacement_id = len(self._spellings) - 1
        ids = np.where((ids >= 0) & (ids < replacement_id), ids, replacement_id)
        data, offsets = strings_to_buffers(self._spellings.take(ids))
        byte_strings = buffers_to_strings(
            data, offsets[lengths_to_offsets(lengths)], pa.binary()
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix)
            for text in byte_strings
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))


def _build_lexicon(
    docs: DataFrame, model: PieceModel, pre_tokenizer: _PreTokenizer
) -> DataFrame:
    """Return each distinct ``word`` with its token ``ids`` and log-scaled frequency ``level``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate counts over a few slices, which is much cheaper than doing it in Spark."""
        word_batches = (
            pre_tokenizer.words(batch["text"]) for batch in slice_text_batches(batches)
        )
        counts = (
            pa.table({"word": w.vocabulary, "uses": np.bincount(w.codes)})
            for w in word_batches
        )
        for count_tables in batched(counts, _SLICES_PER_SUM):
            by_word = pa.concat_tables(count_tables).group_by("word", use_threads=False)
            yield from by_word.aggregate([("uses", "sum")]).to_batches(100_000)

    level = floor(4 * log2(F.sum("uses_sum"))).alias("level")
    partial_counts_df = docs.select("text").mapInArrow(
        count_words, "word STRING, uses_sum BIGINT"
    )
    words_df = materialize(partial_counts_df.groupBy("word").agg(level), "words")
    is_long = octet_length("word") > MAX_WORD_BYTES
    byte_totals = dict(
        words_df.groupBy(is_long).agg(F.sum(octet_length("word"))).collect()
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism

    def get_num_partitions(num_bytes: int) -> int:
        return max(math.ceil(num_bytes / _LATTICE_BYTES_PER_TASK), parallelism)

    lexicon_df = segment_words(
        words_df.filter(~is_long), model, get_num_partitions(byte_totals.get(False, 0))
    )
    if long_bytes := byte_totals.get(True):
        lexicon_df = lexicon_df.union(
            segment_long_words(
                words_df.filter(is_long), model, get_num_partitions(long_bytes)
            )
        )
    return materialize(lexicon_df, "lexicon")


def _find_frequency_cutoff(lexicon_df: DataFrame, max_bytes: int) -> int:
    """Return the frequency level above which words fit in ``max_bytes``, or -1 if all words fit."""
    entry_bytes = octet_length("word") + 4 * F.size("ids") + 8
    level_sizes = lexicon_df.groupBy("level").agg(F.sum(entry_bytes)).collect()
    for level, size in sorted(level_sizes, reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return level
    return -1


def _lookup_token_ids(
    words: DictionaryEncodedWords, lexicons: list[list[pa.Array]]
) -> pa.ListArray:
    """Look up each text's token ids. Each lexicon is a (words, ids) pair and is never copied."""
    entries = []
    entry_indices = np.full(len(words.vocabulary), -1)
    for lexicon_words, ids in lexicons:
        lexicon_indices = find_indices(lexicon_words, words.vocabulary)
        matched_codes = np.flatnonzero(lexicon_indices >= 0)
        entry_indices[matched_codes] = sum(map(len, entries)) + np.arange(
            len(matched_codes)
        )
        entries.append(
            ids.take(lexicon_indices[matched_codes]).cast(pa.list_(pa.int32()))
        )
    return words.concatenated(pa.concat_arrays(entries).take(entry_indices))


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    encoded = texts.cast(pa.binary()).to_pylist()
    return pa.array([text and compress(text) for text in encoded], pa.binary())


def _decompress_texts(compressed: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [text and decompress(text) for text in compressed.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    max_dictionary_bytes: int = MAX_DICTIONARY_BYTES,
) -> DataFrame:
    """Tokenize ``text``, adding ``piece_ids``, ``n_pieces`` and a ``decodes_back`` round-trip flag.

    The ids match the SentencePiece library, with one exception that keeps the encoding lossless:
    U+2581 is encoded with byte fallback instead of being treated as a space. An empty text has no
    ids, and a null text has null ids.

    ``max_dictionary_bytes`` limits the broadcast dictionary and never affects the result. Calls
    ``use_small_batches`` on the session, since each worker holds both the dictionary and its texts
    in memory.
    """
    use_small_batches(docs.sparkSession)
    pre_tokenizer = _PreTokenizer(model)
    decoder = _Decoder(model)
    lexicon_df = _build_lexicon(docs, model, pre_tokenizer)
    cutoff_level = _find_frequency_cutoff(lexicon_df, max_dictionary_bytes)
    frequent_lexicon = (
        lexicon_df.filter(col("level") > cutoff_level).select("word", "ids").toArrow()
    )
    sc = docs.sparkSession.sparkContext
    broadcast_lexicon = sc.broadcast(
        [column.combine_chunks() for column in frequent_lexicon.columns]
    )

    def extract_rare_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = pre_tokenizer.words(batch["text"])
        is_rare = (find_indices(broadcast_lexicon.value[0], words.vocabulary) < 0)[
            words.codes
        ]
        keys = batch["key"].take(words.owners[is_rare])
        yield pa.record_batch(
            {"key": keys, "word": words.vocabulary.take(words.codes[is_rare])}
        )

    def encode_batch(
        texts: pa.Array, rare_entries: pa.ListArray | None = None
    ) -> pa.Array:
        lexicons = [broadcast_lexicon.value]
        if rare_entries is not None:
            texts = _decompress_texts(texts)
            lexicons.append(rare_entries.flatten().flatten())
        ids = _lookup_token_ids(pre_tokenizer.words(texts), lexicons)
        is_lossless = pc.equal(decoder.texts(ids), texts).fill_null(True)
        nullable_ids = pa.ListArray.from_arrays(
            ids.offsets, ids.values, mask=texts.is_null()
        )
        return pa.StructArray.from_arrays(
            [nullable_ids, pc.list_value_length(ids), is_lossless], field_names
        )

    field_names = ["piece_ids", "n_pieces", "decodes_back"]
    schema = "piece_ids ARRAY<INT>, n_pieces INT, decodes_back BOOLEAN"
    if cutoff_level < 0:
        return with_struct_fields(
            docs, apply_batched_udf(encode_batch, schema, "text"), field_names
        )

    key_col, compressed_col, size_col, rare_col = (
        make_unique_column_name(docs, name)
        for name in ("key", "packed", "size", "rare")
    )
    keyed_df = docs.select(row_key().alias("key"), "text")
    rare_words_df = map_text_slices(
        keyed_df, extract_rare_words, "key BIGINT, word STRING"
    )
    rare_lexicon_df = lexicon_df.filter(col("level") <= cutoff_level).drop("level")
    rare_entries_df = (
        materialize(rare_words_df.join(rare_lexicon_df, "word"), "rare-words")
        .groupBy(col("key").alias(key_col))
        .agg(collect_set(struct("word", "ids")).alias(rare_col))
    )
    shuffle_columns = {
        key_col: row_key(),
        compressed_col: apply_batched_udf(_compress_texts, "BINARY", "text"),
        size_col: octet_length("text"),
    }
    joined_df = docs.withColumns(shuffle_columns).join(rare_entries_df, key_col, "left")
    encoded = apply_batched_udf(
        encode_batch, schema, compressed_col, rare_col, size=col(size_col)
    )
    return with_struct_fields(joined_df, encoded, field_names).drop(
        key_col, compressed_col, size_col, rare_col
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids into text. A null array decodes to null.

    Control symbols are omitted. Unknown ids, null ids and invalid UTF-8 decode to U+FFFD.
    """
    return apply_batched_udf(
        _Decoder(model).texts, "STRING", ids, size=4 * array_size(ids).cast("long")
    )
