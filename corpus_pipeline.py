"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the source directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last only filters rows and preserves all input columns,
regardless of their names. Empty input produces empty output.

Executors retain much of the memory allocated by earlier stages, so every stage configures the
session with ``use_small_batches``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from signupsieve.llm.decontamination import drop_contaminated
from signupsieve.llm.frames import read_table, use_small_batches
from signupsieve.llm.jaccard import drop_near_duplicates
from signupsieve.llm.language import fit_languages, identify_languages
from signupsieve.llm.pieces import load_piece_model
from signupsieve.llm.quality_rules import apply_thresholds, calibrate, with_counts
from signupsieve.llm.shingles import Similarity
from signupsieve.llm.tokenizer import encode
from signupsieve.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATES = Similarity(shingle_words=5, min_percent=80)


def _select_filter_inputs(docs: DataFrame) -> DataFrame:
    """Select the filter inputs, nesting the original columns in ``row`` to avoid name clashes."""
    return docs.select("doc_id", "text", "lang", struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    use_small_batches(spark)
    docs_with_counts = with_counts(_select_filter_inputs(docs))
    calibration_counts = materialize(docs_with_counts.drop("text", "row"), "counts")
    thresholds = calibrate(calibration_counts, read_table(spark, sf_dir, "labels"))
    return apply_thresholds(docs_with_counts, thresholds).filter("kept").select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are unlikely to be in any corpus language.

    The model is fitted on documents with a language label. If there are none, nothing is dropped.
    """
    use_small_batches(spark)
    model = fit_languages(docs, load_piece_model())
    if not model.languages:
        return docs
    predictions = identify_languages(_select_filter_inputs(docs), model)
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate group and one row per id.

    Rows with a null id or no words are kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Null and empty texts are kept."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids`` (null if null), ``n_pieces`` and ``decodes_back``."""
    return encode(docs, load_piece_model()).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
