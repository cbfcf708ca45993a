"""Queries that run the corpus operators on a source directory with production settings.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables, each
stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat_ws, crc32

from signupsieve.llm.decontamination import flag_contaminated
from signupsieve.llm.frames import read_table
from signupsieve.llm.jaccard import JaccardJoin
from signupsieve.llm.language import fit_languages, identify_languages
from signupsieve.llm.main_text import extract_main_text, fit_block_tree
from signupsieve.llm.page_layouts import generate_labelled_pages
from signupsieve.llm.pieces import load_piece_model
from signupsieve.llm.quality_classifier import fit_neighbours, score_quality
from signupsieve.llm.quality_rules import apply_thresholds, calibrate, with_counts
from signupsieve.llm.shingles import Similarity
from signupsieve.llm.tokenizer import encode
from signupsieve.llm.toxicity import fit_toxicity, score_toxicity
from signupsieve.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from signupsieve.llm.warc import read_warc, write_warc
from signupsieve.sources.scratch import materialize, create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Hostname keywords for gambling, adult and spam sites. Matching hosts seed the distrust scores.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the id string modulo ``num_folds`` is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the toxic labels and score each document's expected severity, 0 (harmless) to 3."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels, "toxic", split_into=3)
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", "is_toxic", "toxic_probability", "expected_severity", "grade"
    )


def document_languages(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` of training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_languages(docs.filter(~col("held_out")), load_piece_model(model_file))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and return the records read back.

    The job fails if any record fails verification. ``archive_dir`` defaults to a scratch directory.
    """
    output_dir = archive_dir or create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    error_message = concat_ws(": ", "archive", "offset", "problem")
    return (
        read_warc(spark, output_dir, keep_payloads=False)
        .filter(assert_true(col("problem").isNull(), error_message).isNull())
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by the longest matching rule, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(pages, URL_RULES, blocked_words=BLOCKED_HOST_WORDS)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    counts_df = materialize(with_counts(docs).drop("text"), "counts")
    flagged = apply_thresholds(
        counts_df, calibrate(counts_df, read_table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return flagged.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by 85% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    components = JaccardJoin(
        docs, Similarity(shingle_words=4, min_percent=85)
    ).components()
    return components.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    tree = fit_block_tree(generate_labelled_pages(spark))
    extracted = extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return extracted.select("page_id", "url", "text", "n_chars")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 11 of 13 consecutive words with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contaminated(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "n_overlaps", "item_id", "matched_words"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with k-NN. A third of labels are ``held_out`` of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_neighbours(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def encoded_documents(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether its text round-trips."""
    encoded = encode(
        read_table(spark, data_dir, "documents"), load_piece_model(model_file)
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "decodes_back")
